"""Cheapest repair of conversations whose turns are missing, empty, repeated or cut short.

A repaired conversation is empty or an optional system turn followed by pairs of a
user and an assistant turn.  Every row is kept, given another role or deleted, and
turns without text may be inserted.  The edits of a conversation are paths through a
lattice: a node is the number of rows used and the kind of the last turn left, an arc
is one edit with an integer cost.  An auction finds the shortest paths: the end of a
growing path either raises its node's price to what its best arc asks and steps back,
or follows that arc.  Nodes are taken from the last row backwards, so a path ends
where it meets a node whose price has converged.  Then every arc of a shortest path is
tight (its cost is the difference of its nodes' prices), and following the tight arc
of the least letter from the start gives the first of the cheapest repairs in
alphabetical order.

Rows reach a task ordered by conversation and turn and are read once, so a task holds
a few bytes for each turn of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.words import WHITE_SPACE, text_slices
from tidemark.sources.tables import read_table

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
SOUND, TRUNCATED, UNUSABLE = range(3)  #: what is wrong with a row; unusable ones have to be deleted
LEGAL_PAIRS = {"su", "ua", "au"}

# Kinds of the last turn left: none yet, system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _kept(last: int, initial: str) -> int | None:
    """The kind of a turn with this initial after ``last``, None where it may not stand."""
    if initial == "s":
        return _SYSTEM if last == _START else None
    return _NEXT[last] if initial == _ROLES[_NEXT[last]][0] else None


def _arcs(turns: tuple[tuple[str, int], ...], used: int, last: int) -> list[tuple[int, str, tuple[int, int] | None]]:
    """(cost, edit, next node) of every edit at a node; the end of the lattice is None."""
    arcs = [(INSERT_COST, INSERT, (used, _NEXT[last]))]
    if used == len(turns):
        return arcs + [(0, "", None)] if last in (_START, _ASSISTANT) else arcs
    initial, fault = turns[used]
    arcs.append((DELETE_COST, DELETE, (used + 1, last)))
    if fault != UNUSABLE:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        arcs.append((REROLE_COST + extra, REROLE, (used + 1, _NEXT[last])))
        if (kept := _kept(last, initial)) is not None:
            arcs.append((extra, KEEP, (used + 1, kept)))
    return arcs


@lru_cache(maxsize=4096)
def cheapest_edits(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and edits of the repair of ``turns``, given as (initial of the role, fault)."""
    price: defaultdict[tuple[int, int] | None, int] = defaultdict(int)
    converged: set[tuple[int, int] | None] = {None}
    for used in range(len(turns), -1, -1):
        for last in range(4):
            path = [(used, last)]
            while path[-1] not in converged:
                node = path[-1]
                asked, _, best = min(((cost + price[to], edit, to) for cost, edit, to in _arcs(turns, *node)), key=itemgetter(0, 1))
                if price[node] < asked:
                    price[node] = asked
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(best)
            converged.update(path)
    edits, node = [], (0, _START)
    while node is not None:
        edit, node = min((edit, to) for cost, edit, to in _arcs(turns, *node) if cost + price[to] == price[node])
        edits.append(edit)
    return price[0, _START], "".join(edits)


def repaired_turns(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn left when ``edits`` are applied to ``turns``."""
    last = _START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == KEEP:
            last = _kept(last, role[:1])
            yield role, text
        elif edit != DELETE:
            last = _NEXT[last]
            yield _ROLES[last], text


def _conversations(batches: Iterator[pa.RecordBatch], sized_by: str) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Consecutive rows of each conversation; the first column is its id."""
    rows = (row for batch in batches for part in text_slices(batch, sized_by) for row in zip(*(c.to_pylist() for c in part.columns)))
    return groupby(rows, key=itemgetter(0))


def _per_conversation(summary: Callable[[Iterator[tuple]], tuple], sized_by: str, fields: str):
    """A function over Arrow batches that gives one row, its id and ``fields``, for each conversation."""
    names = ["conv_id", *(f.split()[0] for f in fields.split(","))]
    kinds = [pa.string() if f.endswith("string") else pa.int64() for f in fields.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        types, held, size = [first.schema.field("conv_id").type, *kinds], [], 0
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
        for conv_id, rows in _conversations(chain([first], batches), sized_by):
            held.append((conv_id, *summary(rows)))
            size += 100 + sum(len(v) for v in held[-1] if isinstance(v, str))
            if size > 1 << 21:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    return run


def _report(rows: Iterator[tuple]) -> tuple:
    """Counts, cost and edits of one conversation from its marked rows in order."""
    turns, seen, counts = [], set(), [0, 0, 0]
    first = latest = None
    distinct = illegal = 0
    for _, named, turn, initial, blank, unfinished, digest in rows:
        if named:
            continue
        if turn is not None and turn != latest:
            first, latest, distinct = turn if first is None else first, turn, distinct + 1
        faults = (blank, digest in seen, unfinished)
        seen.add(digest)
        if any(faults):
            counts[faults.index(True)] += 1
        illegal += bool(turns) and turns[-1][0] + initial not in LEGAL_PAIRS
        turns.append((initial, UNUSABLE if blank or faults[1] else TRUNCATED if unfinished else SOUND))
    cost, edits = cheapest_edits(tuple(turns))
    return (0 if first is None else latest - first + 1 - distinct, *counts, illegal, cost, edits)


def _finished(rows: Iterator[tuple]) -> tuple:
    """The report at the head of a conversation's rows, with the digest of what its edits leave."""
    report = next(rows)[4:]
    digest = hashlib.sha256()
    for n, (role, text) in enumerate(repaired_turns(report[-1], (row[2:4] for row in rows))):
        digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
    return (*report, digest.hexdigest())


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what is wrong with it, its cheapest repair and the repaired text's digest.

    ``rows`` holds conv_id, turn, role and text.  Rows are taken by turn, null first, and
    by role and text within a turn; a null role or text counts as one space.  The first
    fault of a row counts: ``blank`` (white space only), ``duplicate`` (role and text came
    earlier) or ``truncated`` (no end of a sentence).  ``gaps`` counts the turns missing
    between the lowest and highest, ``illegal`` the neighbours whose roles may not follow
    each other.  ``audit`` has a letter for every edit (Delete, Insert, Keep, Rerole);
    blank and duplicate rows have to go, and a truncated one that stays costs 1.
    ``repaired_sha256`` is the digest of ``role:text`` of the turns left, by line.

    ``conversations`` (conv_id) names conversations to report even where they have no row.
    Without rows, all counts are 0, the audit is empty and the digest is that of no text.
    An empty table gives an empty result; other columns are not read.
    """
    key = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    turns = rows.select("conv_id", F.lit(False).alias("named"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("text", F.lit(" ")).alias("text"), F.coalesce("role", F.lit(" ")).alias("role"))
    words = F.btrim("text", F.lit(WHITE_SPACE.decode()))
    marked = turns.withColumns({
        "initial": F.substring("role", 1, 1), "blank": words == "", "unfinished": ~F.right(words, F.lit(1)).isin(*".!?"),
        "digest": F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)})
    if conversations is not None:
        names = conversations.select("conv_id", F.lit(True).alias("named")).distinct()
        marked = marked.unionByName(names, allowMissingColumns=True)

    in_order = lambda table: table.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("named"), "turn", "role", "text")
    # Only the marks of a row take part in the first pass; texts follow in the second.
    reports = (in_order(marked).select("conv_id", "named", "turn", "initial", "blank", "unfinished", "digest")
               .mapInArrow(_per_conversation(_report, "digest", _REPORT), f"{key}, {_REPORT}"))
    # Every report stands at the head of its conversation's rows.
    headed = in_order(turns.unionByName(reports.withColumn("named", F.lit(True)), allowMissingColumns=True))
    finished = f"{_REPORT}, repaired_sha256 string"
    return headed.select("conv_id", "named", "role", "text", *reports.columns[1:]).mapInArrow(_per_conversation(_finished, "text", finished), f"{key}, {finished}")


def repaired_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest repair of every stored conversation."""
    return repair_conversations(read_table(spark, tables_dir, "conversations"))
