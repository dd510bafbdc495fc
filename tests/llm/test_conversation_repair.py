"""Conversation repair against an exhaustive search; all chat turns here are made up for the test."""

import hashlib
import heapq
import random
import re

from tidemark.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, named string"


def search(turns):
    """The cheapest edits, the first in alphabetical order among equals, by trying all edits in order of cost."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, used, roles = heapq.heappop(queue)
        if used == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        steps = [(2, "I", used, role) for role in "ua"]
        if used < len(turns):
            initial, fault = turns[used]
            steps.append((3, "D", used + 1, ""))
            if fault != 2:
                steps += [(fault, "K", used + 1, initial)] + [(2 + fault, "R", used + 1, role) for role in "ua"]
        for more, edit, now, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, now, roles + role))


def test_auction_finds_the_first_of_the_cheapest_edits():
    rng = random.Random(5)
    for _ in range(300):
        turns = tuple((rng.choice("suuaaat"), rng.choice((0, 0, 0, 1, 2))) for _ in range(rng.randint(0, 6)))
        assert cheapest_edits(turns) == search(turns)


def test_reports(spark):
    rows = [(1, 1, "user", "Hello there.", "x"), (1, 2, "assistant", "Hello!", "x"), (1, 2, "assistant", "Hello!", "x"), (1, 5, "user", "And then", None),
            (2, None, None, None, None), (3, 7, "system", "Be kind.", ""), (3, 8, "user", "Yes? ", ""), (3, 9, "assistant", "word " * 400_000 + ".", ""),
            (None, 1, "user", "No id.", "")]
    known = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, None)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), known).collect()}
    sha = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    assert len(found) == 5
    assert tuple(found[1]) == (1, 2, 0, 1, 1, 1, 6, "KKDD", sha("user:Hello there.", "assistant:Hello!"))
    assert found[1].cost == search((("u", 0), ("a", 0), ("a", 2), ("u", 1)))[0]
    assert tuple(found[2]) == (2, 0, 1, 0, 0, 0, 3, "D", sha())
    assert tuple(found[3]) == (3, 0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Yes? ", "assistant:" + "word " * 400_000 + "."))
    assert tuple(found[4]) == (4, 0, 0, 0, 0, 0, 0, "", sha())
    assert tuple(found[None])[6:] == (2, "KI", sha("user:No id.", "assistant:"))


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
