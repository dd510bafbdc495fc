"""Finding licence notices with a suffix automaton of licence texts.

One automaton holds every run of words that occurs in any of the templates.
Reading a document word by word gives, at each word, the longest run ending
there that some template also has.  Long runs are chained, in the template's
order and with small gaps, into the span of text that a template covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.words import NOT_ALPHANUMERIC, hash_words, text_slices
from tidemark.sources.tables import read_table

# Names of licences whose every mention counts, with their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices and characteristic clauses of common licences, with their labels.
NOTICES = [
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]

# What a licence is called in its notices; a notice that has these words counts only with them.
CALLED = {
    "gpl": "gnu general public license", "lgpl": "gnu lesser general public license", "apache": "apache license", "mit": "mit license",
    "mpl": "mozilla public license", "cc-by": "cc by", "cc-by-nc": "cc by nc", "cc-by-sa": "attribution sharealike",
}

LEAST_RUN = 4  #: words in a run that counts towards a notice
LARGEST_GAP = 6  #: words between runs of one chain
LEAST_COVER = 0.5  #: share of a notice's words that a chain must hold


class LicenseAutomaton:
    """Generalised suffix automaton over the words of names and notices."""

    def __init__(self, names: dict[str, str], notices: list[tuple[str, str]]):
        texts = [*names, *[text for _, text in notices]]
        words = hash_words(pa.array(texts), NOT_ALPHANUMERIC)
        self.vocabulary, ids = np.unique(words.hashes, return_inverse=True)
        self.templates = [ids[a:b].tolist() for a, b in zip(words.text_words[:-1], words.text_words[1:])]
        self.labels = [*names.values(), *[label for label, _ in notices]]
        self.n_names = len(names)
        self.called = [self._place(text, CALLED.get(label)) for text, label in zip(texts, self.labels)]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  #: of each state, by template: words up to its first end there
        for number, template in enumerate(self.templates):
            last = 0
            for place, word in enumerate(template, 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, place)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            for number, place in self.ends[state].items():
                known = self.ends[self.link[state]]
                known[number] = min(place, known.get(number, place))
        self.named = {self._state(template): (number, len(template)) for number, template in enumerate(self.templates[:self.n_names])}
        size = len(self.vocabulary)
        self.follows = np.zeros((size + 1, size + 1), dtype=bool)
        for template in self.templates:
            self.follows[template[:-1], template[1:]] = True
        self.names_pair = np.zeros_like(self.follows)
        for template in self.templates[:self.n_names]:
            self.names_pair[template[0], template[1]] = True

    @staticmethod
    def _place(text: str, called: str | None) -> tuple[int, int]:
        """The first word of ``called`` in ``text`` and the one after its last; (0, 0) where it is missing."""
        words, wanted = (hash_words(pa.array([t or ""]), NOT_ALPHANUMERIC).hashes.tolist() for t in (text, called))
        return next(((k, k + len(wanted)) for k in range(len(words)) if wanted and words[k:k + len(wanted)] == wanted), (0, 0))

    def _state(self, words: list[int]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def _add(self, length: int, step: dict[int, int], link: int) -> int:
        self.next.append(dict(step))
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the runs of ``state`` followed by ``word``, apart from longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._add(self.length[state] + 1, self.next[target], self.link[target])
        self.ends[twin] = dict(self.ends[target])
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = self._split(state, word) if state >= 0 else 0
        return new

    def read(self, words: list[int], first: int) -> tuple[list[tuple], list[tuple]]:
        """Names (template, start, end) and longest runs (start, end, state) in ``words``, which begin at ``first``."""
        names, runs = [], []
        state = length = 0
        for at, word in enumerate(words, first):
            if word not in self.next[state] and length >= LEAST_RUN:
                runs.append((at - length, at, state))
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            above = state
            while above > 0:
                if above in self.named and self.named[above][1] <= length:
                    number, size = self.named[above]
                    names.append((number, at + 1 - size, at + 1))
                above = self.link[above]
        if length >= LEAST_RUN:
            runs.append((first + len(words) - length, first + len(words), state))
        return names, runs

    def notices(self, runs: list[tuple]) -> list[tuple]:
        """Chains (template, start, end, share) of runs that cover a notice well enough, with the licence's name if it has one."""
        chains: dict[int, list[int]] = {}
        done = []
        for start, end, state in runs:
            for number, place in self.ends[state].items():
                if number < self.n_names:
                    continue
                chain = chains.get(number)
                begin = place - (end - start)
                first, after = self.called[number]
                called = first == after or begin <= first and after <= place
                if chain and start - chain[1] <= LARGEST_GAP and place > chain[2]:
                    chain[3] += (end - start) - max(0, chain[2] - begin)
                    chain[1:3] = end, place
                    chain[4] |= called
                else:
                    if chain:
                        done.append((number, chain))
                    chains[number] = [start, end, place, end - start, called]
        done += chains.items()
        shares = [(number, c[0], c[1], min(1.0, c[3] / len(self.templates[number]))) for number, c in done if c[4]]
        return [x for x in shares if x[3] >= LEAST_COVER]


@cache
def automaton() -> LicenseAutomaton:
    """The automaton of :data:`NAMES` and :data:`NOTICES`, built once per process."""
    return LicenseAutomaton(NAMES, NOTICES)


def _candidate_stretches(words, licence: LicenseAutomaton) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Text, its first word, place and words of each stretch in which every pair of neighbours occurs in a template."""
    size = len(licence.vocabulary)
    ids = np.searchsorted(licence.vocabulary, words.hashes)
    ids[ids == size] = 0
    ids[licence.vocabulary[ids] != words.hashes] = size
    paired = licence.follows[ids[:-1], ids[1:]] if len(ids) > 1 else np.zeros(0, bool)
    borders = words.text_words[1:-1]
    paired[borders[(borders > 0) & (borders <= len(paired))] - 1] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[0], paired.view(np.int8), [0]])))
    begins, ends = edges[::2], edges[1::2]
    names = np.concatenate([[0], np.cumsum(licence.names_pair[ids[:-1], ids[1:]] & paired)]) if len(ids) > 1 else np.zeros(1, int)
    worth = (ends - begins + 1 >= LEAST_RUN) | (names[ends] > names[begins])
    for begin, end in zip(begins[worth], ends[worth]):
        text = int(np.searchsorted(words.text_words, begin, side="right")) - 1
        yield text, int(words.text_words[text]), int(begin), ids[begin:end + 1]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words and the places of licences found.

    A place has the label, whether it is a plain name, its first word and the one
    after its last, and the share of the template that it covers.  Null and empty
    texts have no words and no places; repeated rows are scanned each; other
    columns of ``docs`` are not read.
    """
    place = pa.struct([("label", pa.string()), ("is_name", pa.bool_()), ("first", pa.int64()), ("after", pa.int64()), ("share", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        licence = automaton()
        for batch in batches:
            for part in text_slices(batch):
                words = hash_words(part.column(1), NOT_ALPHANUMERIC)
                places: list[list[dict]] = [[] for _ in range(part.num_rows)]
                runs: dict[int, list[tuple]] = {}
                for text, first, begin, ids in _candidate_stretches(words, licence):
                    names, found = licence.read(ids.tolist(), begin - first)
                    places[text] += [dict(label=licence.labels[n], is_name=True, first=a, after=b, share=1.0) for n, a, b in names]
                    runs.setdefault(text, []).extend(found)
                for text, found in runs.items():
                    places[text] += [dict(label=licence.labels[n], is_name=False, first=a, after=b, share=s)
                                     for n, a, b, s in licence.notices(found)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(words.text_words)), pa.array(places, pa.list_(place))],
                    names=["doc_id", "n_words", "places"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, places array<struct<label: string, is_name: boolean, first: long, after: long, share: double>>")


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document: mentions by name, and labels that notices add.

    The score is the best covered share of a notice; a mention alone scores 0.5.
    """
    names = F.filter("places", lambda p: p["is_name"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    notices = F.filter("places", lambda p: ~p["is_name"])
    return scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(names["first"]).alias("first_word"), F.array_max(names["first"]).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.greatest(F.coalesce(F.array_max(notices["share"]), F.lit(0.0)), F.when(F.size(names) > 0, 0.5).otherwise(0.0)).alias("score"))
