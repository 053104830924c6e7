"""Licence scan: texts streamed through a suffix automaton of licence notices.

The automaton accepts every run of words that occurs in any notice. Reading a
text word by word gives its matching statistics: for each position, the longest
run ending there that some notice holds. Long runs of one notice that follow
each other in the notice's order, with small gaps, are chained into a span; the
share of the notice that the span covers is its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.llm.words import words_of
from vaani.llm.workspace import read_documents

# Short phrases whose every occurrence is reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Openings of widely used licence notices, by label.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "cc": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "licensed under the GNU General Public License, version 3",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "Released under the MIT License", "Licensed under the MIT License",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}


@dataclass
class State:
    length: int
    link: int
    next: dict[bytes, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # notice -> where the run first ends in it


class LicenceAutomaton:
    """Generalised suffix automaton over the words of all notices."""

    def __init__(self, notices: list[list[bytes]]):
        self.notices = notices
        self.states = [State(0, -1)]
        for number, words in enumerate(notices):
            last = 0
            for end, word in enumerate(words):
                last = self._extend(last, word)
                state = last
                while state > 0 and number not in self.states[state].ends:
                    self.states[state].ends[number] = end
                    state = self.states[state].link
        self.vocabulary = {word for words in notices for word in words}

    def _extend(self, last: int, word: bytes) -> int:
        states = self.states
        if word in states[last].next:
            target = states[last].next[word]
            return target if states[target].length == states[last].length + 1 else self._split(last, word, target)
        states.append(State(states[last].length + 1, 0))
        new = len(states) - 1
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last >= 0:
            target = states[last].next[word]
            exact = states[target].length == states[last].length + 1
            states[new].link = target if exact else self._split(last, word, target)
        return new

    def _split(self, last: int, word: bytes, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        states = self.states
        old = states[target]
        states.append(State(states[last].length + 1, old.link, dict(old.next), dict(old.ends)))
        copy = len(states) - 1
        old.link = copy
        while last >= 0 and states[last].next.get(word) == target:
            states[last].next[word] = copy
            last = states[last].link
        return copy

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Maximal matches as (end position, length, state), in text order."""
        states, vocabulary = self.states, self.vocabulary
        state = length = 0
        before = -2
        for at in [i for i, word in enumerate(words) if word in vocabulary]:
            word = words[at]
            if at != before + 1 or word not in states[state].next:
                if length:
                    yield before, length, state
                if at != before + 1:
                    state = length = 0
                while state and word not in states[state].next:
                    state = states[state].link
                    length = states[state].length
            state = states[state].next[word]
            length += 1
            before = at
        if length:
            yield before, length, state


@dataclass
class Scanner:
    """Finds phrases and notices in texts; one instance serves all texts."""

    min_run: int = 3
    max_gap: int = 5
    min_cover: float = 0.6

    def __post_init__(self) -> None:
        self.phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]
        notices = [(words_of(text), label) for label, texts in NOTICES.items() for text in texts]
        self.labels = [label for _, label in self.phrases + notices]
        self.automaton = LicenceAutomaton([words for words, _ in self.phrases + notices])

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Word count, phrase places (start, label), notice spans (start, end, label, cover)."""
        words = words_of(text)
        places: set[tuple[int, str]] = set()
        chains: dict[int, list[list[int]]] = {}  # notice -> [first, last, place in notice, words covered]
        automaton = self.automaton
        for end, length, state in automaton.runs(words):
            if length < 2:
                continue
            start = end - length + 1
            for phrase, label in self.phrases:
                for at in range(start, end - len(phrase) + 2):
                    if words[at:at + len(phrase)] == phrase:
                        places.add((at, label))
            if length < self.min_run:
                continue
            for notice, there in automaton.states[state].ends.items():
                found = chains.setdefault(notice, [])
                if found and start - found[-1][1] <= self.max_gap + 1 and there > found[-1][2]:
                    fresh = min(length, end - found[-1][1], there - found[-1][2])
                    found[-1][1:] = [end, there, found[-1][3] + fresh]
                else:
                    found.append([start, end, there, length])
        spans = [(first, last + 1, self.labels[notice], covered / len(automaton.notices[notice]))
                 for notice, found in chains.items() for first, last, _, covered in found
                 if notice >= len(self.phrases) and covered >= self.min_cover * len(automaton.notices[notice])]
        return len(words), sorted(places), sorted(spans)


SCHEMA = ("doc_id long, n_words long, places array<struct<start:long,label:string>>, "
          "spans array<struct<start:long,end:long,label:string,cover:double>>")


def scan_documents(docs: DataFrame) -> DataFrame:
    """Phrase places and notice spans (in words from 0) of each text.

    A null text counts as empty and has neither; equal rows are scanned one
    by one. Texts are read once, in a single pass that keeps no table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        place = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()),
                                   ("cover", pa.float64())]))
        for batch in batches:
            found = [scanner.scan(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x[0] for x in found], pa.int64()),
                pa.array([[dict(zip(("start", "label"), p)) for p in x[1]] for x in found], place),
                pa.array([[dict(zip(("start", "end", "label", "cover"), s)) for s in x[2]] for x in found], span),
            ], ["doc_id", "n_words", "places", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and the best notice score of every document."""
    listed = "array_join(array_sort(array_distinct({})), ',')".format
    return scan_documents(read_documents(spark, root)).select(
        "doc_id", "n_words",
        F.expr("cast(size(places) as long)").alias("n_base"),
        F.expr("array_min(places.start)").alias("first_word"),
        F.expr("array_max(places.start)").alias("last_word"),
        F.expr(listed("places.label")).alias("base_labels"),
        F.expr(listed("concat(places.label, spans.label)")).alias("labels"),
        F.expr("least(coalesce(array_max(spans.cover), 0.0D), 1.0D)").alias("score"), "spans")
