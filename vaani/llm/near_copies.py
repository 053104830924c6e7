"""Near copies by Order MinHash, verified by banded alignment.

Texts are cut into runs of five words, each labelled with its occurrence number
in the text. A sketch picks the two labelled runs that are smallest under one
hash order and keeps them in text order, so that texts share a sketch when they
agree in content and in arrangement. Every two texts that share a sketch are
compared, unless links found before already join them, so copies of one text
cost one comparison each however many they are. A pair counts as near copies if
a banded alignment of their words needs edits for at most a fifth of the longer
text. Pairs whose word counts alone need more edits are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.llm.components import components
from vaani.llm.words import words_of
from vaani.llm.workspace import broadcast_if_small, read_documents, stored

RUN = 5
SKETCHES = 16
BLOCK = 2000  # texts of a group that one comparison of blocks holds twice at most
BUCKETS = 256
_RANDOM = np.random.default_rng(20240229)
SEEDS = _RANDOM.integers(0, 1 << 63, SKETCHES, dtype=np.uint64)
FACTORS = _RANDOM.integers(0, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEPS = _RANDOM.integers(0, 1 << 63, RUN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BIG = 100_000


def labelled_runs(words: list[bytes]) -> np.ndarray:
    """Hashes of the word runs in text order; a repeated run differs by its occurrence number."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(hashes) < RUN:
        hashes = np.concatenate([hashes, np.zeros(RUN - len(hashes), np.uint64)])
    count = len(hashes) - RUN + 1
    runs = sum(hashes[i:i + count] * STEPS[i] for i in range(RUN))
    order = np.argsort(runs, kind="stable")
    fresh = np.ones(count, bool)
    fresh[1:] = runs[order[1:]] != runs[order[:-1]]
    if not fresh.all():
        places = np.arange(count)
        number = places - np.maximum.accumulate(np.where(fresh, places, 0))
        runs[order] += number.astype(np.uint64) * SEEDS[0]
    return (runs ^ (runs >> np.uint64(29))) * FACTORS[0]


def order_sketches(words: list[bytes]) -> np.ndarray:
    """One signed 64-bit value per sketch: its two smallest runs, in text order."""
    runs = labelled_runs(words)
    if len(runs) == 1:
        first = last = np.zeros(SKETCHES, np.int64)
    elif len(runs) > BIG:
        picks = np.array([np.argpartition((runs ^ seed) * factor, 1)[:2] for seed, factor in zip(SEEDS, FACTORS)])
        first, last = picks.min(1), picks.max(1)
    else:
        picks = np.argpartition((runs ^ SEEDS[:, None]) * FACTORS[:, None], 1, axis=1)[:, :2]
        first, last = picks.min(1), picks.max(1)
    return (runs[first] * STEPS[0] + (runs[last] ^ SEEDS) * STEPS[1]).view(np.int64)


def banded_distance(a: list, b: list, limit: int) -> int:
    """Word edits between ``a`` and ``b``, or ``limit + 1`` if more are needed.

    Only cells within ``limit`` of the diagonal are looked at. A column of the
    band is one pair of integers whose bits hold the steps between its cells.
    """
    if len(a) < len(b):
        a, b = b, a
    start, end = 0, len(b)
    while start < end and a[start] == b[start]:
        start += 1
    shift = len(a) - len(b)
    while end > start and a[end + shift - 1] == b[end - 1]:
        end -= 1
    a, b = a[start:end + shift], b[start:end]
    if shift > limit:
        return limit + 1
    if not b:
        return len(a)
    band = min(limit, len(a))
    places: dict = {}
    for at, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << at
    mask = (1 << 2 * band + 1) - 1
    rises, falls = mask >> band << band, 0
    distance = band
    for column, word in enumerate(b, 1):
        equal = places.get(word, 0)
        move = column - band - 1
        equal = (equal >> move if move >= 0 else equal << -move) & mask
        level = (((equal & rises) + rises) ^ rises | equal | falls) & mask
        right_up = falls | ~(level | rises) & mask
        right_down = level & rises
        last = len(a) - column + band
        if last >= 2 * band:
            distance += not level >> 2 * band & 1
        else:
            distance += (right_up >> last & 1) - (right_down >> last & 1)
        level >>= 1
        rises = right_down | ~(level | right_up) & mask
        falls = level & right_up
    return min(distance, limit + 1)


def word_counts(words: list[bytes]) -> np.ndarray:
    """How many words fall into each bucket; an edit changes two buckets by one at most."""
    places = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(BUCKETS)
    return np.minimum(np.bincount(places.astype(np.int64), minlength=BUCKETS), 10_000).astype(np.int16)


def links_within(members: Sequence[tuple[int, int, list[int], str | None]], at: int, similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all near copies among texts that share sketch number ``at``.

    Members are (side, id, sketches, text); those of one side are not compared,
    except on side 0. Pairs that share an earlier sketch are left to that one's group.
    """
    sides, ids, sketches = (np.array([m[part] for m in members]) for part in range(3))
    # Texts are cut into words when they are needed: the words of a whole group would take many times its texts.
    counted = [(len(words), word_counts(words)) for words in (words_of(m[3]) for m in members)]
    sizes, counts = np.array([size for size, _ in counted]), np.stack([count for _, count in counted])
    classes = np.arange(len(members))
    for i in range(1, len(members)):
        wanted = (ids[:i] != ids[i]) & ((sides[:i] != sides[i]) | (sides[i] == 0))
        others = np.flatnonzero(wanted & ((sketches[:i] == sketches[i]).argmax(1) == at))
        limits = ((1 - similarity) * np.maximum(sizes[others], sizes[i]) + 1e-9).astype(np.int64)
        steps = counts[others] - counts[i]
        least = np.maximum(np.maximum(steps, 0).sum(1), np.maximum(-steps, 0).sum(1))
        words: list[bytes] | None = None
        for other, limit in zip(others[least <= limits].tolist(), limits[least <= limits].tolist()):
            if classes[other] == classes[i]:
                continue
            words = words_of(members[i][3]) if words is None else words
            if banded_distance(words, words_of(members[other][3]), limit) <= limit:
                classes[classes == classes[i]] = classes[other]
                yield max(members[i][1], members[other][1]), min(members[i][1], members[other][1])


def sketched(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text's words, and its sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, sketches = [], np.zeros((batch.num_rows, SKETCHES), np.int64)
            for row, text in enumerate(batch.column(1)):  # only one text is held as words at a time
                words = words_of(text.as_py())
                contents.append(xxhash.xxh3_128_digest(b" ".join(words)))
                sketches[row] = order_sketches(words)
            offsets = pa.array(np.arange(0, sketches.size + 1, SKETCHES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(contents, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(sketches.ravel()))],
                ["doc_id", "content", "sketches"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, content binary, sketches array<long>")


def shared_sketches(texts: DataFrame) -> DataFrame:
    """(doc_id, shared): for each text the numbers of the sketches that others have too, and the blocks of their groups.

    Sketches one by one take many times the stored table, by whose size Spark
    would broadcast them through the driver, so both sides are merged.
    """
    sketches = texts.select(F.col("first").alias("doc_id"), F.posexplode("sketches").alias("at", "sketch"))
    groups = sketches.groupBy("at", "sketch").agg(F.count("*").alias("n")).where("n > 1")
    return sketches.join(groups.hint("merge"), ["at", "sketch"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("at", F.ceil(F.col("n") / BLOCK).alias("blocks"))).alias("shared"))


def matching_pairs(texts: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of near copies, a > b, that join all near copies which share a sketch.

    Large groups are cut into blocks, and every two blocks are compared in a place of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        links = (link for (_, at), group in groupby(rows, lambda row: row[:2])
                 for link in links_within([row[2:] for row in group], at, similarity))
        while some := list(islice(links, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()) for ids in zip(*some)], ["a", "b"])

    # Merged, not broadcast: this table is many times as large as its file.
    shared = stored(shared_sketches(texts), "shared").hint("merge")
    members = docs.select("doc_id", "text").join(
        shared.join(texts.select(F.col("first").alias("doc_id"), "sketches"), "doc_id"), "doc_id")
    blocks = members.select("*", F.explode("shared").alias("group")).select("*", "group.*").withColumn(
        "own", F.expr("pmod(xxhash64(doc_id), blocks)")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    placed = blocks.select(
        F.expr("xxhash64(at, sketches[at], least(own, other), greatest(own, other))").alias("place"), "at",
        F.expr("int(sign(own - other))").alias("side"), "doc_id", "sketches", "text")
    return placed.repartition("place").sortWithinPartitions("place", "at", "doc_id").mapInArrow(run, "a long, b long")


def near_copy_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, and the smallest doc_id of its class.

    Texts of the same words are one text from the start. Null and empty texts
    have no words and are copies of each other. Rows that repeat a doc_id count
    as one document if their texts are alike. A row without a doc_id gets the
    class of its text, or null if no row of that text has an id.
    """
    sketches = stored(sketched(docs), "sketches")
    texts = stored(sketches.where("doc_id is not null").groupBy("content").agg(
        F.min(F.struct("doc_id", "sketches")).alias("least")).select(
        "content", F.col("least.doc_id").alias("first"), "least.sketches"), "texts")
    links = matching_pairs(texts, docs, similarity)
    classes = texts.join(components(links), texts["first"] == F.col("a"), "left").select(
        "content", F.coalesce("b", "first").alias("class_id"))
    return sketches.select("doc_id", "content").join(classes, "content", "left").select("doc_id", "class_id")


def near_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy class of every document under ``root``."""
    return near_copy_classes(read_documents(spark, root))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without near copies: the document with the smallest id of each class stays."""
    copies = stored(near_copy_classes(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("copy_id")).distinct(), "copies")
    return docs.join(broadcast_if_small(copies), docs["doc_id"] == copies["copy_id"], "left_anti")
