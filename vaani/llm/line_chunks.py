"""Removal of passages that repeat across documents, by content-defined chunks.

A text's lines are cut into chunks where a hash that rolls over the hashes of
two lines in a row says so. The cuts depend on these lines alone, so a passage
is cut alike wherever it stands. A passage seldom starts and ends at a cut;
therefore the beginnings and ends of chunks are looked up beside whole chunks,
and so is every pair of neighbouring lines with words, which finds passages that
no cut falls into. A chunk has a bounded number of lines, so the pieces of a
text grow in proportion to it. Pieces whose hash repeats anywhere are compared
byte by byte, the first place keeps them, and where
repeated pieces in a row reach the given number of words, their lines are
removed from all other places.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaani.llm.workspace import broadcast_if_small, read_documents, stored

PRIME = (1 << 61) - 1
BASE = 0x1B873593CC9E2D51 % PRIME
WINDOW = 2
LONGEST = 16
PART = 200  # texts whose pieces are held at a time while cutting
PIECE = "start long, stop long, first_word long, last_word long, hash long"


def pieces_of(text: str | None, long_line: int = 50) -> list[tuple[int, int, int, int, int]]:
    """Chunks, their beginnings and ends, and pairs of neighbouring lines: lines [start, stop), words [first, last), hash.

    A chunk ends after a line if the rolling hash over it and the line before
    is even (half of all lines), after ``LONGEST`` lines, and before and after
    a line of ``long_line`` words or more.
    """
    lines = (text or "").encode().split(b"\n")
    words, rolling, powers = [0], [0], [1]
    cuts = [0]
    for at, line in enumerate(lines):
        count, value = len(line.split()), xxhash.xxh3_64_intdigest(line)
        words.append(words[-1] + count)
        rolling.append((rolling[-1] * BASE + value + 1) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
        if count >= long_line and cuts[-1] != at:
            cuts.append(at)
        first = max(0, at + 1 - WINDOW)
        window = (rolling[-1] - rolling[first] * powers[at + 1 - first]) % PRIME
        if count >= long_line or window & 1 == 0 or at + 1 - cuts[-1] == LONGEST or at + 1 == len(lines):
            cuts.append(at + 1)
    spans = set()
    for start, stop in zip(cuts, cuts[1:]):
        spans.update((start, middle) for middle in range(start + 1, stop + 1))
        spans.update((middle, stop) for middle in range(start + 1, stop))
    filled = [at for at in range(len(lines)) if words[at + 1] > words[at]]
    spans.update((first, second + 1) for first, second in zip(filled, filled[1:]))
    return [(a, b, words[a], words[b], (rolling[b] - rolling[a] * powers[b - a]) % PRIME)
            for a, b in sorted(spans) if words[b] > words[a]]


def in_long_runs(pieces: DataFrame, min_words: int) -> DataFrame:
    """The pieces whose overlapping or adjoining neighbours reach ``min_words`` together.

    Places are compared by words, so blank lines between two pieces do not part them.
    """
    by_doc = Window.partitionBy("doc_id").orderBy("first_word", "last_word", "start", "stop")
    before = by_doc.rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.withColumn("opens", F.coalesce(F.col("first_word") > F.max("last_word").over(before), F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("opens").over(by_doc))
    whole = Window.partitionBy("doc_id", "run")
    return runs.withColumn("reach", F.max("last_word").over(whole) - F.min("first_word").over(whole)).where(
        F.col("reach") >= min_words).drop("opens", "run", "reach")


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, repeated): the lines, counted from 0, that each document repeats from elsewhere."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, PART) for batch in batches for at in range(0, batch.num_rows, PART)):
            ids, rows = [], []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found = pieces_of(text, min_words)
                ids += [doc_id] * len(found)
                rows += found
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, *zip(*rows))],
                                                 ["doc_id", "start", "stop", "first_word", "last_word", "hash"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, marks in zip(*(batch.column(i) for i in range(3))):
                lines, places = text.as_py().split("\n"), marks.values.flatten()
                for at in range(0, len(places[0]), 10_000):
                    part = [place.slice(at, 10_000) for place in places]
                    texts = ["\n".join(lines[start:stop]) for start, stop in zip(part[0].to_pylist(), part[1].to_pylist())]
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()] * len(texts), pa.int64()), *part, pa.array(texts)],
                                                     ["doc_id", "start", "stop", "first_word", "last_word", "piece"])

    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, f"doc_id long, {PIECE}"), "pieces")
    repeated = pieces.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    marked = stored(in_long_runs(pieces.join(repeated, "hash"), min_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop", "first_word", "last_word")).alias("marks")), "marks")
    wanted = broadcast_if_small(marked.select("doc_id"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").join(marked, "doc_id")
    copies = texts.select("doc_id", "text", "marks").mapInArrow(
        read, "doc_id long, start long, stop long, first_word long, last_word long, piece string")
    first = copies.groupBy("piece").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = copies.join(first, "piece").where("struct(doc_id, start) <> first").select(
        "doc_id", "start", "stop", "first_word", "last_word")
    return in_long_runs(again, min_words).select("doc_id", F.explode(F.expr("sequence(start, stop - 1)")).alias("line")).groupBy(
        "doc_id").agg(F.collect_set("line").alias("repeated"))


def without_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    """(row, removed_lines): each row of ``docs`` as one value, its text without repeated passages."""
    found = stored(repeated_lines(docs.where("doc_id is not null"), min_words), "repeats").withColumnRenamed("doc_id", "repeat_id")
    # The lines are the one element of an outer array, so that a text is split once, not once a line.
    kept = F.expr("""transform(array(split(row.text, '\n')), lines -> array_join(transform(
        array_except(sequence(0L, size(lines) - 1L), repeated), at -> lines[cast(at as int)]), '\n'))[0]""")
    joined = docs.select(F.struct(*docs.columns).alias("row")).join(
        broadcast_if_small(found, "size(repeated) + 1"), F.col("row.doc_id") == F.col("repeat_id"), "left")
    return joined.select(F.col("row").withField("text", F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(kept)).alias("row"),
                         F.coalesce(F.size("repeated"), F.lit(0)).alias("removed_lines"))


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_lines``.

    A passage counts from ``min_words`` words on. The copy in the document with
    the smallest doc_id stays. Null and empty texts and rows without a doc_id
    stay as they are. A text that consists of repeats alone becomes empty.
    Rows that share a doc_id lose the same lines. A column that is already
    named ``removed_lines`` is replaced.
    """
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return without_repeats(docs, min_words).select(*kept, "removed_lines")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` without its repeated passages."""
    return remove_repeats(read_documents(spark, root).select("doc_id", "text")).select("doc_id", "removed_lines", "text")


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str, min_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages removed from their texts, and ``n_chars`` to match."""
    row = F.col("row")
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("removed_lines") > 0, F.length("row.text")).otherwise(F.col("row.n_chars")))
    return without_repeats(docs, min_words).select(row.alias("row")).select("row.*")
