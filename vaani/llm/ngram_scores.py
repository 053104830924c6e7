"""Language-model scores of documents by stupid backoff, from the corpus's own n-grams.

Documents are dealt into blocks. A block reduces its n-grams to distinct hashes
with counts and sends each to the shard its hash names, so a frequent n-gram is
one entry per block. Shards add up the count tables and answer every block; the
block then joins the counts to its n-grams position by position and sums the
scores per document.

An n-gram seen ``min_count`` times or more scores count / count of its context;
otherwise ``backoff`` is paid and the next shorter n-gram is tried. An n-gram
that only one place uses therefore never vouches for itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.llm.words import words_of
from vaani.llm.workspace import read_documents

MIX = np.uint64(0x9E3779B97F4A7C15)


def block_grams(texts: Iterable[str | None], order: int) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Words per text, and one by one for n = 1..order the hash of the n-gram that ends at each word.

    Where a text has fewer than n words up to there, the hash is 0.
    """
    hashed = [np.fromiter(map(xxhash.xxh3_64_intdigest, words_of(text)), np.uint64) for text in texts]
    sizes = np.array([len(x) for x in hashed], np.int64)
    hashes = np.concatenate([*hashed, np.zeros(0, np.uint64)])

    def grams() -> Iterator[np.ndarray]:
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        current = hashes | np.uint64(1)
        yield current
        for n in range(1, order):
            longer = np.zeros_like(hashes)
            longer[1:] = (current[:-1] * MIX + hashes[1:]) * MIX
            longer ^= longer >> np.uint64(31)
            longer |= np.uint64(1)
            for early in range(n):
                at = starts + early
                longer[at[at < len(longer)]] = 0
            current = longer
            yield current

    return sizes, grams()


def answered(grams: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The count of each n-gram, from a ``table`` of counts in the order of the distinct hashes."""
    order = np.argsort(grams)
    ascending = grams[order]
    place = np.zeros(len(grams), np.uint32)
    np.cumsum(ascending[1:] != ascending[:-1], dtype=np.uint32, out=place[1:])
    counts = np.empty(len(grams), np.uint32)
    counts[order] = table[place]
    counts[grams == 0] = 0
    return counts


def squeeze(values: np.ndarray) -> bytes:
    """``values`` without loss: their number, then their bytes by significance, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueeze(raw: bytes, kind: str) -> np.ndarray:
    count, width = int.from_bytes(raw[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(raw[8:], count * width, "zstd", asbytes=True), np.uint8) if count else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).reshape(count)


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4, min_count: int = 2,
                    block_bytes: int = 24 << 20) -> DataFrame:
    """doc_id, n_words, ``log_score`` (natural, summed over the words) and ``mean_log_score``.

    A word is judged by the ``order - 1`` words before it. All rows of ``docs``
    (doc_id, text) feed the counts and are scored. A text without words, null
    or empty, scores 0 with a null mean; repeated rows count and are scored
    one by one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    shards = blocks
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard is a range of hashes, so the steps between its hashes are small.
        edges = np.array([(shard << 64) // shards for shard in range(shards)], np.uint64)
        texts = chain.from_iterable(batch.column("text").to_pylist() for batch in batches)
        for n, hashes in enumerate(block_grams(texts, order)[1]):
            found, counts = np.unique(hashes, return_counts=True)
            bounds = np.append(np.searchsorted(found, edges), len(found))
            rows = []
            for shard in range(shards):
                part = slice(bounds[shard], bounds[shard + 1])
                # Every shard tells every block how many words it has seen, so only longer n-grams can be left out.
                if n == 0 or part.start < part.stop:
                    rows.append((key[0].as_py(), shard, n, squeeze(np.diff(found[part], prepend=np.uint64(0))),
                                 squeeze(counts[part].astype("<u4"))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] * 2)],
                    ["block", "shard", "n", "grams", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        sent = [np.cumsum(unsqueeze(x, "<u8"), dtype=np.uint64) for x in table["grams"].to_pylist()]
        counts = [unsqueeze(x, "<u4") for x in table["counts"].to_pylist()]
        found, inverse = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.bincount(inverse, np.concatenate(counts), len(found)).astype("<u8")
        answers = np.split(totals[inverse], np.cumsum([len(x) for x in sent])[:-1])
        return pa.table([table["block"], table["shard"], table["n"],
                         pa.array([squeeze(np.minimum(x, 0xFFFFFFFF).astype("<u4")) for x in answers], pa.binary()),
                         pa.array([int(totals.sum())] * len(sent), pa.int64())], ["block", "shard", "n", "totals", "seen"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, grams = block_grams(texts["text"].to_pylist(), order)
        answers = answers.sort_by([("n", "ascending"), ("shard", "ascending")])
        words = sum(answers.filter(pc.equal(answers["n"], 0))["seen"].to_pylist())
        scores = context = None
        for n, hashes in enumerate(grams):
            parts = answers.filter(pc.equal(answers["n"], n))["totals"].to_pylist()
            counts = answered(hashes, np.concatenate([np.zeros(0, "<u4"), *(unsqueeze(x, "<u4") for x in parts)]))
            if n == 0:
                scores = np.log(np.maximum(counts, 1) / max(words, 1))
            else:
                scores[hashes > 0] += np.log(backoff)
                known = np.flatnonzero(counts >= min_count)
                scores[known] = np.log(counts[known] / np.maximum(context[known - 1], 1))
            context = counts
        ends = np.cumsum(sizes)
        running = np.concatenate([[0.0], np.cumsum(scores)])
        sums = running[ends] - running[ends - sizes]
        return pa.table([texts["doc_id"], pa.array(sizes), pa.array(sums)], ["doc_id", "n_words", "log_score"])

    sent = dealt.groupBy("block").applyInArrow(count, "block long, shard long, n long, grams binary, counts binary")
    answers = sent.groupBy("shard", "n").applyInArrow(add_up, "block long, shard long, n long, totals binary, seen long")
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.expr("case when n_words > 0 then log_score / n_words end"))


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """The backoff score of every document under ``root``."""
    return score_documents(read_documents(spark, root))
