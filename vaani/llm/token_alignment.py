"""Two vocabularies side by side: which token of one covers which token of the other.

Both tokenizers report where their tokens lie. These places only cut a text
between characters, so tokens that end inside a character are placed by the
bytes they stand for.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from typing import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaani.llm.workspace import broadcast_if_small, read_documents, stored, tokenizer_path

# Byte-level vocabularies write these bytes as the characters of the same number, the others from 256 on.
SHOWN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in SHOWN_BYTES} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in SHOWN_BYTES)}
SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, "
          "times array<int>")


# How many tokens of each vocabulary; their ids between common ends, as "a1,a2|b1;a3|b2,b3;"; and one 64-bit value,
# (a << 32) + b, per pair of overlapping tokens. A plain tuple, which Python's garbage collector need not visit.
Alignment = tuple[int, int, str, bytes]


def byte_ends(coarse: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end: at ``coarse``, or by their decoded ``sizes`` where that is ``inside`` a character."""
    decoded = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(inside, -1, np.arange(len(sizes))))
    return np.where(last < 0, decoded, coarse[last] + decoded - decoded[last])


def words_of(text: str | None) -> list[str]:
    """A text cut at its single spaces."""
    return re.split(r"(?<=\S) (?=\S)", text) if text else []


def flat(lists: Iterable[Sequence[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


class Aligner:
    """Aligns a byte-level vocabulary (A) with a piece vocabulary that has byte tokens (B).

    Texts get a space in front for A; B adds it by itself. Neither joins
    characters across a single space between words, so every distinct word is
    aligned once and remembered.
    """

    def __init__(self, byte_level: str, pieces: str, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        shown = self.a.get_vocab()
        self.a_bytes = [b""] * (max(shown.values()) + 1)
        for token, i in shown.items():
            self.a_bytes[i] = bytes(BYTE_OF[c] for c in token)
        written = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in written):
            raise ValueError("the piece vocabulary joins words across spaces")
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(written)]
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        # Each id as written in a group's A or B side: before another id of that side, or as its last one.
        self.written = np.array([f"{i}{mark}" for many, marks in ((len(self.a_bytes), ",|"), (len(written), ",;"))
                                 for i in range(many) for mark in marks], dtype=object)
        self.known: dict[str, Alignment | None] = {}
        self.max_words = max_words

    def align(self, text: str | None) -> Alignment | None:
        """The alignment of a text; None if it is null or empty, or if tokens don't give back its bytes."""
        if not text:
            return None
        words = words_of(text)
        self.learn(words)
        found = [self.known[word] for word in words]
        if None in found:
            return None
        n_a, n_b, groups, links = zip(*found)
        return sum(n_a), sum(n_b), "".join(groups), b"".join(links)

    def learn(self, words: Iterable[str]) -> None:
        """Align those of ``words`` that are new; all of them are known afterwards."""
        words = dict.fromkeys(words)
        new = [word for word in words if word not in self.known]
        if new and len(self.known) + len(new) > self.max_words:
            self.known.clear()
            new = list(words)
        for start in range(0, len(new), 10_000):
            self._align_words(new[start:start + 10_000])

    def _align_words(self, words: list[str]) -> None:
        encoded = self.a.encode_batch([" " + word for word in words], add_special_tokens=False)
        pieces = [found.pieces for found in self.b.encode(words, return_type="proto", num_threads=1)]
        a_ids, b_ids = [found.ids for found in encoded], [[piece.id for piece in found] for found in pieces]
        whole = [word for word, a, b in zip(words, a_ids, b_ids) if b"".join([self.a_bytes[i] for i in a])
                 == b"".join([self.b_bytes[i] for i in b]) == b" " + word.encode()]
        if len(whole) < len(words):
            self.known.update(dict.fromkeys(words))
            if whole:
                self._align_words(whole)
            return
        # All words are placed behind each other, each with its space in front.
        n_a, n_b = (np.array([*map(len, ids)]) for ids in (a_ids, b_ids))
        points = np.frombuffer("".join([" " + word for word in words]).encode("utf-32-le"), np.uint32)
        places = np.cumsum(np.append(0, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)))
        first = np.cumsum([0, *(len(word) + 1 for word in words)])
        spans = flat(chain.from_iterable(found.offsets for found in encoded)).reshape(-1, 2)
        spans += np.repeat(first[:-1], n_a)[:, None]
        a, b = flat(a_ids), flat(b_ids)
        a_ends = byte_ends(places[spans[:, 1]], np.append(spans[1:, 0] < spans[:-1, 1], False), self.a_sizes[a])
        spans = flat((piece.begin, piece.end) for found in pieces for piece in found).reshape(-1, 2)
        b_ends = byte_ends(spans[:, 1] + 1 + np.repeat(places[first[:-1]], n_b), spans[:, 0] == spans[:, 1],
                           self.b_sizes[b])
        cuts, shared = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends)
        links = ((a[np.searchsorted(a_ends, cuts)] << 32) + b[np.searchsorted(b_ends, cuts)]).tobytes()
        links_end = 8 * np.searchsorted(cuts, places[first[1:]], side="right")
        # Group by group, first A's ids, then B's.
        groups = np.concatenate([np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)])
        ends = np.concatenate([a_ends, b_ends]) == shared[groups]
        rows = np.concatenate([2 * a, 2 * (b + len(self.a_bytes))]) + ends
        written = self.written[rows[np.argsort(groups, kind="stable")]].tolist()
        start = links_start = 0
        for word, in_a, in_b, end in zip(words, n_a.tolist(), n_b.tolist(), links_end.tolist()):
            stop = start + in_a + in_b
            self.known[word] = in_a, in_b, "".join(written[start:stop]), links[links_start:end]
            start, links_start = stop, end


@lru_cache(maxsize=2)
def worker_aligner(byte_level: str, pieces: str) -> Aligner:
    """The worker's aligner for two vocabulary files, made on first use."""
    return Aligner(byte_level, pieces)


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The alignment of every row of ``docs`` (doc_id, text) under two vocabulary files.

    ``groups`` holds the ids between common ends as 'a1,a2|b1;a3|b2,b3', and
    ``pairs`` each different link as (a << 32) + b, with ``times`` it occurs.
    Texts that are null, empty, or not given back exactly by both vocabularies
    have no tokens. Rows are kept one by one; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(byte_level, pieces)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts, rows = part.column(1).to_pylist(), []
                aligner.learn(chain.from_iterable(map(words_of, texts)))
                for text in texts:
                    n_a, n_b, groups, links = aligner.align(text) or (0, 0, "", b"")
                    pairs, times = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                    rows.append((n_a, n_b, groups.count(";"), len(links) // 8, groups[:-1], pairs,
                                 times.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), *map(pa.array, zip(*rows))],
                    [field.split()[0] for field in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How many rows of ``pairs`` (pairs) hold each link, and whether its first token has no more frequent one."""
    counts = pairs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = stored(counts, "token-pairs")
    token = F.shiftright("pair", 32).alias("token")
    highest = counts.groupBy(token).agg(F.max("documents").alias("highest"))
    return (counts.select("*", token).join(highest, "token")
            .select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")))


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """How well the tokens of two vocabularies match in each document under ``root``.

    Links are weighed by the number of documents that hold them; ``n_best``
    counts those that are the usual partner of their first token.
    """
    aligned = aligned_documents(read_documents(spark, root), tokenizer_path("byte_bpe_50k.json"),
                                tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    facts = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    documents = stored(aligned.select("*", digest).select(*facts, "pairs", "times", F.monotonically_increasing_id()
                                                          .alias("row")), "aligned-documents")
    counts = broadcast_if_small(stored(pair_counts(documents), "weighed-pairs"))
    links = documents.select("row", *facts, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", *facts, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    return links.join(counts, "pair", "left").groupBy("row", *facts).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("documents")), F.lit(0)).alias("count_sum")).select(
        *facts[:-1], "n_best", "count_sum", "groups_sha256")
