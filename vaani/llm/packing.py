"""Packing of documents into training windows of several lengths.

Documents are routed to the shortest window length (tier) that holds them;
documents beyond the longest tier first give up whole windows of that length.
Each tier's windows are opened by its own documents, the longest tier first,
and the gap behind them is filled from shorter tiers: whole documents that
fit, then one cut. Windows of one length are dealt into step groups of equal
token counts, so that every training step costs the same.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.llm.encoding import word_encoder
from vaani.llm.workspace import read_documents, tokenizer_path

TIERS = (512, 1024, 2048, 4096)
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, window int, step_group long")


def pack(sizes: list[int], tiers: tuple[int, ...] = TIERS) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Deal documents of the given token counts into windows.

    Yields (window length, [(document, start, length)]). Only the last
    windows of a call can have padding; they shrink to the shortest power of
    two that holds them.
    """
    longest = tiers[-1]
    waiting: list[tuple[int, int, int]] = []  # (tokens left, document, start), ascending
    for doc, size in enumerate(sizes):
        start = 0
        while size - start >= longest:
            yield longest, [(doc, start, longest)]
            start += longest
        if size > start:
            waiting.append((size - start, doc, start))
    waiting.sort()
    while waiting:
        left, doc, start = waiting.pop()
        window = next(t for t in tiers if t >= left)
        pieces, room = [(doc, start, left)], window - left
        while room and waiting:
            fit = bisect.bisect_right(waiting, (room, len(sizes), 0)) - 1
            if fit >= 0:
                left, doc, start = waiting.pop(fit)
            else:
                left, doc, start = waiting.pop(0)
                bisect.insort(waiting, (left - room, doc, start + room))
                left = room
            pieces.append((doc, start, left))
            room -= left
        yield (window if not room else max(1, 1 << (window - room - 1).bit_length())), pieces


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, tiers: tuple[int, ...] = TIERS,
                   pool_tokens: int = 1 << 21, step_tokens: int = 1 << 15) -> DataFrame:
    """One row per piece of a document (doc_id, text), with its token ids.

    Each task packs its own rows, ``pool_tokens`` at a time, so memory is
    bounded and nothing is shuffled. ``ids`` holds little-endian unsigned
    32-bit ids; ``offset`` is the piece's place in its sequence and ``window``
    the length the sequence is padded to. A null or empty text is one end id.
    Rows with equal doc_id are packed as documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary, end_id)
        first = TaskContext.get().partitionId() << 33
        made: dict[int, int] = defaultdict(int)
        sequence = 0

        def flush(pool: list[tuple[int | None, bytes]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for window, pieces in pack([len(ids) // 4 for _, ids in pool], tiers):
                group = made[window] * window // step_tokens
                made[window] += 1
                offset = 0
                for doc, start, length in pieces:
                    key, ids = pool[doc]
                    rows.append((key, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                                 first + sequence, offset, window, (first + group) * 16 + window.bit_length()))
                    offset += length
                sequence += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(),
                     pa.int32(), pa.int64()]
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            for at in range(0, len(rows), 5000):
                columns = zip(*rows[at:at + 5000])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        pool, tokens = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pool.append((key, ids := encoder.encode(text)))
                tokens += len(ids) // 4
                if tokens >= pool_tokens:
                    yield from flush(pool)
                    pool, tokens = [], 0
        yield from flush(pool)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def packed_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each piece of every document, their checksum, and where the piece lies."""
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where the pieces of the documents under ``root`` lie, with checksums in place of their ids."""
    return packed_pieces(spark, read_documents(spark, root), root).drop("ids")
