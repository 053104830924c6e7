"""Training labels: collation into padded batches, profiles, staleness, and
tokenization to and from text.

Collation follows the trainer's collator: fixed-size batches in example
order, labels padded with -100 to the batch's longest (by position), and a
leading start token dropped from the whole batch only when every row of the
batch starts with it.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import groupby
from typing import Any, Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

PAD_LABEL = -100
BOS_ID = 1
EOS_ID = 2
PAD_ID = 0
# Token ids 0-2 are reserved (pad, start, end); tokenizer ids are shifted
# past them.
ID_OFFSET = 3
MAX_LABEL_LEN = 225
TokenizerFactory = Callable[[], Any]


def global_row_index(df: DataFrame, order_by: str, name: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order_by`` order.

    Rows are range-partitioned on the key and sorted within partitions;
    per-partition counts (one row per partition) give each partition's
    offset. The range-partitioned data is checkpointed to the shared
    checkpoint folder so both uses see the same partitions and lineage is
    cut. No step gathers the rows into one task.
    """
    # Without an explicit count, adaptive execution may coalesce small range
    # partitions; the ids are read after that, so they stay consistent.
    ranged = df.repartitionByRange(partitions, order_by) if partitions else df.repartitionByRange(order_by)
    ranged = (ranged.sortWithinPartitions(order_by)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so a single ordered window over it is small.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_pid", "_offset")
    w = Window.partitionBy("_pid").orderBy(order_by)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.row_number().over(w) - 1).cast("bigint"))
            .drop("_pid", "_offset"))


def assign_batches(examples: DataFrame, batch_size: int = 4, order_by: str = "example_id") -> DataFrame:
    """batch_id = rank div batch_size and slot = rank mod batch_size, ranks
    in ``order_by`` order from 0; the last batch may be short."""
    ranked = global_row_index(examples, order_by)
    return (ranked.withColumn("batch_id", F.floor(F.col("rank") / batch_size).cast("bigint"))
            .withColumn("slot", (F.col("rank") % batch_size).cast("int"))
            .drop("rank"))


def pad_and_strip(batched: DataFrame, bos_id: int = BOS_ID, labels: str = "labels") -> DataFrame:
    """Pad labels with -100 to the batch's longest, then drop the first
    element of every row when all rows of the batch start with ``bos_id``.

    Adds ``stripped`` (whether the batch lost its start token). Windows are
    partitioned by batch, so each holds at most batch_size rows.
    """
    batch = Window.partitionBy("batch_id")
    longest = F.max(F.size(labels)).over(batch)
    padded = F.concat(F.col(labels), F.array_repeat(F.lit(PAD_LABEL), longest - F.size(labels)))
    with_pad = batched.withColumn(labels, padded)
    starts = F.coalesce(F.get(F.col(labels), 0) == F.lit(bos_id), F.lit(False))
    with_flag = with_pad.withColumn("stripped", F.bool_and(starts).over(batch))
    return with_flag.withColumn(
        labels, F.when(F.col("stripped"), F.slice(labels, 2, F.greatest(F.size(labels) - 1, F.lit(0))))
        .otherwise(F.col(labels)))


def collate_batches(token_labels: DataFrame, split: str = "train", batch_size: int = 4,
                    bos_id: int = BOS_ID) -> DataFrame:
    """Collated labels of one split: example_id, batch_id, slot, labels,
    stripped."""
    rows = token_labels.where(F.col("split") == split).select("example_id", "labels")
    return pad_and_strip(assign_batches(rows, batch_size), bos_id).select(
        "example_id", "batch_id", "slot", "labels", "stripped")


def label_length_stats(token_labels: DataFrame, bos_id: int = BOS_ID, max_len: int = MAX_LABEL_LEN) -> DataFrame:
    """Per split: examples, min / max / mean length, total tokens, rows
    without the start token and rows longer than ``max_len``."""
    n = F.size("labels")
    no_bos = (n == 0) | ~F.coalesce(F.get(F.col("labels"), 0) == F.lit(bos_id), F.lit(False))
    return (token_labels.groupBy("split")
            .agg(F.count(F.lit(1)).alias("num_examples"),
                 F.min(n).cast("int").alias("min_len"),
                 F.max(n).cast("int").alias("max_len_seen"),
                 F.avg(n).alias("mean_len"),
                 F.sum(n).cast("bigint").alias("total_tokens"),
                 F.count_if(no_bos).alias("without_bos"),
                 F.count_if(n > max_len).alias("over_max_len")))


def padding_waste(collated: DataFrame) -> DataFrame:
    """Batches, label positions, padding positions and its share, and
    batches that lost their start token, per split of collated labels."""
    per_batch = (collated.groupBy("split", "batch_id")
                 .agg(F.sum(F.size("labels")).alias("positions"),
                      F.sum(F.size(F.filter("labels", lambda x: x == F.lit(PAD_LABEL)))).alias("pad_positions"),
                      F.max(F.col("stripped").cast("int")).alias("stripped")))
    return (per_batch.groupBy("split")
            .agg(F.count(F.lit(1)).alias("num_batches"),
                 F.sum("positions").cast("bigint").alias("positions"),
                 F.sum("pad_positions").cast("bigint").alias("pad_positions"),
                 F.sum("stripped").cast("bigint").alias("stripped_batches"))
            .withColumn("pad_fraction", F.try_divide(F.col("pad_positions").cast("double"), F.col("positions")))
            .select("split", "num_batches", "positions", "pad_positions", "pad_fraction", "stripped_batches"))


def stale_labels(token_labels: DataFrame, manifest: DataFrame, processed: DataFrame) -> DataFrame:
    """Examples whose (audio_path, split) matches no processed row, with the
    reason: 'no_clip' (no manifest row names the path), 'rejected' (named
    but nothing of that path survived preprocessing) or 'other_split'."""
    kept = processed.select("audio_path", "split").distinct()
    stale = token_labels.select("example_id", "audio_path", "split").join(kept, ["audio_path", "split"], "left_anti")
    named = manifest.where(F.col("audio_path").isNotNull()).select("audio_path").distinct() \
        .withColumn("_named", F.lit(True))
    survived = processed.select("audio_path").distinct().withColumn("_survived", F.lit(True))
    flagged = stale.join(named, "audio_path", "left").join(survived, "audio_path", "left")
    reason = (F.when(F.col("_named").isNull(), "no_clip")
              .when(F.col("_survived").isNull(), "rejected")
              .otherwise("other_split"))
    return flagged.select("example_id", "audio_path", "split", reason.alias("reason"))


# --- tokenization -----------------------------------------------------------

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"


# How the default vocabulary cuts text before merging bytes.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load_tokenizer(path: str | None = None):
    """A byte-level BPE encoding for many scripts from a rank file, by default
    the one in the folder that ``TOKENIZER_DIR`` names. Loaded once per Python
    worker."""
    import base64

    import tiktoken

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as fh:
        ranks = {base64.b64decode(tok): int(rank) for tok, rank in (line.split() for line in fh if line.strip())}
    return tiktoken.Encoding("labels", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})


class PieceTokenizer:
    """A vocabulary of literal pieces: at each position the longest one that
    matches is taken, and ``unknown_id`` stands for one code point where none
    does. White space counts and nothing is normalized."""

    def __init__(self, ids: Mapping[str, int], unknown_id: int):
        longest_first = sorted(filter(None, ids), key=len, reverse=True)
        self.pattern = re.compile("|".join([*map(re.escape, longest_first), "."]), re.DOTALL)
        self.ids, self.unknown_id = dict(ids), unknown_id
        self.pieces = {i: piece for piece, i in ids.items()}
        self.n_vocab = max([unknown_id, *ids.values()]) + 1

    def encode_ordinary(self, text: str) -> list[int]:
        return [self.ids.get(piece, self.unknown_id) for piece in self.pattern.findall(text)]

    def decode(self, ids: Sequence[int]) -> str:
        return "".join(self.pieces.get(i, "\ufffd") for i in ids)


def decode_known(tokenizer, ids: Sequence[int], offset: int) -> str:
    """Text of ``ids``; an id outside the vocabulary appears as ``<id:N>``."""
    parts = []
    for known, run in groupby(ids, lambda i: offset <= i < tokenizer.n_vocab + offset):
        parts.append(tokenizer.decode([i - offset for i in run]) if known else "".join(f"<id:{i}>" for i in run))
    return "".join(parts)


def _encode_batches(prefix: Sequence[int], bos_id: int, eos_id: int, offset: int, tokenizer: TokenizerFactory):
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = tokenizer()
        head = [bos_id, *prefix]
        for batch in texts:
            yield pd.Series([None if t is None else head + [i + offset for i in enc.encode_ordinary(t)] + [eos_id]
                             for t in batch])

    return pandas_udf(encode, T.ArrayType(T.IntegerType()))


def tokenize(text: Column | str, prefix_ids: Sequence[int] = (), bos_id: int = BOS_ID, eos_id: int = EOS_ID,
             offset: int = ID_OFFSET, tokenizer: TokenizerFactory = load_tokenizer) -> Column:
    """Token ids of a transcript: start id, any language/task prefix ids set
    once for the run, the text's ids shifted by ``offset``, end id.

    ``tokenizer`` makes the model's own tokenizer in each worker: an object
    with ``encode_ordinary(text)``, ``decode(ids)`` and ``n_vocab``."""
    col = F.col(text) if isinstance(text, str) else text
    return _encode_batches(tuple(prefix_ids), bos_id, eos_id, offset, tokenizer)(col)


def own_ids(text: Column | str, tokenizer: TokenizerFactory, start_ids: Sequence[int] = (),
            end_ids: Sequence[int] = ()) -> Column:
    """A text in the ids of the caller's ``tokenizer`` as they are, between ids that the model expects."""
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = tokenizer()
        for batch in texts:
            yield pd.Series([None if t is None else [*start_ids, *enc.encode_ordinary(t), *end_ids] for t in batch])

    return pandas_udf(encode, T.ArrayType(T.LongType()))(text)


def _decode_batches(offset: int, tokenizer: TokenizerFactory):
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = tokenizer()
        for batch in ids:
            yield pd.Series([None if x is None else decode_known(enc, list(map(int, x)), offset) for x in batch])

    return pandas_udf(decode, T.StringType())


def decode_labels(labels: Column | str, special_ids: Sequence[int] = (PAD_ID, BOS_ID, EOS_ID),
                  pad_id: int = PAD_ID, offset: int = ID_OFFSET,
                  tokenizer: TokenizerFactory = load_tokenizer) -> Column:
    """Text of a label sequence: -100 becomes the pad id, special ids are
    skipped (array filters in the JVM), the rest is decoded in Arrow batches.
    Ids outside the tokenizer's vocabulary stay visible as ``<id:N>``."""
    col = F.col(labels) if isinstance(labels, str) else labels
    unmasked = F.transform(col, lambda x: F.when(x == F.lit(PAD_LABEL), F.lit(pad_id)).otherwise(x))
    specials = F.array(*[F.lit(i) for i in special_ids])
    kept = F.filter(unmasked, lambda x: ~F.array_contains(specials, x))
    return _decode_batches(offset, tokenizer)(kept)
