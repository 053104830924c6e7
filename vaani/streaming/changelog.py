"""Keyed changelog tables: the sink shared by streaming and incremental jobs.

A changelog is a Parquet folder partitioned by ``batch``. Every micro-batch
(or merge) writes only its own partition, replacing it, so a retried batch
rewrites the same files instead of adding copies. A batch without rows still
writes its columns, so that the table can always be read. The current table
is the latest row per key, chosen by an ordering column and then by batch;
folding is an aggregate (``max_by``), so one key's history never has to be
gathered into a window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one batch's rows as partition ``batch=<batch_id>``, replacing it."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch={int(batch_id)}")


def read_log(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)


def fold_latest(log: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """Latest row per key by (``order_by``..., batch); other columns come
    from that row."""
    values = [c for c in log.columns if c not in key and c != "batch"]
    rank = F.struct(*[F.col(c) for c in order_by], F.col("batch"))
    folded = log.groupBy(*key).agg(F.max_by(F.struct(*values), rank).alias("_row"))
    return folded.select(*key, *[F.col("_row")[c].alias(c) for c in values])
