"""Parquet tables that hold one row per key after every merge.

Rows are dealt into buckets by key. A merge rewrites only the buckets that
its rows fall into, as new files, and then writes the list of live buckets.
Readers follow the newest list, so they never see half a merge, and a merge
repeated after a failure replaces its own files. Superseded files stay for
readers that still use them; ``live_paths`` tells which ones are needed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _live(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The version that holds each bucket, by the newest list (``before`` a version)."""
    try:
        lists = spark.read.schema("bucket int, held_by bigint, version bigint").parquet(f"{path}/live")
    except AnalysisException:  # nothing merged yet
        return {}
    if before is not None:
        lists = lists.where(F.col("version") < before)
    newest = lists.where(F.col("version") == lists.agg(F.max("version")).scalar())
    return {row.bucket: row.held_by for row in newest.collect()}


def live_paths(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """The folder of each bucket's current rows."""
    return {bucket: f"{path}/rows/version={version}/bucket={bucket}"
            for bucket, version in _live(spark, path, before).items()}


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows."""
    return spark.read.parquet(*live_paths(spark, path).values())


def merge(rows: DataFrame, path: str, version: int, key: Sequence[str], order_by: Sequence[str],
          buckets: int = 64) -> None:
    """Bring ``rows`` into the table: of each key, the row that is last by ``order_by`` stays.

    Of equal rows, the incoming one wins. ``version`` counts up from merge to
    merge, and a merge that broke off is repeated under its own. ``buckets``
    may not change during a table's life; size it so that one bucket's rows are
    rewritten in a task.
    """
    spark = rows.sparkSession
    incoming = rows.withColumns({"_new": F.lit(1), "bucket": F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")})
    incoming = incoming.checkpoint()
    touched = [row.bucket for row in incoming.select("bucket").distinct().collect()]
    live = _live(spark, path, version)
    stored = live_paths(spark, path, version)
    earlier = [stored[bucket] for bucket in touched if bucket in stored]
    if earlier:
        old = spark.read.schema(rows.schema).parquet(*earlier)
        incoming = incoming.unionByName(old.withColumns(
            {"_new": F.lit(0), "bucket": F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")}))
    values = [c for c in rows.columns if c not in key]
    last = F.max_by(F.struct(*values), F.struct(*order_by, "_new")).alias("_row")
    merged = incoming.groupBy("bucket", *key).agg(last).select(
        "bucket", *[F.col("_row")[c].alias(c) if c in values else F.col(c) for c in rows.columns])
    target = f"{path}/rows/version={version}"
    if touched:
        merged.repartition(len(touched), "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
    elif not live:  # an empty table still has columns
        touched = [0]
        merged.drop("bucket").coalesce(1).write.mode("overwrite").parquet(f"{target}/bucket=0")
    live |= dict.fromkeys(touched, version)
    (spark.createDataFrame(list(live.items()), "bucket int, held_by bigint").coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/live/version={version}"))
