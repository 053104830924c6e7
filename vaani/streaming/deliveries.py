"""Incremental merge of delivered manifest files into the processed table.

Each delivery (the rows of one ``batch_file``) is cleaned like a full
preprocessing run and merged by the four-column key: an existing key takes
the incoming row when its ``received_at`` is later or equal. Deliveries apply
in order of their earliest arrival, ties by file name.

All pending deliveries are merged in one job into a table with one row per
key (``vaani.sources.keyed_table``), and applied delivery names are recorded,
so a re-run skips them. Of each key the latest received_at, then the latest
delivery stays, as if the deliveries were merged one by one. A run that broke
off before recording its deliveries is repeated over the same version.

Durations are joined when the table is read, so a row whose clip arrives
after its delivery appears as soon as the clip has been probed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from vaani.config import KEY_COLUMNS, PreprocessConfig
from vaani.operators import manifest as M
from vaani.sources import keyed_table
from vaani.sources.tables import MANIFEST_COLUMNS


def _applied(spark: SparkSession, log_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log_path)
    except AnalysisException:
        return None


def pending_deliveries(spark: SparkSession, manifest_rows: DataFrame, log_path: str) -> tuple[DataFrame, int]:
    """Deliveries of ``manifest_rows`` that the log does not name, and the
    number the first of them gets: batch_file and seq, counted on in order of
    the earliest arrival, ties by file name."""
    deliveries = manifest_rows.groupBy("batch_file").agg(F.min("received_at").alias("first_received_at"))
    applied = _applied(spark, log_path)
    start = 0
    if applied is not None:
        deliveries = deliveries.join(applied.select("batch_file"), "batch_file", "left_anti")
        start = applied.agg(F.coalesce(F.max("seq") + 1, F.lit(0))).first()[0]
    # One row per delivery file: ordering them in a single window is cheap.
    ordered = deliveries.select("batch_file", (
        F.row_number().over(Window.orderBy("first_received_at", "batch_file")) - 1 + F.lit(start))
        .cast("bigint").alias("seq"))
    return ordered.checkpoint(), start


def apply_deliveries(spark: SparkSession, manifest_rows: DataFrame, table_path: str,
                     config: PreprocessConfig | None = None) -> int:
    """Merge every delivery of ``manifest_rows`` not yet applied to the
    table at ``table_path``. Returns the number of deliveries applied."""
    M.require_columns(manifest_rows)
    log_path = f"{table_path}/_applied"
    ordered, start = pending_deliveries(spark, manifest_rows, log_path)
    pending = ordered.count()
    if pending == 0:
        return 0
    rows = M.clean_rows(manifest_rows.join(ordered, "batch_file"), config)
    keyed_table.merge(rows, f"{table_path}/rows", start, KEY_COLUMNS, ["received_at", "seq"])
    ordered.write.mode("append").parquet(log_path)
    return pending


def merged_table(spark: SparkSession, table_path: str, probes: DataFrame,
                 config: PreprocessConfig | None = None) -> DataFrame:
    """The processed table: per key, the row with the latest received_at,
    later deliveries winning ties, where ``probes`` holds a usable clip."""
    folded = M.usable_rows(keyed_table.read(spark, f"{table_path}/rows").drop("seq"), probes, config)
    ordered = [c for c in MANIFEST_COLUMNS if c in folded.columns]
    return folded.select(*ordered, *[c for c in folded.columns if c not in ordered])
