"""Shared helpers: table access and written intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.session import scratch_path, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    The written copy cuts the lineage, so a lost executor never repeats the
    steps before it, and its true size lets Spark broadcast it when small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Values of up to 16 bytes that a broadcast may hold: 32 MB.
BROADCAST_VALUES = 2_000_000


def broadcast_if_small(table: DataFrame, values: str = "1") -> DataFrame:
    """``table``, a written one, marked for broadcast if it is proven small.

    ``values`` is an expression for the number of short values in a row.
    Beyond the limit the table comes back unmarked and joins by a shuffle.
    """
    held = table.agg(F.expr(f"sum({values})")).first()[0] or 0
    return F.broadcast(table) if held <= BROADCAST_VALUES else table


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
