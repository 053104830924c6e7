"""Writers for processed manifests, CSV exports, metrics and audio tables.

Every writer replaces earlier output at its path and writes in parallel,
one file per partition; nothing is funnelled through the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


def write_processed(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite the processed manifest as Parquet (optionally by split)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_manifest_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """CSV with a header, double-quote quoting with doubled embedded quotes.

    Leading and trailing spaces are kept, nulls are empty unquoted fields and
    empty strings are written as ``""`` so the two stay distinct on read.
    """
    (df.write.mode("overwrite").partitionBy(*partition_by)
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""')
     .option("nullValue", "")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; a one-row frame gives one object."""
    df.write.mode("overwrite").json(path)


def write_results_csv(df: DataFrame, path: str) -> None:
    """A results table as CSV with a header."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_audio_table(df: DataFrame, path: str) -> None:
    """Encoded clips as a Parquet table with a binary column."""
    df.write.mode("overwrite").parquet(path)
