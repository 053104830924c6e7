"""Readers for manifests, processed tables and audio.

A corpus root holds one Parquet table per dataset (``manifest_rows``,
``clip_audio``, ``hypotheses``, ``asr_runs``, ``token_labels``). A folder of
loose clips can stand in for ``clip_audio`` through ``read_audio_folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.session import limit_clip_batches, ship_package

MANIFEST_COLUMNS = ("audio_path", "text", "language", "split", "speaker_id", "source",
                    "recorded_at", "batch_file", "received_at")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One named Parquet table under ``root``."""
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def read_manifest_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manifest_rows")


def read_clip_audio(spark: SparkSession, root: str) -> DataFrame:
    """The clips under ``root``. The session's batches are kept small from here on."""
    limit_clip_batches(spark)
    return read_table(spark, root, "clip_audio")


def read_hypotheses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hypotheses")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asr_runs")


def read_token_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "token_labels")


def read_manifest_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A manifest CSV with a header; every column stays a string.

    Standard quoting: fields in double quotes, embedded quotes doubled.
    ``NA`` stays text. An empty unquoted field is null and a quoted empty
    field is the empty string. ``multi_line`` allows newlines inside quoted
    fields, at the cost of reading each file in one task.
    """
    return (spark.read
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            # Unquoted empty fields come back as this token, so it must be
            # one that never occurs in text (NUL); quoted empty fields then
            # stay empty strings instead of also turning null.
            .option("nullValue", "\u0000")
            .option("multiLine", multi_line)
            .option("inferSchema", False)
            .csv(path))


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """A folder of processed-manifest Parquet parts; other files are skipped."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)


def qualified(spark: SparkSession, root: str) -> str:
    """``root`` as file listings spell it: absolute, with its scheme and a final slash."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system.makeQualified(path).toString().rstrip("/") + "/"


def read_audio_folder(spark: SparkSession, root: str, glob: str = "*.wav",
                      recursive: bool = True) -> DataFrame:
    """Loose audio files under ``root`` as a clip table.

    audio_path is made relative to ``root`` so it matches manifest paths.
    Note that the binary-file source skips zero-byte files.
    """
    prefix = qualified(spark, root)
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", recursive)
             .load(root))
    return files.select(
        F.substring("path", len(prefix) + 1, 1 << 30).alias("audio_path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"))


def file_paths(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Existing file paths under ``root`` (relative), without reading bytes.

    Selecting only path columns lets the binary-file source skip the content.
    """
    prefix = qualified(spark, root)
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True)
             .load(root)
             .select("path"))
    return files.select(
        F.substring("path", len(prefix) + 1, 1 << 30).alias("audio_path"))
