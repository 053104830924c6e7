"""Manifest cleaning: schema check, null drop, case folding, filters, dedup.

Each function takes and returns a DataFrame so they chain with
``DataFrame.transform``. All of them are plain column expressions that
Catalyst pushes toward the scan; none crosses into Python.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaani.config import KEY_COLUMNS, REQUIRED_COLUMNS, PreprocessConfig


def missing_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``df`` (case-sensitive), sorted."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail before any work when a required column is missing.

    Only the schema is consulted; no job is started.
    """
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"manifest lacks required columns: {missing}")
    return df


def required_columns_report(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS,
                            fail: bool = True) -> DataFrame:
    """One row per required name with whether the manifest has it.

    Raises ``ValueError`` listing the missing names when ``fail`` is set.
    """
    required = list(required)
    present = set(df.columns)
    report = df.sparkSession.createDataFrame(
        [(name, name in present) for name in required], "column_name string, present boolean")
    if fail:
        require_columns(df, required)
    return report


def text_normalized(col: Column | str = "text") -> Column:
    """Unicode lower-case, then strip leading and trailing U+0020 only.

    Tabs, newlines, no-break spaces and byte-order marks are kept.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.trim(F.lower(col), F.lit(" "))


def drop_incomplete(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.dropna(subset=list(required))


def normalize_text(df: DataFrame, col: str = "text") -> DataFrame:
    return df.withColumn(col, text_normalized(col))


def normalize_tags(df: DataFrame) -> DataFrame:
    """Lower-case language and split without trimming: ' hi' stays invalid."""
    return df.withColumns({"language": F.lower("language"), "split": F.lower("split")})


def filter_language(df: DataFrame, allowed: Iterable[str] = ("te", "hi", "en")) -> DataFrame:
    return df.where(F.col("language").isin(list(allowed)))


def filter_valid_split(df: DataFrame, splits: Iterable[str] = ("train", "validation", "test")) -> DataFrame:
    return df.where(F.col("split").isin(list(splits)))


def filter_text_length(df: DataFrame, min_chars: int = 1, max_chars: int = 300) -> DataFrame:
    """Inclusive bounds on code points of the (normalized) text."""
    return df.where(F.length("text").between(min_chars, max_chars))


def filter_duration(df: DataFrame, min_seconds: float = 0.5, max_seconds: float = 30.0) -> DataFrame:
    """Inclusive bounds; failed probes (-1.0) fall out here."""
    return df.where(F.col("duration_seconds").between(min_seconds, max_seconds))


def dedup_manifest(df: DataFrame, key: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    """One row per key; which copy supplies the other columns is arbitrary."""
    return df.dropDuplicates(list(key))


def select_split(df: DataFrame, split: str) -> DataFrame:
    """Rows of one split, exact match; the filter reaches the Parquet scan."""
    return df.where(F.col("split") == F.lit(split))


def normalize_manifest(df: DataFrame, config: PreprocessConfig | None = None) -> DataFrame:
    """Schema check, null drop, case folding, language / split / length
    filters and key dedup, in that order. Audio is not touched."""
    cfg = config or PreprocessConfig()
    return (require_columns(df)
            .transform(drop_incomplete)
            .transform(normalize_text)
            .transform(normalize_tags)
            .transform(lambda d: filter_language(d, cfg.allowed_languages))
            .transform(lambda d: filter_valid_split(d, cfg.valid_splits))
            .transform(lambda d: filter_text_length(d, cfg.text_min_chars, cfg.text_max_chars))
            .transform(dedup_manifest))


def attach_durations(df: DataFrame, probes: DataFrame) -> DataFrame:
    """Left join each row to its clip's probed duration; -1.0 when the path
    names no clip. ``probes`` is the narrow (audio_path, duration_seconds)
    table, so no audio bytes take part in the join."""
    durations = probes.select("audio_path", "duration_seconds")
    return (df.join(durations, "audio_path", "left")
            .withColumn("duration_seconds", F.coalesce("duration_seconds", F.lit(-1.0)))
            .select(*df.columns, "duration_seconds"))


def usable_rows(df: DataFrame, probes: DataFrame, config: PreprocessConfig | None = None) -> DataFrame:
    """Rows whose clip's probed duration lies within the configured bounds,
    with that ``duration_seconds``."""
    cfg = config or PreprocessConfig()
    return filter_duration(attach_durations(df, probes), cfg.min_duration_seconds, cfg.max_duration_seconds)


def preprocess(manifest: DataFrame, probes: DataFrame, config: PreprocessConfig | None = None) -> DataFrame:
    """Raw manifest rows to the processed manifest.

    Cleans and deduplicates, attaches each clip's probed duration and keeps
    durations within the configured inclusive bounds. Columns: the manifest's
    own, in order, plus ``duration_seconds``.
    """
    return usable_rows(normalize_manifest(manifest, config), probes, config)


REJECTION_REASONS = ("null", "language", "split", "text_length", "unreadable", "duration",
                     "duplicate", "kept")


def rejection_breakdown(manifest: DataFrame, probes: DataFrame,
                        config: PreprocessConfig | None = None) -> DataFrame:
    """How many raw rows each cleaning rule rejected first, plus the kept count.

    Rules in order: null, language, split, text_length, unreadable,
    duration, duplicate. Rows passing the first six are counted once per
    distinct key as kept and the rest as duplicates, so the whole breakdown
    is one aggregate with no per-key window.
    """
    cfg = config or PreprocessConfig()
    require_columns(manifest)
    text = text_normalized("text")
    lang = F.lower("language")
    split = F.lower("split")
    durations = probes.select("audio_path", "duration_seconds")
    rows = (manifest.select(*REQUIRED_COLUMNS)
            .join(durations, "audio_path", "left")
            .withColumn("duration_seconds", F.coalesce("duration_seconds", F.lit(-1.0))))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS])
    reason = (F.when(any_null, "null")
              .when(~lang.isin(list(cfg.allowed_languages)), "language")
              .when(~split.isin(list(cfg.valid_splits)), "split")
              .when(~F.length(text).between(cfg.text_min_chars, cfg.text_max_chars), "text_length")
              .when(F.col("duration_seconds") == -1.0, "unreadable")
              .when(~F.col("duration_seconds").between(cfg.min_duration_seconds, cfg.max_duration_seconds),
                    "duration")
              .otherwise("pass"))
    labelled = rows.select(reason.alias("reason"),
                           F.struct(F.col("audio_path"), text.alias("text"), lang.alias("language"),
                                    split.alias("split")).alias("key"))
    is_pass = F.col("reason") == "pass"
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REJECTION_REASONS[:6]]
    totals = labelled.agg(*counts,
                          F.count_if(is_pass).alias("passed"),
                          F.count_distinct(F.when(is_pass, F.col("key"))).alias("kept"))
    stacked = ", ".join(f"{i}, '{r}', `{r}`" for i, r in enumerate(REJECTION_REASONS[:6]))
    return (totals.withColumn("duplicate", F.col("passed") - F.col("kept"))
            .selectExpr(f"stack(8, {stacked}, 6, 'duplicate', duplicate, 7, 'kept', kept) "
                        "as (ord, reason, num_rows)")
            .orderBy("ord")
            .select("reason", F.col("num_rows").cast("bigint").alias("num_rows")))


def clean_rows(df: DataFrame, config: PreprocessConfig | None = None) -> DataFrame:
    """The cleaning steps of ``normalize_manifest`` without the dedup."""
    cfg = config or PreprocessConfig()
    return (require_columns(df)
            .transform(drop_incomplete)
            .transform(normalize_text)
            .transform(normalize_tags)
            .transform(lambda d: filter_language(d, cfg.allowed_languages))
            .transform(lambda d: filter_valid_split(d, cfg.valid_splits))
            .transform(lambda d: filter_text_length(d, cfg.text_min_chars, cfg.text_max_chars)))


def first_arrivals(manifest: DataFrame, probes: DataFrame,
                   config: PreprocessConfig | None = None) -> DataFrame:
    """Processed keys with the earliest ``received_at`` of the raw rows that
    normalize to each, as ``first_received_at``, plus duration_seconds."""
    keyed = (clean_rows(manifest, config)
             .groupBy(*KEY_COLUMNS)
             .agg(F.min("received_at").alias("first_received_at")))
    return usable_rows(keyed, probes, config)


def filter_existing_audio(df: DataFrame, clips: DataFrame) -> DataFrame:
    """Rows whose audio_path names an existing clip (exact match).

    A left semi join against the clip paths only: no bytes are read.
    """
    return df.join(clips.select("audio_path"), "audio_path", "left_semi").select(*df.columns)


def attach_audio(df: DataFrame, clips: DataFrame) -> DataFrame:
    """Each row with the bytes (``content``) and ``length`` of its clip.

    Rows are kept as they are, repeats included; a missing clip gives null.
    The join shuffles clip bytes once, keyed by path, unless the clips are
    stored in buckets (``vaani.sources.clip_files``); rows without a path go
    around it. Callers that only need a few columns of the audio should probe
    or decode first and join the narrow result instead.
    """
    audio = clips.select("audio_path", "length", "content")
    named = df.where(F.col("audio_path").isNotNull()).join(audio, "audio_path", "left")
    return named.select(*df.columns, "length", "content").unionByName(
        df.where(F.col("audio_path").isNull()), allowMissingColumns=True)


def missing_audio_report(manifest: DataFrame, clips: DataFrame) -> DataFrame:
    """Manifest paths with no clip: rows naming them, first arrival, batches."""
    absent = (manifest.where(F.col("audio_path").isNotNull())
              .join(clips.select("audio_path"), "audio_path", "left_anti"))
    return (absent.groupBy("audio_path")
            .agg(F.count(F.lit(1)).alias("num_rows"),
                 F.min("received_at").alias("first_received_at"),
                 F.count_distinct("batch_file").alias("num_batches")))


def manifest_batch_audit(manifest: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """Per delivered file: rows, distinct paths, incomplete rows, late
    recordings (more than ``late_hours`` before arrival) and arrival window."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS])
    lag_seconds = F.unix_micros("received_at") - F.unix_micros("recorded_at")
    late = lag_seconds > F.lit(int(late_hours * 3600 * 1_000_000))
    return (manifest.groupBy("batch_file")
            .agg(F.count(F.lit(1)).alias("num_rows"),
                 F.count_distinct("audio_path").alias("distinct_paths"),
                 F.count_if(any_null).alias("null_required_rows"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
                 F.count_if(F.col("recorded_at").isNull()).alias("null_recorded_rows"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def cap_samples(df: DataFrame, n: int | None, order_by: Iterable[str]) -> DataFrame:
    """The first ``n`` rows in the given total order; None or 0 means all."""
    if not n:
        return df
    return df.orderBy(*order_by).limit(n)
