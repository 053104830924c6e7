"""Corpus statistics over the processed manifest.

Everything here is a hash aggregate (partial on the map side, final after
one shuffle on the grouping keys), so a dominant speaker or language only
adds one partial row per map partition to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaani.config import KEY_COLUMNS
from vaani.functions.time import utc_date

HOURS = 3600.0


def _hours(col: Column | str = "duration_seconds") -> Column:
    return F.sum(col) / HOURS


def corpus_stats(processed: DataFrame, by: tuple[str, ...] = ("language", "split"),
                 digits: int = 3) -> DataFrame:
    """Clips, hours and mean duration per group, rounded, ordered by the keys."""
    return (processed.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("num_samples"),
                 F.round(_hours(), digits).alias("hours"),
                 F.round(F.avg("duration_seconds"), digits).alias("avg_duration_seconds"))
            .orderBy(*by))


def order_stats(stats: DataFrame) -> DataFrame:
    return stats.orderBy("language", "split")


def run_summary(processed: DataFrame) -> DataFrame:
    """One row: valid_samples and a sorted list of per (language, split)
    counts and hours. Hours sum durations first rounded to 3 decimals and
    are rounded to 6. The list has one entry per group, so its size is
    bounded by languages x splits, not by the data."""
    groups = (processed.groupBy("language", "split")
              .agg(F.count(F.lit(1)).alias("num_samples"),
                   F.round(F.sum(F.round("duration_seconds", 3)) / HOURS, 6).alias("hours")))
    return groups.agg(
        F.coalesce(F.sum("num_samples"), F.lit(0)).cast("bigint").alias("valid_samples"),
        F.sort_array(F.collect_list(F.struct("language", "split", "num_samples", "hours")))
        .alias("stats"))


def dataset_hours_report(processed: DataFrame) -> DataFrame:
    """Hours, clips and distinct speakers per (language, split), per language
    (split 'all') and overall ('all', 'all'), from one rollup."""
    rolled = (processed.rollup("language", "split")
              .agg(F.count(F.lit(1)).alias("num_samples"),
                   _hours().alias("hours"),
                   F.count_distinct("speaker_id").alias("speakers"),
                   F.grouping("language").alias("g_lang"),
                   F.grouping("split").alias("g_split")))
    return rolled.select(
        F.when(F.col("g_lang") == 1, F.lit("all")).otherwise(F.col("language")).alias("language"),
        F.when(F.col("g_split") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
        "num_samples", "hours", F.col("speakers").cast("bigint").alias("speakers"))


def _language_hours(processed: DataFrame) -> DataFrame:
    # One row per language: small by construction (the language filter is a
    # configured list), so it is safe to broadcast.
    return F.broadcast(processed.groupBy("language").agg(_hours().alias("language_hours")))


def speaker_hours(processed: DataFrame) -> DataFrame:
    """Clips, distinct clips, hours and share of the language's hours per
    (speaker_id, language); null speakers form one group."""
    per = (processed.groupBy("speaker_id", "language")
           .agg(F.count(F.lit(1)).alias("num_samples"),
                F.count_distinct("audio_path").alias("distinct_clips"),
                _hours().alias("hours")))
    return (per.join(_language_hours(processed), "language")
            .select("speaker_id", "language", "num_samples", "distinct_clips", "hours",
                    F.try_divide("hours", "language_hours").alias("share")))


def top_speakers_by_hours(processed: DataFrame, k: int = 10) -> DataFrame:
    """The k speakers with most hours per language (ties by speaker_id).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each language's final ranking sees at most k rows per map
    partition rather than every speaker.
    """
    per = (processed.where(F.col("speaker_id").isNotNull())
           .groupBy("language", "speaker_id")
           .agg(F.sum("duration_seconds").alias("total"), F.count(F.lit(1)).alias("num_samples"),
                # Sums of doubles depend on their order; equal totals must tie exactly.
                F.sum(F.col("duration_seconds").cast("decimal(18,9)")).alias("exact_total")))
    w = Window.partitionBy("language").orderBy(F.col("exact_total").desc(), F.col("speaker_id").asc())
    return (per.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("language", F.col("rank").cast("int").alias("rank"), "speaker_id",
                    (F.col("total") / HOURS).alias("hours"), "num_samples"))


def duration_histogram(processed: DataFrame) -> DataFrame:
    """Clips and hours per language and one-second duration bin."""
    return (processed.groupBy("language", F.floor("duration_seconds").cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("num_samples"), _hours().alias("hours")))


def duration_quantiles_approx(processed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 duration per (language, split).

    Each value is an actual duration whose rank is within n / accuracy of the
    exact one; the sketch merges across partitions, so no group is gathered.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (processed.groupBy("language", "split")
            .agg(F.count(F.lit(1)).alias("num_samples"), q.alias("q"))
            .select("language", "split", "num_samples",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def distinct_speakers_approx(processed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct speakers per (language, split); exact counts."""
    return (processed.where(F.col("speaker_id").isNotNull())
            .groupBy("language", "split")
            .agg(F.count(F.lit(1)).alias("num_samples"),
                 F.approx_count_distinct("speaker_id", rsd).alias("speakers_approx")))


def split_leakage_report(processed: DataFrame) -> DataFrame:
    """Clips that occur in two or more splits."""
    return (processed.groupBy("audio_path")
            .agg(F.sort_array(F.collect_set("split")).alias("splits"),
                 F.count(F.lit(1)).alias("num_rows"),
                 F.count_distinct("text").alias("num_texts"))
            .where(F.size("splits") >= 2))


def speaker_split_overlap(processed: DataFrame) -> DataFrame:
    """Speakers with rows in at least two of train, validation and test."""
    per = (processed.where(F.col("speaker_id").isNotNull())
           .groupBy("speaker_id")
           .agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                F.count_if(F.col("split") == "validation").alias("validation_rows"),
                F.count_if(F.col("split") == "test").alias("test_rows"),
                _hours().alias("hours")))
    in_splits = sum((F.col(c) > 0).cast("int") for c in ("train_rows", "validation_rows", "test_rows"))
    return per.where(in_splits >= 2)


def transcript_reuse(processed: DataFrame, min_clips: int = 3) -> DataFrame:
    """Transcripts read for at least ``min_clips`` distinct clips."""
    return (processed.groupBy("language", "text")
            .agg(F.count_distinct("audio_path").alias("distinct_clips"),
                 F.count_distinct("split").alias("num_splits"),
                 F.bool_or(F.col("split") == "test").alias("in_test"))
            .where(F.col("distinct_clips") >= min_clips))


def speaking_rate_outliers(processed: DataFrame, low: float = 2.0, high: float = 30.0) -> DataFrame:
    """Rows whose characters per second fall outside [low, high]."""
    from vaani.functions.text import words

    rate = F.length("text") / F.col("duration_seconds")
    return (processed.select(*KEY_COLUMNS, F.size(words("text")).cast("bigint").alias("words"),
                             "duration_seconds", rate.alias("chars_per_second"))
            .where((F.col("chars_per_second") < low) | (F.col("chars_per_second") > high))
            .withColumn("flag", F.when(F.col("chars_per_second") < low, "slow").otherwise("fast")))


def daily_intake_hours(keyed_first_seen: DataFrame) -> DataFrame:
    """Hours delivered per UTC day and language, with a running total.

    Input rows carry ``first_received_at``: the earliest arrival of the row's
    key. The running total is a window over (day, language) rows, whose
    count is bounded by the calendar, not by the data.
    """
    daily = (keyed_first_seen
             .groupBy(utc_date("first_received_at").alias("day"), "language")
             .agg(F.count(F.lit(1)).alias("num_samples"), _hours().alias("hours")))
    w = Window.partitionBy("language").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_hours", F.sum("hours").over(w))
