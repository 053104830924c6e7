"""Pairing transcripts with predictions and scoring them.

Error rates are ratios of sums: each utterance contributes integer edit and
length counts, and every rate is computed from summed counts, never as a
mean of per-utterance rates. Counts merge across partitions, so every
report below is a partial-then-final hash aggregate. Edit distances run in
the JVM (see ``vaani.functions.text``).
"""

from __future__ import annotations

import zlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaani.config import KEY_COLUMNS
from vaani.functions.text import char_edit_distance, joined_words, longest_repeat, word_edit_distance, words

PAIR_COLUMNS = ("run_id", "audio_path", "text", "language", "split", "prediction", "has_prediction")
ERROR_COLUMNS = ("run_id", "audio_path", "text", "language", "split", "word_edits", "ref_words",
                 "hyp_words", "char_edits", "ref_chars", "wer")
# Columns of the processed row carried along with each pair for breakdowns.
CARRIED = ("speaker_id", "source", "duration_seconds")


def run_ids(hypotheses: DataFrame) -> Column:
    """The sorted run ids present in the predictions, as a scalar subquery.

    The list is as long as the number of runs, which the run registry
    bounds; Spark evaluates it once and hands the value to every task.
    """
    return hypotheses.agg(F.sort_array(F.collect_set("run_id")).alias("run_ids")).scalar()


def distinct_predictions(hypotheses: DataFrame) -> DataFrame:
    """One row per (run_id, audio_path); retried copies are identical."""
    return hypotheses.select("run_id", "audio_path", "prediction").dropDuplicates(["run_id", "audio_path"])


def pair_predictions(references: DataFrame, hypotheses: DataFrame) -> DataFrame:
    """Each reference row paired with every run's prediction for its clip.

    ``prediction`` is '' when the run has no row for the clip or its row is
    null; ``has_prediction`` tells whether a row exists and
    ``prediction_is_null`` whether it was null. Reference columns listed in
    ``CARRIED`` travel along when present.
    """
    carried = [c for c in CARRIED if c in references.columns]
    refs = references.select(*KEY_COLUMNS, *carried)
    per_run = refs.select("*", F.explode(run_ids(hypotheses)).alias("run_id"))
    preds = distinct_predictions(hypotheses).withColumn("has_prediction", F.lit(True))
    return (per_run.join(preds, ["run_id", "audio_path"], "left")
            .select("run_id", *KEY_COLUMNS,
                    F.coalesce("prediction", F.lit("")).alias("prediction"),
                    F.coalesce("has_prediction", F.lit(False)).alias("has_prediction"),
                    (F.col("has_prediction").isNotNull() & F.col("prediction").isNull())
                    .alias("prediction_is_null"),
                    *carried))


def utterance_errors(pairs: DataFrame) -> DataFrame:
    """Word and character edit counts per pair, plus the pair's own columns."""
    ref = words("text")
    hyp = words("prediction")
    scored = pairs.withColumns({"_ref": ref, "_hyp": hyp})
    r, h = F.col("_ref"), F.col("_hyp")
    return (scored.withColumns({
        "word_edits": word_edit_distance(r, h),
        "ref_words": F.size(r).cast("bigint"),
        "hyp_words": F.size(h).cast("bigint"),
        "char_edits": char_edit_distance(r, h),
        "ref_chars": F.length(joined_words(r)).cast("bigint"),
    }).withColumn("wer", F.try_divide(F.col("word_edits").cast("double"), F.col("ref_words")))
      .drop("_ref", "_hyp"))


def _rate(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den))


def _sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("num_samples"),
            F.sum("word_edits").cast("bigint").alias("word_edits"),
            F.sum("ref_words").cast("bigint").alias("ref_words"),
            F.sum("char_edits").cast("bigint").alias("char_edits"),
            F.sum("ref_chars").cast("bigint").alias("ref_chars")]


def _with_rates(df: DataFrame, percent: bool = False) -> DataFrame:
    scale = 100.0 if percent else 1.0
    return df.withColumns({"wer": _rate("word_edits", "ref_words") * scale,
                           "cer": _rate("char_edits", "ref_chars") * scale})


def error_rates(errors: DataFrame, by: list[str], percent: bool = False) -> DataFrame:
    """Samples, summed counts, WER and CER per group (``by`` may be empty
    for corpus-wide rates). Rates are fractions, or percent with
    ``percent``; a group without reference words gets null."""
    grouped = errors.groupBy(*by) if by else errors.groupBy()
    return _with_rates(grouped.agg(*_sums()), percent)


def language_breakdown(errors: DataFrame) -> DataFrame:
    """Per (run_id, split, language), plus language 'all' per (run_id, split),
    in one rollup; code-mixed tags stay their own groups."""
    rolled = (errors.rollup("run_id", "split", "language")
              .agg(*_sums(), F.grouping_id("run_id", "split", "language").alias("gid"))
              .where(F.col("gid") <= 1))
    return _with_rates(rolled.withColumn(
        "language", F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.col("language")))
        .drop("gid"))


def relative_improvement(breakdown: DataFrame, runs: DataFrame, split: str = "test") -> DataFrame:
    """Percent WER improvement of each run over its baseline, per language.

    The run registry is small and fixed, so it is broadcast.
    """
    rates = breakdown.where(F.col("split") == split).select("run_id", "language", "wer")
    links = F.broadcast(runs.where(F.col("baseline_run_id").isNotNull()).select("run_id", "baseline_run_id"))
    base = rates.select(F.col("run_id").alias("baseline_run_id"), "language", F.col("wer").alias("baseline_wer"))
    joined = rates.join(links, "run_id").join(base, ["baseline_run_id", "language"])
    improvement = F.when(F.col("baseline_wer") != 0,
                         (F.col("baseline_wer") - F.col("wer")) / F.col("baseline_wer") * 100.0)
    return joined.select("run_id", "baseline_run_id", "language", "wer", "baseline_wer",
                         improvement.alias("relative_improvement"))


LANGUAGE_COLUMNS = (("te", "telugu_wer"), ("hi", "hindi_wer"), ("en", "english_wer"))


def results_table(errors: DataFrame, runs: DataFrame, processed: DataFrame, split: str = "test") -> DataFrame:
    """One row per registered run: dataset hours, test WER per language and
    overall and CER overall (percent), improvement over the baseline run,
    and the run's own training figures. Runs without predictions get null
    rates."""
    test = errors.where(F.col("split") == split)
    langs = [code for code, _ in LANGUAGE_COLUMNS]
    per_lang = (test.where(F.col("language").isin(langs))
                .groupBy("run_id").pivot("language", langs)
                .agg(F.try_divide(F.sum("word_edits").cast("double"), F.sum("ref_words")) * 100.0))
    overall = (test.groupBy("run_id")
               .agg((F.try_divide(F.sum("word_edits").cast("double"), F.sum("ref_words")) * 100.0)
                    .alias("overall_wer"),
                    (F.try_divide(F.sum("char_edits").cast("double"), F.sum("ref_chars")) * 100.0)
                    .alias("overall_cer")))
    total_hours = processed.agg((F.coalesce(F.sum("duration_seconds"), F.lit(0.0)) / 3600.0)).scalar()
    table = (runs.withColumn("all_hours", total_hours)
             .join(overall, "run_id", "left")
             .join(per_lang, "run_id", "left"))
    base = table.select(F.col("run_id").alias("_base_id"), F.col("overall_wer").alias("_base_wer"))
    table = table.join(base, F.col("baseline_run_id") == F.col("_base_id"), "left")
    improvement = F.when(F.col("_base_wer") != 0,
                         (F.col("_base_wer") - F.col("overall_wer")) / F.col("_base_wer") * 100.0)
    return table.select(
        "run_id", "model", "method",
        F.when(F.col("method") == "zero-shot", F.lit(0.0)).otherwise(F.col("all_hours")).alias("dataset_hours"),
        *[F.col(code).cast("double").alias(name) for code, name in LANGUAGE_COLUMNS],
        "overall_wer", "overall_cer",
        improvement.alias("relative_wer_improvement"),
        "training_hours", "gpu_memory_gb")


def worst_utterances(errors: DataFrame, k: int = 20, split: str = "test") -> DataFrame:
    """The k test utterances with the highest WER per run.

    ``row_number() <= k`` is planned with a partial group limit ahead of the
    shuffle, so each run's ranking task sees at most k rows per partition.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("wer").desc(), F.col("word_edits").desc(),
                                             "audio_path", "text", "language")
    return (errors.where((F.col("split") == split) & (F.col("ref_words") > 0))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("run_id", F.col("rank").cast("int").alias("rank"), "audio_path", "text", "language",
                    "prediction", "word_edits", "ref_words", "wer"))


DURATION_BANDS = (("0.5-2", 0.5, 2.0), ("2-5", 2.0, 5.0), ("5-10", 5.0, 10.0), ("10-20", 10.0, 20.0))
LAST_BAND = ("20-30", 20.0, 30.0)


def duration_band(col: Column | str = "duration_seconds") -> Column:
    """Clip length band; lower bounds inclusive, the last band closed."""
    d = F.col(col) if isinstance(col, str) else col
    band = F.when((d >= LAST_BAND[1]) & (d <= LAST_BAND[2]), F.lit(LAST_BAND[0]))
    for name, lo, hi in reversed(DURATION_BANDS):
        band = F.when((d >= lo) & (d < hi), F.lit(name)).otherwise(band)
    return band


def wer_by(errors: DataFrame, key: str, split: str = "test") -> DataFrame:
    """WER per run and ``key`` on one split; a null key is its own group."""
    return (errors.where(F.col("split") == split)
            .groupBy("run_id", key)
            .agg(F.count(F.lit(1)).alias("num_samples"),
                 F.sum("word_edits").cast("bigint").alias("word_edits"),
                 F.sum("ref_words").cast("bigint").alias("ref_words"))
            .withColumn("wer", _rate("word_edits", "ref_words")))


def run_pair_comparison(errors: DataFrame, runs: DataFrame, hypotheses: DataFrame,
                        split: str = "test") -> DataFrame:
    """Per run with a baseline (both with predictions): test utterances that
    got better, worse or stayed equal in word edits."""
    present = hypotheses.select("run_id").distinct()
    links = (runs.where(F.col("baseline_run_id").isNotNull()).select("run_id", "baseline_run_id")
             .join(present, "run_id", "left_semi")
             .join(present.withColumnRenamed("run_id", "baseline_run_id"), "baseline_run_id", "left_semi"))
    test = errors.where(F.col("split") == split).select("run_id", *KEY_COLUMNS, "word_edits")
    mine = test.join(F.broadcast(links), "run_id")
    theirs = test.select(F.col("run_id").alias("baseline_run_id"), *KEY_COLUMNS,
                         F.col("word_edits").alias("base_edits"))
    matched = mine.join(theirs, ["baseline_run_id", *KEY_COLUMNS])
    counts = (matched.groupBy("run_id")
              .agg(F.count_if(F.col("word_edits") < F.col("base_edits")).alias("better"),
                   F.count_if(F.col("word_edits") > F.col("base_edits")).alias("worse"),
                   F.count_if(F.col("word_edits") == F.col("base_edits")).alias("equal")))
    return (links.join(counts, "run_id", "left")
            .na.fill(0, ["better", "worse", "equal"])
            .select("run_id", "baseline_run_id",
                    (F.col("better") + F.col("worse") + F.col("equal")).cast("bigint").alias("num_samples"),
                    F.col("better").cast("bigint").alias("better"),
                    F.col("worse").cast("bigint").alias("worse"),
                    F.col("equal").cast("bigint").alias("equal")))


def hallucinations(errors: DataFrame, ratio: float = 2.0, min_extra: int = 10) -> DataFrame:
    """Predictions far longer than their reference, with the longest run of
    one repeated word."""
    return (errors.where(F.col("hyp_words") > F.col("ref_words") * ratio + min_extra)
            .select("run_id", *KEY_COLUMNS, "ref_words", "hyp_words",
                    longest_repeat(words("prediction")).alias("max_repeat")))


def empty_predictions(pairs: DataFrame) -> DataFrame:
    """Per (run_id, split): references, and those with no prediction row, a
    null prediction, or a prediction without words."""
    blank = F.col("has_prediction") & ~F.col("prediction_is_null") & (F.size(words("prediction")) == 0)
    return (pairs.groupBy("run_id", "split")
            .agg(F.count(F.lit(1)).alias("num_samples"),
                 F.count_if(~F.col("has_prediction")).alias("missing"),
                 F.count_if(F.col("prediction_is_null")).alias("null_predictions"),
                 F.count_if(blank).alias("blank_predictions")))


def bootstrap_wer(errors: DataFrame, replicates: int = 1000, confidence: float = 0.95,
                  split: str = "test", seed: int = 17) -> DataFrame:
    """Bootstrap confidence interval of each run's WER on one split.

    Each replicate gives every utterance a Poisson(1) weight (the Poisson
    bootstrap, the partition-friendly form of resampling with replacement).
    Utterances of a run with equal counts are drawn together: n of them weigh
    Poisson(n) in sum, so the work grows with the different counts, not with
    the utterances. Seeds come from the group itself, so a recomputed task
    draws the same weights. The interval is the percentile range of the
    replicate WERs.
    """
    test = errors.where(F.col("split") == split)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for run_id, edits, words, n in zip(*(column.to_pylist() for column in batch.columns)):
                rng = np.random.default_rng([seed, zlib.crc32(run_id.encode()), edits, words])
                total = sums.setdefault(run_id, np.zeros((2, replicates), dtype=np.int64))
                total += rng.poisson(n, replicates) * np.array([[edits], [words]])
            for run_id, (edits, words) in sums.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run_id] * replicates, pa.string()), pa.array(np.arange(replicates)), pa.array(edits),
                     pa.array(words)], names=["run_id", "replicate", "edits", "words"])

    per_rep = (test.groupBy("run_id", "word_edits", "ref_words").agg(F.count(F.lit(1)).alias("n"))
               .mapInArrow(draw, "run_id string, replicate long, edits long, words long")
               .groupBy("run_id", "replicate").agg(_rate_expr("edits", "words").alias("rep_wer")))
    lo, hi = (1 - confidence) / 2, 1 - (1 - confidence) / 2
    intervals = (per_rep.groupBy("run_id")
                 .agg(F.percentile(F.col("rep_wer"), F.array(F.lit(lo), F.lit(hi))).alias("ci"),
                      F.count("rep_wer").alias("replicates")))
    point = test.groupBy("run_id").agg(F.count(F.lit(1)).alias("num_samples"),
                                       _rate_expr("word_edits", "ref_words").alias("wer"))
    return (point.join(intervals, "run_id", "left")
            .select("run_id", "num_samples", "wer", F.col("ci")[0].alias("wer_low"),
                    F.col("ci")[1].alias("wer_high"), F.col("replicates").cast("bigint").alias("replicates"),
                    F.lit(confidence).alias("confidence")))


def _rate_expr(num: str, den: str) -> Column:
    return F.try_divide(F.sum(num).cast("double"), F.sum(den))
