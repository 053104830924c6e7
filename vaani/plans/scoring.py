"""Named jobs that score transcription runs against the processed manifest.

References are processed-manifest rows of the evaluated splits; every run
that has predictions is paired with every reference. All scoring is
DataFrame expressions; the only Python here is plan assembly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.config import PreprocessConfig
from vaani.operators import agreement
from vaani.operators import alignment as A
from vaani.operators import scoring as SC
from vaani.plans.corpus import processed_manifest
from vaani.session import scratch_path
from vaani.sources import sinks
from vaani.sources import tables as io

EVAL_SPLITS = ("validation", "test")


def scored_pairs(spark: SparkSession, root: str, splits: tuple[str, ...] = EVAL_SPLITS,
                 reuse: bool = False, probe_table: str | None = None) -> DataFrame:
    """Per-utterance edit counts for every run and reference of ``splits``,
    carrying speaker, source and duration of the reference row. ``reuse``
    checkpoints the counts, without the predictions, for jobs that read them
    in several branches, so that edit distances are computed once."""
    refs = processed_manifest(spark, root, probe_table=probe_table).where(F.col("split").isin(list(splits)))
    errors = SC.utterance_errors(SC.pair_predictions(refs, io.read_hypotheses(spark, root)))
    return errors.drop("prediction").checkpoint() if reuse else errors


def pair_predictions(spark: SparkSession, root: str, split: str = "test", probe_table: str | None = None) -> DataFrame:
    """Every reference of one split with each run's prediction for its clip."""
    refs = processed_manifest(spark, root, probe_table=probe_table).where(F.col("split") == split)
    return SC.pair_predictions(refs, io.read_hypotheses(spark, root)).select(*SC.PAIR_COLUMNS)


def per_utterance_errors(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Word and character edit counts per run and reference."""
    return scored_pairs(spark, root, probe_table=probe_table).select(*SC.ERROR_COLUMNS)


def evaluation_metrics(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """WER and CER with their counts per run and split, written as JSON lines."""
    metrics = SC.error_rates(scored_pairs(spark, root, probe_table=probe_table), ["run_id", "split"])
    path = scratch_path(spark, "evaluation_metrics")
    sinks.write_json_lines(metrics, path)
    return spark.read.schema(metrics.schema).json(path)


def language_error_breakdown(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """WER and CER per run, split and language, plus an all-language row."""
    return SC.language_breakdown(scored_pairs(spark, root, probe_table=probe_table))


def relative_wer_improvement(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Percent test WER improvement over each run's baseline, per language."""
    breakdown = SC.language_breakdown(scored_pairs(spark, root, ("test",), reuse=True, probe_table=probe_table))
    return SC.relative_improvement(breakdown, io.read_runs(spark, root))


def results_table(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """The experiment results table, also written as CSV with a header."""
    processed = processed_manifest(spark, root, reuse=True, probe_table=probe_table)
    refs = processed.where(F.col("split") == "test")
    errors = SC.utterance_errors(SC.pair_predictions(refs, io.read_hypotheses(spark, root)))
    errors = errors.drop("prediction").checkpoint()
    table = SC.results_table(errors, io.read_runs(spark, root), processed)
    path = scratch_path(spark, "results_table")
    sinks.write_results_csv(table, path)
    return spark.read.schema(table.schema).option("header", True).csv(path)


def worst_utterances(spark: SparkSession, root: str, k: int = 20, probe_table: str | None = None) -> DataFrame:
    """The k test utterances with the highest WER per run, for listening review."""
    return SC.worst_utterances(scored_pairs(spark, root, ("test",), probe_table=probe_table), k)


def wer_by_speaker(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Test WER per run and speaker."""
    return SC.wer_by(scored_pairs(spark, root, ("test",), probe_table=probe_table), "speaker_id")


def wer_by_source(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Test WER and CER per run and recording source."""
    return SC.error_rates(scored_pairs(spark, root, ("test",), probe_table=probe_table), ["run_id", "source"])


def wer_by_duration_bucket(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Test WER per run and clip-length band."""
    banded = scored_pairs(spark, root, ("test",), probe_table=probe_table).withColumn("band", SC.duration_band())
    return SC.wer_by(banded, "band")


def run_pair_comparison(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Test utterances that got better, worse or stayed equal against each run's baseline."""
    errors = scored_pairs(spark, root, ("test",), reuse=True, probe_table=probe_table)
    return SC.run_pair_comparison(errors, io.read_runs(spark, root), io.read_hypotheses(spark, root))


def hallucination_report(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Predictions far longer than their reference, with the longest repeated-word run."""
    return SC.hallucinations(scored_pairs(spark, root, probe_table=probe_table))


def empty_prediction_report(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """References per run and split with no prediction row, a null one, or one without words."""
    refs = processed_manifest(spark, root, probe_table=probe_table).where(F.col("split").isin(list(EVAL_SPLITS)))
    return SC.empty_predictions(SC.pair_predictions(refs, io.read_hypotheses(spark, root)))


def bootstrap_wer_interval(spark: SparkSession, root: str, replicates: int = 1000,
                           probe_table: str | None = None) -> DataFrame:
    """95% bootstrap interval of each run's test WER."""
    return SC.bootstrap_wer(scored_pairs(spark, root, ("test",), reuse=True, probe_table=probe_table), replicates)


def word_confusions(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Which words each run mistakes, drops or inserts, per split and language."""
    refs = processed_manifest(spark, root, probe_table=probe_table).where(F.col("split").isin(list(EVAL_SPLITS)))
    return A.word_confusions(SC.pair_predictions(refs, io.read_hypotheses(spark, root)))


def code_mixed_errors(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Errors on the English and on the Hindi or Telugu words of code-mixed speech."""
    mixed = PreprocessConfig(allowed_languages=("hi-en", "te-en"))
    refs = processed_manifest(spark, root, mixed, probe_table=probe_table).where(F.col("split").isin(list(EVAL_SPLITS)))
    return A.script_errors(SC.pair_predictions(refs, io.read_hypotheses(spark, root)))


def find_suspect_transcripts(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Held-out transcripts that are probably wrong: two runs agree with each other more than with them."""
    refs = processed_manifest(spark, root, probe_table=probe_table).where(F.col("split").isin(list(EVAL_SPLITS)))
    return agreement.suspect_transcripts(refs, io.read_hypotheses(spark, root))
