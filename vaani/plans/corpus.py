"""Named jobs over a corpus root: manifest curation and corpus statistics.

Each job takes ``(spark, root)``, where ``root`` holds the corpus tables as
Parquet, and returns a DataFrame. Jobs that must leave files behind (the
processed manifest, CSV exports, summaries) write them under the shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.config import KEY_COLUMNS, PreprocessConfig
from vaani.operators import manifest as M
from vaani.operators import probe as P
from vaani.operators import stats as S
from vaani.operators import text_stats as T
from vaani.operators.splits import leak_free_splits
from vaani.session import scratch_path
from vaani.sources import sinks
from vaani.sources import tables as io
from vaani.sources.clip_files import probe_folder


def clip_probes(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Duration, rate and channels of every clip under ``root``, taken from
    ``probe_table`` when one is given."""
    if probe_table:
        return spark.read.parquet(probe_table).select("audio_path", "duration_seconds", "sample_rate", "channels")
    return P.probe_clips(io.read_clip_audio(spark, root))


def processed_manifest(spark: SparkSession, root: str, config: PreprocessConfig | None = None,
                       reuse: bool = False, probe_table: str | None = None) -> DataFrame:
    """The processed manifest.

    Probing reads every clip's bytes, the costliest step of most jobs. A
    job that uses the result in several plan branches passes ``reuse``: the
    result (manifest-sized, no audio) is then checkpointed to the shared
    checkpoint folder, so cleaning, dedup and probing run once, and a lost
    executor never sends the job back to the clip bytes. Single-branch jobs
    stay one lazy plan, which already probes each clip once.
    """
    processed = M.preprocess(io.read_manifest_rows(spark, root), clip_probes(spark, root, probe_table), config)
    return processed.checkpoint() if reuse else processed


def run_preprocess(spark: SparkSession, manifest: DataFrame, clips: DataFrame | None, output_path: str,
                   config: PreprocessConfig | None = None, show_stats: bool = True,
                   probes: DataFrame | None = None) -> DataFrame:
    """The preprocessing job: clean, probe, bound, write, report.

    The schema check runs before any work. Clips are probed unless
    ``probes`` (any table with audio_path and duration_seconds, such as a
    clip probe table) is given. The processed table is written once
    (replacing earlier output); statistics are then computed from the
    written Parquet instead of recomputing the probe.
    """
    M.require_columns(manifest)
    if probes is None:
        probes = P.probe_clips(clips)
    processed = M.preprocess(manifest, probes, config)
    sinks.write_processed(processed, output_path)
    written = io.read_processed(spark, output_path)
    if show_stats:
        S.corpus_stats(written).show(truncate=False)
    return written


def preprocess_manifest(spark: SparkSession, root: str, config: PreprocessConfig | None = None,
                        probe_table: str | None = None) -> DataFrame:
    """Raw manifest rows and clip audio to the processed manifest (written).

    With ``probe_table`` (the folder a clip probe table was written to),
    durations come from that table and no audio is read.
    """
    probes = spark.read.parquet(probe_table) if probe_table else None
    clips = None if probe_table else io.read_clip_audio(spark, root)
    return run_preprocess(spark, io.read_manifest_rows(spark, root), clips,
                          scratch_path(spark, "processed_manifest"), config, probes=probes)


def preprocess_files(spark: SparkSession, manifest_path: str, audio_root: str, output_path: str | None = None,
                     config: PreprocessConfig | None = None) -> DataFrame:
    """Manifest CSVs and a folder of loose clips to the processed manifest
    (written): its key columns and duration_seconds.

    Manifest paths are taken below ``audio_root``, which may be relative,
    absolute or a URI. Only the headers of clips are read. Rows whose file is
    missing or empty are left out.
    """
    written = run_preprocess(spark, io.read_manifest_csv(spark, manifest_path, multi_line=True), None,
                             output_path or scratch_path(spark, "processed_manifest"), config,
                             probes=probe_folder(spark, audio_root))
    return written.select(*KEY_COLUMNS, "duration_seconds")


def corpus_stats(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Usable clips and hours per language and split."""
    return S.corpus_stats(processed_manifest(spark, root, probe_table=probe_table))


def smoke_run_summary(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """One-row run summary, also written as one JSON object."""
    summary = S.run_summary(processed_manifest(spark, root, probe_table=probe_table))
    path = scratch_path(spark, "run_summary")
    sinks.write_json_lines(summary, path)
    return spark.read.schema(summary.schema).json(path)


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Whether each required column exists; fails when one is missing."""
    return M.required_columns_report(io.read_manifest_rows(spark, root))


def normalize_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, deduplicated manifest rows, without touching audio."""
    return M.normalize_manifest(io.read_manifest_rows(spark, root))


def rejection_breakdown(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Raw rows per first rejecting rule, plus kept rows."""
    return M.rejection_breakdown(io.read_manifest_rows(spark, root), clip_probes(spark, root, probe_table=probe_table))


def attach_audio_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest row with its clip's bytes (null when absent)."""
    return M.attach_audio(io.read_manifest_rows(spark, root), io.read_clip_audio(spark, root))


def filter_existing_audio(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows whose clip exists."""
    return M.filter_existing_audio(io.read_manifest_rows(spark, root), io.read_clip_audio(spark, root))


def missing_audio_report(spark: SparkSession, root: str) -> DataFrame:
    """Manifest paths whose audio never arrived."""
    return M.missing_audio_report(io.read_manifest_rows(spark, root), io.read_clip_audio(spark, root))


def select_split_rows(spark: SparkSession, root: str, split: str = "test",
                      max_samples: int | None = None, probe_table: str | None = None) -> DataFrame:
    """One split of the processed manifest, optionally capped in key order."""
    rows = M.select_split(processed_manifest(spark, root, probe_table=probe_table), split)
    return M.cap_samples(rows, max_samples, ["audio_path", "text", "language"])


def export_manifest_csv(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Write the processed manifest as CSV and read it back as strings."""
    processed = processed_manifest(spark, root, probe_table=probe_table)
    path = scratch_path(spark, "processed_csv")
    sinks.write_manifest_csv(processed, path)
    return io.read_manifest_csv(spark, path, multi_line=True)


def manifest_batch_audit(spark: SparkSession, root: str, late_hours: float = 72.0) -> DataFrame:
    """Per delivered manifest file: rows, nulls, late recordings, arrivals."""
    return M.manifest_batch_audit(io.read_manifest_rows(spark, root), late_hours)


def split_leakage_report(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Clips that occur in two or more splits, which leaks test audio into training."""
    return S.split_leakage_report(processed_manifest(spark, root, probe_table=probe_table))


def speaker_split_overlap(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Speakers with rows in two or more splits, with rows per split, for speaker-disjoint evaluation."""
    return S.speaker_split_overlap(processed_manifest(spark, root, probe_table=probe_table))


def dataset_hours_report(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Hours, clips and distinct speakers per language and split, per language and overall."""
    return S.dataset_hours_report(processed_manifest(spark, root, probe_table=probe_table))


def speaker_hours(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Hours and clips per speaker and language, with each speaker's share of the language."""
    return S.speaker_hours(processed_manifest(spark, root, reuse=True, probe_table=probe_table))


def top_speakers_by_hours(spark: SparkSession, root: str, k: int = 10, probe_table: str | None = None) -> DataFrame:
    """The k speakers with the most hours per language, to cap over-represented voices."""
    return S.top_speakers_by_hours(processed_manifest(spark, root, probe_table=probe_table), k)


def duration_histogram(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Clips and hours per language in one-second duration bins."""
    return S.duration_histogram(processed_manifest(spark, root, probe_table=probe_table))


def duration_quantiles_approx(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per language and split."""
    return S.duration_quantiles_approx(processed_manifest(spark, root, probe_table=probe_table))


def distinct_speakers_approx(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Approximate distinct speakers per language and split, cheap enough for every delivery."""
    return S.distinct_speakers_approx(processed_manifest(spark, root, probe_table=probe_table))


def transcript_reuse(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Transcripts read for three or more distinct clips, and how they spread over splits."""
    return S.transcript_reuse(processed_manifest(spark, root, probe_table=probe_table))


def speaking_rate_outliers(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Rows whose characters per second suggest misaligned audio or a truncated transcript."""
    return S.speaking_rate_outliers(processed_manifest(spark, root, probe_table=probe_table))


def daily_intake_hours(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Usable hours per UTC arrival day and language, keyed by each key's first arrival, with a running total."""
    keyed = M.first_arrivals(io.read_manifest_rows(spark, root), clip_probes(spark, root, probe_table=probe_table))
    return S.daily_intake_hours(keyed)


def vocabulary_frequency(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Word occurrences and utterance counts per language in training transcripts."""
    return T.vocabulary_frequency(processed_manifest(spark, root, probe_table=probe_table))


def oov_rate(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Share of validation and test words never seen in the same language's training transcripts."""
    return T.oov_rate(processed_manifest(spark, root, reuse=True, probe_table=probe_table))


def character_inventory(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Code-point counts per language, exposing stray scripts and invisible characters."""
    return T.character_inventory(processed_manifest(spark, root, probe_table=probe_table))


def script_mismatch_rows(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Rows whose letters are mostly outside the script block their language tag implies."""
    return T.script_mismatch_rows(processed_manifest(spark, root, probe_table=probe_table))


def rebuild_leak_free_splits(spark: SparkSession, root: str) -> DataFrame:
    """New splits in which no speaker and no recording stands twice, each with its former share of the hours."""
    clips = io.read_clip_audio(spark, root).withColumn("content_sha256", F.sha2("content", 256))
    probes = P.probe_clips(clips, keep=["content_sha256"]).checkpoint()
    rows = M.usable_rows(M.clean_rows(io.read_manifest_rows(spark, root)), probes)
    return leak_free_splits(rows.join(probes.select("audio_path", "content_sha256"), "audio_path"))
