"""Named jobs over the clip table: headers, waveforms, features, encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaani.operators import audio as A
from vaani.operators import probe as P
from vaani.session import scratch_path
from vaani.sources import sinks
from vaani.sources import tables as io


def probe_clip_durations(spark: SparkSession, root: str) -> DataFrame:
    """Duration, rate and channels from each clip's header; -1.0 if unreadable."""
    return P.probe_clips(io.read_clip_audio(spark, root))


def clip_probe_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every clip's header facts written once as a narrow Parquet table.

    Reading headers means reading every clip's bytes; with this table,
    preprocessing (``vaani.operators.manifest.preprocess`` takes any table
    with audio_path and duration_seconds) and format reports read a few
    columns instead of the audio. Written under the checkpoint folder
    unless ``path`` is given, replacing earlier output.
    """
    out = path or scratch_path(spark, "clip_probe_table")
    P.header_table(io.read_clip_audio(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def audio_format_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Clips, bytes and hours per encoding, rate and channel count."""
    return P.format_inventory(io.read_clip_audio(spark, root))


def truncated_audio_report(spark: SparkSession, root: str) -> DataFrame:
    """WAV files whose data chunk claims more bytes than the file holds."""
    return P.truncated_clips(io.read_clip_audio(spark, root))


def decode_mono_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """Mono float waveform per clip at its own rate, or an error."""
    return A.decode_waveforms(io.read_clip_audio(spark, root))


def resample_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """Mono waveforms converted to 16 kHz."""
    return A.resample_waveforms(io.read_clip_audio(spark, root))


def peak_normalize_audio(spark: SparkSession, root: str) -> DataFrame:
    """Mono waveforms scaled to a 0.95 peak."""
    return A.peak_normalize(io.read_clip_audio(spark, root))


def log_mel_features(spark: SparkSession, root: str) -> DataFrame:
    """80-channel log-mel features over a 30-second window per clip."""
    return A.log_mel_features(io.read_clip_audio(spark, root))


def audio_level_stats(spark: SparkSession, root: str) -> DataFrame:
    """Peak, RMS, silent share and clipped samples per clip."""
    return A.level_stats(io.read_clip_audio(spark, root))


def duplicate_audio_content(spark: SparkSession, root: str) -> DataFrame:
    """Byte-identical recordings stored under more than one path."""
    return A.duplicate_content(io.read_clip_audio(spark, root))


def encode_normalized_audio(spark: SparkSession, root: str) -> DataFrame:
    """Peak-normalized mono clips stored as PCM16 WAV bytes in a Parquet table."""
    encoded = A.encode_normalized(io.read_clip_audio(spark, root))
    path = scratch_path(spark, "normalized_audio")
    sinks.write_audio_table(encoded, path)
    return spark.read.parquet(path)


def normalize_audio_files(spark: SparkSession, root: str) -> DataFrame:
    """Each clip as mono 16 kHz with a 0.95 peak, written back as a WAV file.

    Returns the written files: audio_path, output_path, bytes.
    """
    encoded = A.encode_normalized(io.read_clip_audio(spark, root), target_rate=16000)
    folder = scratch_path(spark, "normalized_wav")
    written = A.write_wav_files(encoded, folder)
    table = scratch_path(spark, "normalized_wav_index")
    written.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
