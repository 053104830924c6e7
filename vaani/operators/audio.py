"""Audio jobs over a table of clips: decode, resample, normalize, measure,
featurize and encode.

Each job crosses into Python once, with ``mapInArrow``, and does all of its
per-clip work in that pass with NumPy: it walks the clip's header, decodes the
samples behind it and works on them, a few clips at a time. Output arrays are
built as Arrow list arrays without per-sample Python objects.
"""

from __future__ import annotations

import hashlib
from typing import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaani.functions import dsp, wav
from vaani.functions.folders import open_folder
from vaani.operators.probe import with_types

SILENCE_LEVEL = 0.001
CLIP_LEVEL = 0.999
PEAK = 0.95
MIN_PEAK = 1e-8
# Rates that clips can be resampled from. A header with a rate beyond these is
# damaged: at 1 Hz, half a minute of samples would become billions.
SOURCE_RATES = range(1_000, 384_001)

_ERRORS = {
    wav.NOT_RIFF: "not a RIFF/WAVE file",
    wav.NO_DATA: "file ends before a fmt and data chunk",
    wav.BAD_FMT: "invalid fmt chunk",
}
_ENCODINGS = {(wav.FORMAT_PCM, 16): "pcm16", (wav.FORMAT_FLOAT, 32): "float32"}


def decode_clip(content: bytes | None) -> tuple[np.ndarray | None, int | None, str | None]:
    """Mono samples and rate of a clip, or an error: 16-bit PCM and 32-bit float can be decoded."""
    if content is None:
        return None, None, "unreadable file"
    header = wav.walk_header(content, len(content))
    if header["status"] != wav.OK:
        return None, None, _ERRORS[header["status"]]
    kind = _ENCODINGS.get((header["format_tag"], header["bits_per_sample"]))
    if kind is None:
        bits = header["bits_per_sample"]
        return None, None, ("unreadable file" if bits is None else
                            f"unsupported format tag {header['format_tag']} at {bits} bits")
    start, align = header["data_offset"], header["block_align"]
    payload = memoryview(content)[start:start + wav.frames_of(header) * align]
    try:
        return wav.decode_mono(payload, kind, header["channels"], align), header["sample_rate"], None
    except ValueError as exc:
        return None, None, str(exc)


def _decode_rows(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray | None, int | None, str | None]]:
    for path, content in zip(batch.column("audio_path").to_pylist(), batch.column("content")):
        yield path, *decode_clip(content.as_py())


def _float_lists(arrays: list[np.ndarray | None], dtype=pa.float32()) -> pa.Array:
    lengths = np.array([0 if a is None else a.size for a in arrays], dtype=np.int64)
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [a for a in arrays if a is not None and a.size]
    values = np.concatenate(parts).astype(np.float32) if parts else np.zeros(0, dtype=np.float32)
    mask = pa.array([a is None for a in arrays], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(values, type=dtype), mask=mask)


# Clips handled per output batch. Input batches are bounded by Spark's
# Arrow byte limit (spark.sql.execution.arrow.maxBytesPerBatch); outputs
# such as feature matrices (960 kB per clip) are bounded here.
ROWS_PER_OUTPUT_BATCH = 8


def _arrow_pass(clips: DataFrame, build: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
                keep: Sequence[str] = ()) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_OUTPUT_BATCH):
                yield build(batch.slice(start, ROWS_PER_OUTPUT_BATCH))

    return clips.select("audio_path", "content", *keep).mapInArrow(run, schema)


def decode_waveforms(clips: DataFrame) -> DataFrame:
    """Mono float samples at the clip's own rate, or an error message.

    Columns: audio_path, samples array<float>, sample_rate int, error string.
    """
    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = list(_decode_rows(batch))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), _float_lists([r[1] for r in rows]),
             pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.string())],
            names=["audio_path", "samples", "sample_rate", "error"])

    return _arrow_pass(clips, build, "audio_path string, samples array<float>, sample_rate int, error string")


def _peak(x: np.ndarray) -> float:
    return float(np.abs(x).max()) if x.size else 0.0


def peak_normalized(x: np.ndarray, peak: float = PEAK) -> np.ndarray:
    """Scale so the largest absolute sample is ``peak``; silence stays zero."""
    return (x.astype(np.float64) * (peak / max(_peak(x), MIN_PEAK))).astype(np.float32)


def peak_normalize(clips: DataFrame, peak: float = PEAK) -> DataFrame:
    """Readable clips scaled to a peak of ``peak`` at their own rate.

    Columns: audio_path, sample_rate, peak_before, samples.
    """
    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [r for r in _decode_rows(batch) if r[1] is not None]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.int32()),
             pa.array([_peak(r[1]) for r in rows], pa.float64()),
             _float_lists([peak_normalized(r[1], peak) for r in rows])],
            names=["audio_path", "sample_rate", "peak_before", "samples"])

    return _arrow_pass(clips, build, "audio_path string, sample_rate int, peak_before double, samples array<float>")


def level_stats(clips: DataFrame, silence_level: float = SILENCE_LEVEL, clip_level: float = CLIP_LEVEL) -> DataFrame:
    """Loudness per readable clip: sample count, peak, RMS, share of
    near-silent samples, clipped samples and a silence flag. Samples stay in
    the Python worker; only the figures come back."""
    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = {k: [] for k in ("audio_path", "num_samples", "peak", "rms", "silent_fraction",
                               "clipped_samples", "is_silent")}
        for path, x, _rate, _err in _decode_rows(batch):
            if x is None:
                continue
            a = np.abs(x.astype(np.float64))
            n = int(a.size)
            peak = float(a.max()) if n else 0.0
            out["audio_path"].append(path)
            out["num_samples"].append(n)
            out["peak"].append(peak)
            out["rms"].append(float(np.sqrt(np.mean(a * a))) if n else 0.0)
            out["silent_fraction"].append(float(np.count_nonzero(a < silence_level)) / n if n else None)
            out["clipped_samples"].append(int(np.count_nonzero(a >= clip_level)))
            out["is_silent"].append(peak < silence_level)
        types = [pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)],
                                          names=list(out))

    return _arrow_pass(clips, build, "audio_path string, num_samples bigint, peak double, rms double, "
                                     "silent_fraction double, clipped_samples bigint, is_silent boolean")


def resampled_clips(batch: pa.RecordBatch, target_rate: int = dsp.SAMPLE_RATE) -> list[tuple[int, str, int, np.ndarray]]:
    """Row, path, source rate and converted samples of the readable clips
    whose rate lies in ``SOURCE_RATES``."""
    return [(i, path, rate, dsp.resample(x, rate, target_rate))
            for i, (path, x, rate, _err) in enumerate(_decode_rows(batch))
            if x is not None and (rate in SOURCE_RATES or rate == target_rate)]


def resample_waveforms(clips: DataFrame, target_rate: int = dsp.SAMPLE_RATE, keep: Sequence[str] = ()) -> DataFrame:
    """Readable clips decoded to mono and converted to ``target_rate``, beside
    the columns of ``clips`` named by ``keep``; clips with a rate outside
    ``SOURCE_RATES`` count as unreadable.

    Columns: audio_path, source_rate, sample_rate, num_samples, samples.
    """
    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = resampled_clips(batch, target_rate)
        return pa.RecordBatch.from_arrays(
            [pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.int32()),
             pa.array([target_rate] * len(rows), pa.int32()),
             pa.array([r[3].size for r in rows], pa.int64()), _float_lists([r[3] for r in rows]),
             *[batch.column(c).take(pa.array([r[0] for r in rows], pa.int64())) for c in keep]],
            names=["audio_path", "source_rate", "sample_rate", "num_samples", "samples", *keep])

    schema = "audio_path string, source_rate int, sample_rate int, num_samples bigint, samples array<float>"
    return _arrow_pass(clips, build, with_types(schema, clips, keep), keep=keep)


def log_mel_features(clips: DataFrame, n_mels: int = dsp.N_MELS, seconds: int = dsp.SEGMENT_SECONDS,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Log-mel features per readable clip, resampled to 16 kHz first, beside
    the columns of ``clips`` named by ``keep``.

    ``features`` is the (n_mels, n_frames) matrix flattened row by row. One
    matrix is n_mels x 100 x seconds floats (960 kB by default).
    """
    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = resampled_clips(batch)
        feats = [dsp.log_mel(x, n_mels, seconds) for _row, _path, _rate, x in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[1] for r in rows], pa.string()), pa.array([n_mels] * len(rows), pa.int32()),
             pa.array([f.shape[1] for f in feats], pa.int32()), _float_lists([f.reshape(-1) for f in feats]),
             *[batch.column(c).take(pa.array([r[0] for r in rows], pa.int64())) for c in keep]],
            names=["audio_path", "n_mels", "n_frames", "features", *keep])

    schema = "audio_path string, n_mels int, n_frames int, features array<float>"
    return _arrow_pass(clips, build, with_types(schema, clips, keep), keep=keep)


def encode_normalized(clips: DataFrame, target_rate: int | None = None, peak: float = PEAK) -> DataFrame:
    """Readable clips decoded to mono, optionally resampled, peak-normalized
    and stored back as 16-bit PCM WAV bytes.

    Columns: audio_path, sample_rate, num_samples, content.
    """
    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        paths, rates, counts, blobs = [], [], [], []
        for path, x, rate, _err in _decode_rows(batch):
            if x is None:
                continue
            if target_rate and rate != target_rate:
                if rate not in SOURCE_RATES:
                    continue
                x, rate = dsp.resample(x, rate, target_rate), target_rate
            y = peak_normalized(x, peak)
            paths.append(path)
            rates.append(rate)
            counts.append(int(y.size))
            blobs.append(wav.encode_pcm16(y, rate))
        return pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(rates, pa.int32()), pa.array(counts, pa.int64()),
             pa.array(blobs, pa.binary())],
            names=["audio_path", "sample_rate", "num_samples", "content"])

    return _arrow_pass(clips, build, "audio_path string, sample_rate int, num_samples bigint, content binary")


def write_wav_files(encoded: DataFrame, folder: str) -> DataFrame:
    """Write each encoded clip as a loose file under ``folder`` (local,
    ``s3a://`` or another URI that PyArrow's file systems open), named by its audio_path.

    Each file is written to a temporary name and renamed into place, so a
    retried task never leaves a partial file. Returns audio_path,
    output_path and bytes written.
    """
    base = folder.rstrip("/")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(base)
        for batch in batches:
            cols = batch.to_pydict()
            outs, sizes = [], []
            for path, blob in zip(cols["audio_path"], cols["content"]):
                target = f"{root}/{path}"
                parent = target.rsplit("/", 1)[0]
                filesystem.create_dir(parent, recursive=True)
                tmp = f"{target}.tmp-{hashlib.sha1(blob).hexdigest()[:12]}"
                try:
                    with filesystem.open_output_stream(tmp) as stream:
                        stream.write(blob)
                    filesystem.move(tmp, target)
                except BaseException:
                    if filesystem.get_file_info(tmp).type != pafs.FileType.NotFound:
                        filesystem.delete_file(tmp)
                    raise
                outs.append(f"{base}/{path}")
                sizes.append(len(blob))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols["audio_path"], pa.string()), pa.array(outs, pa.string()),
                 pa.array(sizes, pa.int64())], names=["audio_path", "output_path", "bytes"])

    return encoded.select("audio_path", "content").mapInArrow(
        run, "audio_path string, output_path string, bytes bigint")


def duplicate_content(clips: DataFrame) -> DataFrame:
    """Groups of clips with byte-identical, non-empty content.

    SHA-256 is computed on the scan side, so only (digest, length, path)
    rows are shuffled, never the bytes. Groups are keyed by digest and
    length together.
    """
    digests = (clips.where(F.length("content") > 0)
               .select("audio_path", F.sha2(F.col("content"), 256).alias("content_sha256"),
                       F.length("content").cast("bigint").alias("length")))
    return (digests.groupBy("content_sha256", "length")
            .agg(F.sort_array(F.collect_list("audio_path")).alias("paths"),
                 F.count(F.lit(1)).alias("num_clips"))
            .where(F.col("num_clips") >= 2)
            .select("content_sha256", "paths", "num_clips", "length"))
