"""Jobs checked on the sf0.01 tables against independent computations:
Python's own WAV reader, exact counts, CSV read-back and shape laws."""

import io
import math
import wave
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vaani.plans import audio, corpus, training


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def pcm16_clips(root):
    """Mono float samples of every clip the standard library reads as PCM16."""
    table = pq.read_table(f"{root}/clip_audio.parquet", columns=["audio_path", "content"]).to_pydict()
    out = {}
    for path, blob in zip(table["audio_path"], table["content"]):
        try:
            with wave.open(io.BytesIO(blob)) as w:
                if w.getsampwidth() != 2:
                    continue
                ch = w.getnchannels()
                raw = w.readframes(w.getnframes())
        except (wave.Error, EOFError):
            continue
        frames = len(raw) // (2 * ch)
        x = np.frombuffer(raw[: frames * 2 * ch], "<i2").reshape(frames, ch).astype(np.float64)
        out[path] = x.mean(axis=1) / 32768.0
    return out


def test_decode_matches_standard_reader(spark, root, pcm16_clips):
    got = {r.audio_path: r for r in audio.decode_mono_waveforms(spark, root).collect()}
    assert len(got) == pq.read_metadata(f"{root}/clip_audio.parquet").num_rows
    assert pcm16_clips
    for path, x in pcm16_clips.items():
        assert got[path].error is None
        assert np.allclose(np.array(got[path].samples, dtype=np.float64), x, atol=1e-7)
    for r in got.values():
        assert (r.samples is None) == (r.error is not None)


def test_levels_and_peaks_follow_decoded_samples(spark, root, pcm16_clips):
    levels = {r.audio_path: r for r in audio.audio_level_stats(spark, root).collect()}
    peaks = {r.audio_path: r for r in audio.peak_normalize_audio(spark, root).collect()}
    for path, x in pcm16_clips.items():
        a = np.abs(x)
        assert levels[path].num_samples == x.size
        assert levels[path].peak == pytest.approx(a.max() if x.size else 0.0)
        assert levels[path].rms == pytest.approx(math.sqrt((a * a).mean()) if x.size else 0.0)
        assert levels[path].clipped_samples == int((a >= 0.999).sum())
        assert peaks[path].peak_before == pytest.approx(a.max() if x.size else 0.0)
        out = np.abs(np.array(peaks[path].samples))
        if x.size and a.max() > 0:
            assert out.max() == pytest.approx(0.95, abs=1e-6)


def test_resampled_lengths_and_features_shapes(spark, root):
    probes = {r.audio_path: r for r in audio.probe_clip_durations(spark, root).collect()}
    for r in audio.resample_waveforms(spark, root).collect():
        frames = round(probes[r.audio_path].duration_seconds * r.source_rate)
        assert r.num_samples == len(r.samples) == -(-frames * 16000 // r.source_rate)
    feats = audio.log_mel_features(spark, root).select("n_mels", "n_frames", F.size("features").alias("n")).collect()
    assert feats and all(r.n_mels == 80 and r.n_frames == 3000 and r.n == 240000 for r in feats)


def test_csv_export_reads_back_exactly(spark, root):
    import datetime as dt

    processed = {(r.audio_path, r.text, r.language, r.split): r
                 for r in corpus.processed_manifest(spark, root).collect()}
    back = corpus.export_manifest_csv(spark, root).collect()
    assert len(back) == len(processed)

    def stamp(value):
        return None if value is None else dt.datetime.fromisoformat(value).astimezone(dt.timezone.utc)

    for row in back:
        want = processed[(row.audio_path, row.text, row.language, row.split)]
        for col in ("speaker_id", "source", "batch_file"):
            assert row[col] == want[col]
        for col in ("recorded_at", "received_at"):
            expected = None if want[col] is None else want[col].replace(tzinfo=dt.timezone.utc) \
                if want[col].tzinfo is None else want[col]
            assert stamp(row[col]) == expected
        assert float(row.duration_seconds) == want.duration_seconds


def test_approximate_aggregates_within_bounds(spark, root):
    processed = corpus.processed_manifest(spark, root).collect()
    durations = defaultdict(list)
    speakers = defaultdict(set)
    for r in processed:
        durations[(r.language, r.split)].append(r.duration_seconds)
        if r.speaker_id is not None:
            speakers[(r.language, r.split)].add(r.speaker_id)
    for r in corpus.duration_quantiles_approx(spark, root).collect():
        values = sorted(durations[(r.language, r.split)])
        n = len(values)
        assert r.num_samples == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, d in enumerate(values) if d == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(0.01 * n, 0)
    for r in corpus.distinct_speakers_approx(spark, root).collect():
        exact = len(speakers[(r.language, r.split)])
        assert abs(r.speakers_approx - exact) <= 0.05 * exact


def test_required_columns_report(spark, root):
    rows = {r.column_name: r.present for r in corpus.check_required_columns(spark, root).collect()}
    assert rows == {"audio_path": True, "text": True, "language": True, "split": True}


def test_normalize_manifest_keys_are_unique_and_clean(spark, root):
    rows = corpus.normalize_manifest(spark, root).collect()
    keys = [(r.audio_path, r.text, r.language, r.split) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r.text == r.text.lower().strip(" ") and 1 <= len(r.text) <= 300 for r in rows)
    assert {r.language for r in rows} <= {"te", "hi", "en"}


def test_split_selection_and_cap(spark, root):
    from vaani.operators import manifest as M

    test_rows = corpus.select_split_rows(spark, root).collect()
    assert test_rows and {r.split for r in test_rows} == {"test"}
    capped = M.cap_samples(corpus.processed_manifest(spark, root).where(F.col("split") == "test"), 2,
                           ["audio_path", "text", "language"]).collect()
    first = sorted((r.audio_path, r.text, r.language) for r in test_rows)[:2]
    assert [(r.audio_path, r.text, r.language) for r in capped] == first


def test_tokens_round_trip_on_transcripts(spark, root):
    from vaani.operators import labels as L

    rows = training.tokenize_transcripts(spark, root).select("text", "labels", L.decode_labels("labels").alias("back"))
    got = rows.collect()
    assert got and all(r.back == r.text and r.labels[0] == 1 and r.labels[-1] == 2 for r in got)


def test_training_examples_and_transcripts(spark, root):
    examples = training.prepare_training_examples(spark, root).select(
        "utterance_id", "n_mels", "n_frames", F.size("input_features").alias("n"), "labels").collect()
    train = corpus.processed_manifest(spark, root).where(F.col("split") == "train").count()
    assert len(examples) == train and len({e.utterance_id for e in examples}) == train
    assert all(e.n == e.n_mels * e.n_frames and e.labels[0] == 1 for e in examples)
    clips = corpus.select_split_rows(spark, root).select("audio_path").distinct().count()
    preds = training.transcribe_clips(spark, root).collect()
    assert len(preds) == clips == len({p.audio_path for p in preds})


def test_clip_probe_table_agrees_with_probes_and_feeds_preprocessing(spark, root):
    from vaani.operators import manifest as M
    from vaani.sources import tables as io

    table = audio.clip_probe_table(spark, root)
    probes = {tuple(r) for r in audio.probe_clip_durations(spark, root).collect()}
    assert {(r.audio_path, r.duration_seconds, r.sample_rate, r.channels) for r in table.collect()} == probes
    inventory = {(r.encoding, r.sample_rate, r.channels): r.num_clips
                 for r in audio.audio_format_inventory(spark, root).collect()}
    counted = defaultdict(int)
    for r in table.collect():
        counted[(r.encoding, r.sample_rate, r.channels)] += 1
    assert dict(counted) == inventory
    from_table = M.preprocess(io.read_manifest_rows(spark, root), table).select(
        "audio_path", "text", "language", "split", "duration_seconds")
    direct = corpus.processed_manifest(spark, root).select("audio_path", "text", "language", "split",
                                                          "duration_seconds")
    assert sorted(map(tuple, from_table.collect())) == sorted(map(tuple, direct.collect()))


def test_preprocessing_from_a_probe_table_reads_no_audio(spark, root):
    from vaani.session import scratch_path

    path = scratch_path(spark, "probe-table")
    audio.clip_probe_table(spark, root, path)
    from vaani.sources import tables as io

    # No clip table is passed at all: durations must come from the probe table.
    from_table = corpus.run_preprocess(spark, io.read_manifest_rows(spark, root), None,
                                       scratch_path(spark, "processed"), probes=spark.read.parquet(path),
                                       show_stats=False)
    cols = ["audio_path", "text", "language", "split", "duration_seconds"]
    assert sorted(map(tuple, from_table.select(*cols).collect())) == \
        sorted(map(tuple, corpus.preprocess_manifest(spark, root).select(*cols).collect()))
