"""Jobs that read clips hold a few of them at a time, in sessions with Spark's own settings too."""

import pytest

from vaani.plans import audio, corpus, incremental, scoring, training
from vaani.session import CLIP_BYTES, CLIP_ROWS, limit_clip_batches, size_in_bytes

JOBS = [
    corpus.corpus_stats,
    audio.decode_mono_waveforms,
    audio.encode_normalized_audio,
    scoring.bootstrap_wer_interval,
    training.build_training_batches,
    corpus.character_inventory,
    audio.clip_probe_table,
    scoring.code_mixed_errors,
    corpus.daily_intake_hours,
    corpus.dataset_hours_report,
    corpus.distinct_speakers_approx,
    corpus.duration_histogram,
    corpus.duration_quantiles_approx,
    scoring.empty_prediction_report,
    training.evaluate_candidate_model,
    corpus.export_manifest_csv,
    scoring.find_suspect_transcripts,
    scoring.hallucination_report,
    incremental.incremental_manifest_upsert,
    training.label_manifest_consistency,
    scoring.language_error_breakdown,
    audio.log_mel_features,
    audio.normalize_audio_files,
    corpus.oov_rate,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_clips_are_read_a_few_at_a_time(spark, data_dir, job):
    session = spark.newSession()
    session.conf.set(CLIP_ROWS[0], 4096)
    session.conf.set(CLIP_BYTES[0], "64m")
    job(session, f"{data_dir}/sf0.01")
    assert int(session.conf.get(CLIP_ROWS[0])) <= CLIP_ROWS[1]
    assert size_in_bytes(session.conf.get(CLIP_BYTES[0])) <= CLIP_BYTES[1]


def test_lower_limits_stay(spark):
    session = spark.newSession()
    for rows, size in ((8, "1m"), (16, "2048kb"), (32, "5000b")):
        session.conf.set(CLIP_ROWS[0], rows)
        session.conf.set(CLIP_BYTES[0], size)
        limit_clip_batches(session)
        assert (int(session.conf.get(CLIP_ROWS[0])), session.conf.get(CLIP_BYTES[0])) == (rows, size)
