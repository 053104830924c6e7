"""Jobs compared with DuckDB SQL stating their results, at sf0.01 and on the
table copy with nulls, repeats and repeated keys."""

import datetime as dt

import duckdb
import pytest

from vaani.plans import audio, corpus, duckdb_sql, scoring, training

CASES = {
    "corpus_stats": (corpus.corpus_stats, duckdb_sql.CORPUS_STATS),
    "rejection_breakdown": (corpus.rejection_breakdown, duckdb_sql.REJECTION_BREAKDOWN),
    "dataset_hours_report": (corpus.dataset_hours_report, duckdb_sql.DATASET_HOURS_REPORT),
    "speaker_hours": (corpus.speaker_hours, duckdb_sql.SPEAKER_HOURS),
    "duration_histogram": (corpus.duration_histogram, duckdb_sql.DURATION_HISTOGRAM),
    "split_leakage_report": (corpus.split_leakage_report, duckdb_sql.SPLIT_LEAKAGE_REPORT),
    "speaker_split_overlap": (corpus.speaker_split_overlap, duckdb_sql.SPEAKER_SPLIT_OVERLAP),
    "top_speakers_by_hours": (corpus.top_speakers_by_hours, duckdb_sql.TOP_SPEAKERS_BY_HOURS),
    "transcript_reuse": (corpus.transcript_reuse, duckdb_sql.TRANSCRIPT_REUSE),
    "speaking_rate_outliers": (corpus.speaking_rate_outliers, duckdb_sql.SPEAKING_RATE_OUTLIERS),
    "daily_intake_hours": (corpus.daily_intake_hours, duckdb_sql.DAILY_INTAKE_HOURS),
    "missing_audio_report": (corpus.missing_audio_report, duckdb_sql.MISSING_AUDIO_REPORT),
    "filter_existing_audio": (corpus.filter_existing_audio, duckdb_sql.FILTER_EXISTING_AUDIO),
    "manifest_batch_audit": (corpus.manifest_batch_audit, duckdb_sql.MANIFEST_BATCH_AUDIT),
    "probe_clip_durations": (audio.probe_clip_durations, duckdb_sql.PROBE_CLIP_DURATIONS),
    "audio_format_inventory": (audio.audio_format_inventory, duckdb_sql.AUDIO_FORMAT_INVENTORY),
    "truncated_audio_report": (audio.truncated_audio_report, duckdb_sql.TRUNCATED_AUDIO_REPORT),
    "duplicate_audio_content": (audio.duplicate_audio_content, duckdb_sql.DUPLICATE_AUDIO_CONTENT),
    "label_length_stats": (training.label_length_stats, duckdb_sql.LABEL_LENGTH_STATS),
    "per_utterance_errors": (scoring.per_utterance_errors, duckdb_sql.PER_UTTERANCE_ERRORS),
    "evaluation_metrics": (scoring.evaluation_metrics, duckdb_sql.EVALUATION_METRICS),
    "language_error_breakdown": (scoring.language_error_breakdown, duckdb_sql.LANGUAGE_ERROR_BREAKDOWN),
    "wer_by_speaker": (scoring.wer_by_speaker, duckdb_sql.WER_BY_SPEAKER),
    "empty_prediction_report": (scoring.empty_prediction_report, duckdb_sql.EMPTY_PREDICTION_REPORT),
    "pair_predictions": (scoring.pair_predictions, duckdb_sql.PAIR_PREDICTIONS),
    "vocabulary_frequency": (corpus.vocabulary_frequency, duckdb_sql.VOCABULARY_FREQUENCY),
    "oov_rate": (corpus.oov_rate, duckdb_sql.OOV_RATE),
    "character_inventory": (corpus.character_inventory, duckdb_sql.CHARACTER_INVENTORY),
    "script_mismatch_rows": (corpus.script_mismatch_rows, duckdb_sql.SCRIPT_MISMATCH_ROWS),
    "label_manifest_consistency": (training.label_manifest_consistency, duckdb_sql.LABEL_MANIFEST_CONSISTENCY),
    "collate_label_batches": (training.collate_label_batches, duckdb_sql.COLLATE_LABEL_BATCHES),
    "label_padding_waste": (training.label_padding_waste, duckdb_sql.LABEL_PADDING_WASTE),
    "attach_audio_bytes": (corpus.attach_audio_bytes, duckdb_sql.ATTACH_AUDIO_BYTES),
    "smoke_run_summary": (corpus.smoke_run_summary, duckdb_sql.SMOKE_RUN_SUMMARY),
    "worst_utterances": (scoring.worst_utterances, duckdb_sql.WORST_UTTERANCES),
    "wer_by_source": (scoring.wer_by_source, duckdb_sql.WER_BY_SOURCE),
    "wer_by_duration_bucket": (scoring.wer_by_duration_bucket, duckdb_sql.WER_BY_DURATION_BUCKET),
    "run_pair_comparison": (scoring.run_pair_comparison, duckdb_sql.RUN_PAIR_COMPARISON),
    "relative_wer_improvement": (scoring.relative_wer_improvement, duckdb_sql.RELATIVE_WER_IMPROVEMENT),
    "results_table": (scoring.results_table, duckdb_sql.RESULTS_TABLE),
    "hallucination_report": (scoring.hallucination_report, duckdb_sql.HALLUCINATION_REPORT),
    "clip_probe_table": (audio.clip_probe_table, duckdb_sql.CLIP_PROBE_TABLE),
}
TABLES = ("manifest_rows", "clip_audio", "hypotheses", "asr_runs", "token_labels")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(root):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, root, duck, name):
    job, sql = CASES[name]
    assert _rows(job(spark, root).collect()) == _rows(duck.sql(sql).fetchall())


KEYED = {
    "preprocess_manifest": (corpus.preprocess_manifest, duckdb_sql.PREPROCESS_MANIFEST_KEYS,
                            ["audio_path", "text", "language", "split", "duration_seconds"]),
    "normalize_manifest": (corpus.normalize_manifest, duckdb_sql.NORMALIZE_MANIFEST_KEYS,
                           ["audio_path", "text", "language", "split"]),
    "select_split_rows": (corpus.select_split_rows, duckdb_sql.SELECT_SPLIT_ROWS_KEYS,
                          ["audio_path", "text", "language", "split", "duration_seconds"]),
    "tokenize_transcripts": (training.tokenize_transcripts, duckdb_sql.PROCESSED_KEYS,
                             ["audio_path", "text", "language", "split"]),
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_job_keys_match_sql(spark, root, duck, name):
    job, sql, cols = KEYED[name]
    assert _rows(job(spark, root).select(*cols).collect()) == _rows(duck.sql(sql).fetchall())
