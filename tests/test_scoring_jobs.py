from inspect import signature
from types import FunctionType

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaani.operators import audio as A
from vaani.operators import scoring as SC
from vaani.operators.alignment import align_words, script_errors
from vaani.plans import audio, corpus, scoring, training
from vaani.session import scratch_path
from wavgen import wav_bytes

KEY = "audio_path string, text string, language string, split string"


def _errors(spark, rows):
    refs = spark.createDataFrame([r[:4] for r in rows], KEY)
    hyps = spark.createDataFrame([("run", r[0], r[4]) for r in rows], "run_id string, audio_path string, prediction string")
    return SC.utterance_errors(SC.pair_predictions(refs, hyps))


def test_bootstrap_is_deterministic_and_brackets_the_rate(spark):
    rows = [(f"c{i}.wav", "a b c d", "en", "test", "a b x" if i % 3 else "a b c d") for i in range(60)]
    errors = _errors(spark, rows)
    one = SC.bootstrap_wer(errors, replicates=200).first()
    two = SC.bootstrap_wer(errors.repartition(7), replicates=200).first()
    assert one == two
    assert one.wer_low <= one.wer <= one.wer_high and one.replicates == 200


def test_bootstrap_collapses_when_every_utterance_has_the_same_rate(spark):
    rows = [(f"c{i}.wav", "a b", "en", "test", "a z") for i in range(30)]
    r = SC.bootstrap_wer(_errors(spark, rows), replicates=100).first()
    assert r.wer == r.wer_low == r.wer_high == pytest.approx(0.5)


def test_missing_and_null_predictions_score_as_empty(spark):
    refs = spark.createDataFrame([("a.wav", "x y", "en", "test"), ("b.wav", "z", "en", "test"),
                                  ("c.wav", "w", "en", "test")], KEY)
    # Made-up predictions: one retried twice, one null, one clip without a row.
    hyps = spark.createDataFrame([("r", "a.wav", "x y"), ("r", "a.wav", "x y"), ("r", "b.wav", None)],
                                 "run_id string, audio_path string, prediction string")
    pairs = SC.pair_predictions(refs, hyps)
    counts = SC.empty_predictions(pairs).first()
    assert (counts.num_samples, counts.missing, counts.null_predictions, counts.blank_predictions) == (3, 1, 1, 0)
    rates = SC.error_rates(SC.utterance_errors(pairs), ["run_id"]).first()
    assert (rates.word_edits, rates.ref_words) == (2, 4)


def test_written_wav_files_decode_to_normalized_16k(spark):
    tone = (3000 * np.sin(2 * np.pi * 300 * np.arange(8000) / 8000)).astype(np.int16)
    clips = spark.createDataFrame([("x/a.wav", wav_bytes(tone, rate=8000)), ("junk.wav", b"nope")],
                                  "audio_path string, content binary")
    folder = scratch_path(spark, "wav-out")
    written = A.write_wav_files(A.encode_normalized(clips, target_rate=16000), folder).collect()
    assert [w.audio_path for w in written] == ["x/a.wav"]
    with open(written[0].output_path, "rb") as fh:
        blob = fh.read()
    back = A.decode_waveforms(spark.createDataFrame([("x/a.wav", blob)], "audio_path string, content binary")).first()
    assert back.sample_rate == 16000 and len(back.samples) == 16000
    assert max(abs(v) for v in back.samples) == pytest.approx(0.95, abs=1 / 32768)


def test_evaluate_with_a_supplied_model(spark, data_dir):
    def silent():
        return lambda waveforms: [""] * len(waveforms)

    root = f"{data_dir}/sf0.01"
    got = training.evaluate_split_with_model(spark, root, model_factory=silent, run_id="silent").first()
    refs = training.processed_manifest(spark, root).where(F.col("split") == "test").count()
    assert (got.split, got.num_samples, got.wer, got.cer) == ("test", refs, 1.0, 1.0)


def test_corpus_rates_as_fractions_and_percent(spark):
    rows = [("a.wav", "hello world", "en", "test", "Hello world."), ("b.wav", "namaste duniya", "hi", "test", "namaste"),
            ("c.wav", "a", "en", "test", "a b c")]
    errors = _errors(spark, rows)
    frac = SC.error_rates(errors, []).first()
    pct = SC.error_rates(errors, [], percent=True).first()
    assert (frac.word_edits, frac.ref_words, frac.char_edits, frac.ref_chars) == (5, 5, 13, 26)
    assert frac.wer == pytest.approx(1.0) and pct.wer == pytest.approx(100.0)
    assert pct.cer == pytest.approx(50.0)


def test_transcription_does_not_depend_on_partitioning(spark, data_dir):
    from vaani.operators.inference import transcribe
    from vaani.sources import tables as io

    clips = io.read_clip_audio(spark, f"{data_dir}/sf0.01")
    model = training.stored_model(spark, f"{data_dir}/sf0.01")
    one = transcribe(clips.coalesce(1), model, "r", batch_size=3).collect()
    many = transcribe(clips.repartition(5), model, "r", batch_size=8).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    assert len(one) == clips.count()
    assert any(r.prediction for r in one)


def test_candidate_is_ranked_beside_registered_runs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.run_id, r.split): r for r in training.evaluate_candidate_model(spark, root).collect()}
    known = {(r.run_id, r.split): r for r in scoring.evaluation_metrics(spark, root).collect()}
    assert got.keys() == known.keys() | {("candidate", "validation"), ("candidate", "test")}
    for key, row in known.items():
        assert (got[key].num_samples, got[key].wer, got[key].cer) == (row.num_samples, row.wer, row.cer)
    for (_, split), row in got.items():
        assert row.wer_rank == 1 + sum(o.wer < row.wer for o in got.values() if o.split == split)


def test_alignment_prefers_pairs_then_deletions():
    assert align_words("a b c".split(), "a x c d".split()) == [("a", "a"), ("b", "x"), ("c", "c"), ("", "d")]
    assert align_words("a b".split(), ["z"]) == [("a", ""), ("b", "z")]
    assert align_words([], ["z"]) == [("", "z")] and align_words(["z"], []) == [("z", "")]


def test_word_confusions_add_up_to_the_edits(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    by = ["run_id", "split", "language"]
    found = scoring.word_confusions(spark, root).groupBy(by).agg(F.sum("occurrences").alias("n")).collect()
    edits = scoring.per_utterance_errors(spark, root).groupBy(by).agg(F.sum("word_edits").alias("n")).collect()
    assert found and sorted(map(tuple, found)) == sorted(tuple(r) for r in edits if r.n)


def test_script_errors_on_code_mixed_speech(spark):
    pairs = spark.createDataFrame([("r", "test", "hi-en", "मेरा phone है 12 ।", "मेरा fone 12 ।")],
                                  "run_id string, split string, language string, text string, prediction string")
    found = {r.script: (r.ref_words, r.substituted, r.deleted) for r in script_errors(pairs).collect()}
    assert found == {"native": (2, 1, 0), "latin": (1, 0, 1), "other": (2, 0, 0)}


def test_probe_table_replaces_every_read_of_audio(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    path = scratch_path(spark, "probes")
    audio.clip_probe_table(spark, root).write.parquet(path)
    jobs = [job for module in (corpus, scoring) for name, job in vars(module).items()
            if isinstance(job, FunctionType) and job.__module__ == module.__name__
            and "probe_table" in signature(job).parameters]
    assert len(jobs) > 30
    for job in jobs:
        plan = job(spark, root, probe_table=path)._jdf.queryExecution().optimizedPlan().toString()
        assert "content#" not in plan, job.__name__
