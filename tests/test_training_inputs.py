"""Training inputs built from a small corpus that the test writes."""

import datetime as dt
import os

import numpy as np
import pytest

from vaani.operators.audio import resample_waveforms
from vaani.plans import corpus, training
from vaani.session import scratch_path
from wavgen import wav_bytes

T0 = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def small_corpus(spark):
    # Made-up transcripts: two for one clip, one with letters that the vocabulary lacks.
    root = scratch_path(spark, "corpus")
    rows = [("a.wav", "to be", "en"), ("a.wav", "tube", "en"), ("b.wav", "be\n né", "en"), ("gone.wav", "to", "en")]
    spark.createDataFrame([(p, t, lang, "train", "s", "studio", T0, "d1.csv", T0) for p, t, lang in rows],
                          "audio_path string, text string, language string, split string, speaker_id string, "
                          "source string, recorded_at timestamp, batch_file string, received_at timestamp") \
        .write.parquet(f"{root}/manifest_rows.parquet")
    clips = [(p, T0, wav_bytes(np.arange(n, dtype=np.int16), rate=8000)) for p, n in (("a.wav", 8000), ("b.wav", 4000))]
    spark.createDataFrame([(p, t, len(c), c) for p, t, c in clips],
                          "audio_path string, modification_time timestamp, length bigint, content binary") \
        .write.parquet(f"{root}/clip_audio.parquet")
    return root


def _vocabulary(spark, pieces, first=10):
    tokens = [(0, "", "unknown"), (1, "", "start"), (2, "", "end")]
    return spark.createDataFrame(tokens + [(first + i, p, "text") for i, p in enumerate(pieces)],
                                 "token_id int, piece string, kind string")


def test_batches_use_the_callers_vocabulary(spark, small_corpus):
    def batches(*pieces):
        out = training.build_training_batches(spark, small_corpus, batch_size=2, vocabulary=_vocabulary(spark, pieces))
        return sorted((r.batch_id, r.slot, r.text, len(r.samples), r.labels, r.unknown_chars) for r in out.collect())

    # "to" is taken before "t"; a batch is padded to its longest row and loses its start token.
    assert batches("t", "to", "b", "e", " ", "u", "\n") == [
        (0, 0, "to be", 16000, [11, 14, 12, 13, 2], 0),
        (0, 1, "tube", 16000, [10, 15, 12, 13, 2], 0),
        (1, 0, "be\n né", 8000, [12, 13, 16, 14, 0, 0, 2], 2)]
    assert [r[4:] for r in batches("to be", "t", "u", "be")[:2]] == [([10, 2, -100, -100], 0), ([11, 12, 13, 2], 0)]


def test_features_are_not_shuffled(spark, small_corpus):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        examples = training.prepare_training_examples(spark, small_corpus)
        plan = examples._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plan and "Exchange" not in plan[:plan.index("MapInArrow")]
        got = examples.collect()
    finally:
        spark.conf.set(threshold, before)
    assert len(got) == len({r.utterance_id for r in got}) == 3
    assert all(len(r.input_features) == r.n_mels * r.n_frames for r in got)


def test_damaged_rates_are_not_resampled(spark):
    clips = spark.createDataFrame(
        [(f"{rate}.wav", wav_bytes(np.zeros(2000, dtype=np.int16), rate=rate)) for rate in (1, 999, 1000, 384000, 2**31 - 1)],
        "audio_path string, content binary")
    assert sorted(r.source_rate for r in resample_waveforms(clips).collect()) == [1000, 384000]


def test_files_give_the_same_manifest_for_every_spelling_of_the_root(spark, tmp_path):
    (tmp_path / "clips" / "hi").mkdir(parents=True)
    (tmp_path / "clips" / "hi" / "a.wav").write_bytes(wav_bytes(np.zeros(8000, dtype=np.int16), rate=8000))
    (tmp_path / "clips" / "empty.wav").write_bytes(b"")
    # A made-up delivery with quotes, a line break, a tab, outer no-break spaces and the text NA.
    (tmp_path / "d1.csv").write_text(
        'split,audio_path,text,language\n'
        'train,hi/a.wav,"Say ""hi"",\nthen\tgo",EN\n'
        'train,hi/a.wav,"\u00a0outer\u00a0",en\n'
        'test,hi/a.wav,NA,en\ntest,hi/a.wav,,en\n'
        'test,empty.wav,empty,en\ntest,gone.wav,gone,en\n', encoding="utf-8")
    root = str(tmp_path / "clips")
    for spelling in (root, os.path.relpath(root), f"file://{root}"):
        got = sorted(tuple(r) for r in corpus.preprocess_files(spark, str(tmp_path / "d1.csv"), spelling).collect())
        assert got == [("hi/a.wav", "na", "en", "test", 1.0), ("hi/a.wav", 'say "hi",\nthen\tgo', "en", "train", 1.0),
                       ("hi/a.wav", "\u00a0outer\u00a0", "en", "train", 1.0)]
    (tmp_path / "bad.csv").write_text("text,audio_path\nx,hi/a.wav\n", encoding="utf-8")
    with pytest.raises(ValueError, match="'language', 'split'"):
        corpus.preprocess_files(spark, str(tmp_path / "bad.csv"), root)
