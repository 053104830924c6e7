"""Reports that are empty on a sound corpus, checked on made-up rows with faults."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaani.operators import audio, manifest, probe, scoring, stats, text_stats
from wavgen import wav_bytes

PROCESSED = "audio_path string, text string, language string, split string, duration_seconds double"


@pytest.fixture(scope="module")
def processed(spark):
    return spark.createDataFrame([
        ("a.wav", "same words", "en", "train", 2.0), ("a.wav", "other words", "en", "test", 2.0),
        ("b.wav", "same words", "en", "train", 2.0), ("c.wav", "same words", "en", "test", 2.0),
        ("d.wav", "a pair", "en", "train", 2.0), ("e.wav", "a pair", "en", "train", 2.0),
        ("f.wav", "ab", "te", "train", 2.0), ("g.wav", "x" * 61, "en", "train", 2.0),
        ("h.wav", "abcd", "en", "validation", 2.0), ("i.wav", "x" * 60, "en", "train", 2.0),
        ("j.wav", "hello नम", "hi", "train", 2.0), ("k.wav", "ab नम", "hi", "train", 2.0)], PROCESSED)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_leakage_and_reuse(processed):
    assert _rows(stats.split_leakage_report(processed)) == [("a.wav", ["test", "train"], 2, 2)]
    assert _rows(stats.transcript_reuse(processed)) == [("en", "same words", 3, 2, True)]


def test_speaking_rates_at_and_beyond_the_bounds(processed):
    found = stats.speaking_rate_outliers(processed).select("audio_path", "words", "chars_per_second", "flag")
    assert _rows(found) == [("f.wav", 1, 1.0, "slow"), ("g.wav", 1, 30.5, "fast")]


def test_script_mismatch_needs_more_than_half_the_letters(processed):
    found = text_stats.script_mismatch_rows(processed).select("audio_path", "letters", "foreign_letters")
    assert _rows(found) == [("f.wav", 2, 2), ("j.wav", 7, 5)]


def test_duplicate_and_truncated_clips(spark):
    whole = wav_bytes(np.zeros(100, dtype=np.int16))
    clips = spark.createDataFrame(
        [("b.wav", whole), ("a.wav", whole), ("c.wav", b""), ("d.wav", b""),
         ("cut.wav", whole[:-50]), ("no_data.wav", whole[:36])], "audio_path string, content binary")
    assert [(r.paths, r.num_clips, r.length) for r in audio.duplicate_content(clips).collect()] == \
        [(["a.wav", "b.wav"], 2, 244)]
    assert _rows(probe.truncated_clips(clips)) == [("cut.wav", 200, 150, 194), ("no_data.wav", None, 0, 36)]


def test_hallucinations_exceed_twice_the_reference_and_ten_words(spark):
    errors = spark.createDataFrame(
        [("r", "a.wav", "yes", "en", "test", 1, n, "no " * (n - 1) + "yes") for n in (12, 13)],
        "run_id string, audio_path string, text string, language string, split string, ref_words int, "
        "hyp_words int, prediction string")
    assert [(r.hyp_words, r.max_repeat) for r in scoring.hallucinations(errors).collect()] == [(13, 12)]


def test_reports_come_in_their_stated_order(processed):
    shuffled = processed.repartition(5, "audio_path").orderBy(F.desc("split"))
    order = [(r.language, r.split) for r in stats.corpus_stats(shuffled).collect()]
    assert order == [("en", "test"), ("en", "train"), ("en", "validation"), ("hi", "train"), ("te", "train")]
    reasons = manifest.rejection_breakdown(processed.drop("duration_seconds"), processed.dropDuplicates(["audio_path"]))
    assert [r.reason for r in reasons.collect()] == \
        ["null", "language", "split", "text_length", "unreadable", "duration", "duplicate", "kept"]
