import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaani.config import PreprocessConfig
from vaani.operators import manifest as M
from vaani.operators import probe as P
from wavgen import wav_bytes

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)
MANIFEST = ("audio_path string, text string, language string, split string, speaker_id string, "
            "source string, recorded_at timestamp, batch_file string, received_at timestamp")


def row(path="a.wav", text="hello world", lang="en", split="train", speaker="spk_1"):
    return (path, text, lang, split, speaker, "studio", T0, "b1.csv", T0)


def clip(path, seconds, rate=1000):
    return (path, wav_bytes(np.zeros(int(round(seconds * rate)), dtype=np.int16), rate=rate))


@pytest.fixture(scope="module")
def clips(spark):
    rows = [clip("a.wav", 2.0), clip("b.wav", 0.499), clip("c.wav", 0.5), clip("d.wav", 30.0),
            clip("e.wav", 30.001), ("junk.wav", b"not audio at all"), ("empty.wav", b"")]
    return spark.createDataFrame(rows, "audio_path string, content binary")


def processed(spark, rows, clips):
    return M.preprocess(spark.createDataFrame(rows, MANIFEST), P.probe_clips(clips))


def test_missing_columns_are_listed_sorted(spark):
    df = spark.createDataFrame([("a", "b")], "Text string, audio_path string")
    with pytest.raises(ValueError, match=r"\['language', 'split', 'text'\]"):
        M.require_columns(df)


def test_text_normalization_and_bounds(spark, clips):
    rows = [row(text="  Hello  World "), row(text="   "), row(text="\t"), row(text="x" * 300, split="test"),
            row(text="y" * 301), row(text="NBSP ", split="validation")]
    got = {r.text for r in processed(spark, rows, clips).collect()}
    assert got == {"hello  world", "\t", "x" * 300, "nbsp "}


def test_tags_case_folded_not_trimmed(spark, clips):
    rows = [row(lang="HI", text="a"), row(lang=" hi", text="b"), row(lang="ta", text="c"),
            row(split="Test", text="d"), row(split="dev", text="e"), row(lang=None, text="f")]
    got = sorted((r.text, r.language, r.split) for r in processed(spark, rows, clips).collect())
    assert got == [("a", "hi", "train"), ("d", "en", "test")]


def test_dedup_and_repeated_paths(spark, clips):
    rows = [row(text="Hello"), row(text="hello"), row(text="hello", split="test"), row(text="other")]
    assert processed(spark, rows, clips).count() == 3


def test_duration_bounds_inclusive_and_failed_probes(spark, clips):
    rows = [row(path=p, text=p) for p in ("b.wav", "c.wav", "d.wav", "e.wav", "junk.wav", "empty.wav", "none.wav")]
    got = sorted(r.audio_path for r in processed(spark, rows, clips).collect())
    assert got == ["c.wav", "d.wav"]


def test_extra_columns_pass_through(spark, clips):
    out = processed(spark, [row()], clips)
    assert out.columns[-1] == "duration_seconds" and "speaker_id" in out.columns


def test_rejection_breakdown_accounts_for_every_row(spark, clips):
    rows = [row(), row(), row(text="HELLO WORLD"), row(lang=None), row(lang="ta"), row(split="dev"),
            row(text=""), row(path="junk.wav"), row(path="b.wav")]
    got = dict(M.rejection_breakdown(spark.createDataFrame(rows, MANIFEST), P.probe_clips(clips)).collect())
    assert got == {"null": 1, "language": 1, "split": 1, "text_length": 1, "unreadable": 1,
                   "duration": 1, "duplicate": 2, "kept": 1}


def test_custom_limits(spark, clips):
    cfg = PreprocessConfig.from_mapping({"allowed_languages": ["ta"], "max_duration_seconds": 40})
    rows = [row(path="e.wav", lang="ta")]
    assert M.preprocess(spark.createDataFrame(rows, MANIFEST), P.probe_clips(clips), cfg).count() == 1


def test_utc_days_ignore_the_session_time_zone(spark):
    from vaani.functions.time import utc_date

    # 2026-01-01 23:30 UTC and 2026-01-02 00:30 UTC, as epoch microseconds.
    df = spark.createDataFrame([(1767310200000000,), (1767313800000000,)], "us long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = [r[0] for r in df.select(utc_date(F.timestamp_micros("us"))).orderBy("us").collect()]
            assert days == [dt.date(2026, 1, 1), dt.date(2026, 1, 2)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
