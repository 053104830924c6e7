import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from vaani.operators import probe as P
from vaani.plans.incremental import refresh_probes
from vaani.session import scratch_path
from vaani.streaming import changelog, deliveries
from wavgen import wav_bytes

MANIFEST = ("audio_path string, text string, language string, split string, speaker_id string, "
            "source string, recorded_at timestamp, batch_file string, received_at timestamp")
T0 = dt.datetime(2026, 3, 1)


def _row(path, text, batch, hours, speaker="spk_a", split="train"):
    at = T0 + dt.timedelta(hours=hours)
    return (path, text, "en", split, speaker, "studio", at - dt.timedelta(hours=1), batch, at)


def _clips(spark):
    rows = [(p, wav_bytes(np.zeros(2000, dtype=np.int16), rate=1000)) for p in ("a.wav", "b.wav", "c.wav")]
    rows.append(("bad.wav", b"junk"))
    return P.probe_clips(spark.createDataFrame(rows, "audio_path string, content binary"))


def _deliveries(spark):
    # Made-up deliveries: a re-delivered key, a case-only copy, a tie in
    # arrival time, a row for a clip that cannot be read and a null text.
    rows = [_row("a.wav", "one", "d1.csv", 1, "spk_old"),
            _row("b.wav", "two", "d1.csv", 1),
            _row("a.wav", "ONE", "d2.csv", 5, "spk_new"),
            _row("c.wav", "three", "d2.csv", 5, "spk_x"),
            _row("c.wav", "three", "d3.csv", 5, "spk_y"),
            _row("bad.wav", "four", "d3.csv", 6),
            _row("b.wav", None, "d3.csv", 6)]
    return spark.createDataFrame(rows, MANIFEST)


def test_merging_in_steps_equals_merging_at_once(spark):
    probes = _clips(spark)
    manifest = _deliveries(spark)
    at_once = scratch_path(spark, "merge-once")
    assert deliveries.apply_deliveries(spark, manifest, at_once) == 3
    stepped = scratch_path(spark, "merge-steps")
    first = manifest.where(F.col("batch_file") == "d1.csv")
    assert deliveries.apply_deliveries(spark, first, stepped) == 1
    assert deliveries.apply_deliveries(spark, manifest, stepped) == 2
    assert deliveries.apply_deliveries(spark, manifest, stepped) == 0

    def rows(path):
        return sorted((r.audio_path, r.text, r.speaker_id, r.received_at, r.duration_seconds)
                      for r in deliveries.merged_table(spark, path, probes).collect())

    got = rows(stepped)
    assert got == rows(at_once)
    assert [(g[0], g[1]) for g in got] == [("a.wav", "one"), ("b.wav", "two"), ("c.wav", "three")]
    assert dict((g[0], g[2]) for g in got)["a.wav"] == "spk_new"
    # Equal arrival times: the later delivery in order (d3) wins.
    assert dict((g[0], g[2]) for g in got)["c.wav"] == "spk_y"


def test_first_delivery_without_a_usable_row(spark):
    # Made-up deliveries: the first holds nothing but a null text.
    manifest = spark.createDataFrame([_row("a.wav", None, "d1.csv", 1), _row("b.wav", "two", "d2.csv", 2)], MANIFEST)
    table, probes = scratch_path(spark, "merge-empty"), _clips(spark)
    assert deliveries.apply_deliveries(spark, manifest.where("batch_file = 'd1.csv'"), table) == 1
    assert deliveries.merged_table(spark, table, probes).count() == 0
    assert deliveries.apply_deliveries(spark, manifest, table) == 1
    assert [r.text for r in deliveries.merged_table(spark, table, probes).collect()] == ["two"]


def test_refresh_probes_only_new_and_changed_clips(spark):
    table = scratch_path(spark, "probes")

    def refreshed(*clips):
        rows = [(path, T0 + dt.timedelta(hours=hours), wav_bytes(np.zeros(frames, dtype=np.int16), rate=1000))
                for path, hours, frames in clips]
        df = spark.createDataFrame(rows, "audio_path string, modification_time timestamp, content binary")
        return {r.audio_path: r.duration_seconds for r in refresh_probes(spark, df, table).collect()}

    assert refreshed(("a.wav", 0, 1000), ("b.wav", 0, 2000)) == {"a.wav": 1.0, "b.wav": 2.0}
    for _ in range(2):  # nothing new
        assert refreshed(("a.wav", 0, 1000), ("b.wav", 0, 2000)) == {"a.wav": 1.0, "b.wav": 2.0}
    # b.wav was replaced and c.wav is new. a.wav differs but keeps its time, which shows that it is not read again.
    assert refreshed(("a.wav", 0, 9000), ("b.wav", 1, 3000), ("c.wav", 1, 500)) == \
        {"a.wav": 1.0, "b.wav": 3.0, "c.wav": 0.5}
    assert changelog.read_log(spark, table).count() == 4


def test_changelog_batches_replace_themselves(spark):
    table = scratch_path(spark, "log")
    first = spark.createDataFrame([("k1", 1), ("k2", 2)], "key string, v int")
    changelog.write_batch(first, table, 0)
    changelog.write_batch(first, table, 0)
    changelog.write_batch(spark.createDataFrame([("k1", 5)], "key string, v int"), table, 1)
    log = changelog.read_log(spark, table)
    assert log.count() == 3
    assert sorted(tuple(r) for r in changelog.fold_latest(log, ["key"]).collect()) == [("k1", 5), ("k2", 2)]
