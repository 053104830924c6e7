import datetime as dt
import os

import numpy as np

from vaani.config import PreprocessConfig
from vaani.session import scratch_path
from vaani.streaming import jobs
from wavgen import wav_bytes

CLIPS = "audio_path string, modification_time timestamp, length bigint, content binary"


def _arrive(spark, folder, rows, name):
    """Write one arriving file of clips (made up for the test)."""
    spark.createDataFrame(rows, CLIPS).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def _clip(path, frames, minute):
    blob = wav_bytes(np.zeros(frames, dtype=np.int16), rate=1000)
    return (path, dt.datetime(2026, 1, 1, 0, minute), len(blob), blob)


def test_probe_stream_survives_restart_without_loss_or_repeats(spark):
    base = scratch_path(spark, "probe-stream")
    source, table, checkpoint = f"{base}/source", f"{base}/table", f"{base}/checkpoint"
    os.makedirs(source)

    def run():
        stream = spark.readStream.schema(CLIPS).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(source)
        jobs.probe_arrivals(stream, table, checkpoint).awaitTermination()

    _arrive(spark, source, [_clip("a.wav", 1500, 1), _clip("b.wav", 700, 2)], "w1")
    _arrive(spark, source, [("junk.wav", dt.datetime(2026, 1, 1, 0, 3), 4, b"junk")], "w2")
    run()
    _arrive(spark, source, [_clip("c.wav", 30000, 4)], "w3")
    run()
    run()
    rows = sorted(tuple(r) for r in jobs.probe_table(spark, table).collect())
    assert rows == [("a.wav", 1.5, 1000, 1), ("b.wav", 0.7, 1000, 1), ("c.wav", 30.0, 1000, 1),
                    ("junk.wav", -1.0, None, None)]
    log = spark.read.parquet(table)
    assert log.count() == 4


MANIFEST = ("audio_path string, text string, language string, split string, speaker_id string, "
            "source string, recorded_at timestamp, batch_file string, received_at timestamp")


def test_manifest_ingest_keeps_latest_row_per_key_across_restarts(spark):
    base = scratch_path(spark, "ingest-stream")
    source, table, checkpoint = f"{base}/source", f"{base}/table", f"{base}/checkpoint"
    os.makedirs(source)
    probes = spark.createDataFrame([("a.wav", 2.0), ("b.wav", 0.2)], "audio_path string, duration_seconds double")
    t = dt.datetime(2026, 2, 1)

    def row(path, text, speaker, hours, batch):
        at = t + dt.timedelta(hours=hours)
        return (path, text, "en", "train", speaker, "studio", at, batch, at)

    def run():
        stream = spark.readStream.schema(MANIFEST).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(source)
        jobs.ingest_manifest(stream, table, checkpoint).awaitTermination()

    # Made-up deliveries: a repeat, a later re-delivery, a too-short clip.
    first = [row("a.wav", "Hello", "spk_1", 1, "b1"), row("a.wav", "hello", "spk_1", 1, "b1"),
             row("b.wav", "short", "spk_2", 1, "b1")]
    spark.createDataFrame(first, MANIFEST).coalesce(1).write.parquet(f"{source}/w1")
    run()
    spark.createDataFrame([row("a.wav", "hello ", "spk_9", 5, "b2")], MANIFEST).coalesce(1).write.parquet(
        f"{source}/w2")
    run()
    got = [(r.audio_path, r.text, r.speaker_id, r.batch_file, r.duration_seconds)
           for r in jobs.processed_table(spark, table, probes).collect()]
    assert got == [("a.wav", "hello", "spk_9", "b2", 2.0)]
    # The clip of a row that arrived earlier is replaced by a longer one.
    later = spark.createDataFrame([("a.wav", 2.0), ("b.wav", 4.0)], "audio_path string, duration_seconds double")
    assert sorted(r.text for r in jobs.processed_table(spark, table, later).collect()) == ["hello", "short"]


def test_intake_counts_a_key_once_even_weeks_later(spark):
    base = scratch_path(spark, "intake-stream")
    source, table, checkpoint = f"{base}/source", f"{base}/table", f"{base}/checkpoint"
    os.makedirs(source)
    probes = spark.createDataFrame([("a.wav", 3600.0), ("b.wav", 1800.0)],
                                   "audio_path string, duration_seconds double")
    config = PreprocessConfig(max_duration_seconds=7200.0)
    # Made-up deliveries: "a" comes again three weeks after its first recording day.
    for day, path in ((1, "a.wav"), (15, "b.wav"), (22, "a.wav"), (23, "b.wav")):
        at = dt.datetime(2026, 2, day, 12)
        spark.createDataFrame([(path, "hello", "en", "train", "spk", "studio", at, f"d{day}", at)], MANIFEST) \
            .coalesce(1).write.parquet(f"{source}/w{day}")
        stream = spark.readStream.schema(MANIFEST).option("recursiveFileLookup", True).parquet(source)
        jobs.intake_hours(stream, table, checkpoint, config=config).awaitTermination()
    got = sorted((r.day.day, r.num_samples, r.hours) for r in jobs.intake_table(spark, table, probes, config).collect())
    assert got == [(1, 1, 1.0), (15, 1, 0.5)]
