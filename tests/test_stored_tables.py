"""Keyed tables, clip tables in buckets, and headers of loose files."""

import io as stdio
import random

import numpy as np

from vaani.operators import manifest as M
from vaani.operators import probe as P
from vaani.session import scratch_path
from vaani.sources import clip_files, keyed_table
from vaani.sources import tables as io
from wavgen import wav_bytes


def test_merges_leave_one_row_per_key(spark):
    rng, path, want = random.Random(2), scratch_path(spark, "keyed"), {}
    keyed_table.merge(spark.createDataFrame([], "k string, at int, v int"), path, 0, ["k"], ["at"], buckets=8)
    assert keyed_table.read(spark, path).count() == 0
    for version in (1, 2, 5):
        rows = [(rng.choice([None, *"abcdefghij"]), rng.randrange(9), version) for _ in range(rng.randrange(1, 12))]
        want |= {k: (at, v) for k, at, v in sorted(rows, key=lambda r: r[1]) if k not in want or at >= want[k][0]}
        df = spark.createDataFrame(list({r[:2]: r for r in rows}.values()), "k string, at int, v int")
        for _ in range(version):  # repeated, as after failures
            keyed_table.merge(df, path, version, ["k"], ["at"], buckets=8)
        stored = spark.read.parquet(*keyed_table.live_paths(spark, path).values())
        assert stored.count() == stored.select("k").distinct().count()
        assert {r.k: (r.at, r.v) for r in stored.collect()} == want


def test_bucketed_clips_stay_in_place(spark):
    clips = spark.createDataFrame([(f"{i}.wav", 1, b"x") for i in range(50)],
                                  "audio_path string, length bigint, content binary")
    table = clip_files.store_bucketed_clips(clips, "clips_by_path", scratch_path(spark, "bucketed"), 8)
    rows = spark.createDataFrame([("3.wav", 1), ("3.wav", 2), ("none", 3), (None, 4)], "audio_path string, n int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        exchanges = []
        for stored in (table, clips):
            joined = M.attach_audio(rows, stored)
            exchanges.append(joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
            assert sorted((r.n, r.content and bytes(r.content)) for r in joined.collect()) == [
                (1, b"x"), (2, b"x"), (3, None), (4, None)]
        assert exchanges == [1, 2]  # only the manifest's rows move to stored buckets
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE clips_by_path")


def test_folder_probe_equals_reading_whole_files(spark, tmp_path):
    samples = np.zeros(40_000, dtype=np.int16)
    files = {"a.wav": wav_bytes(samples), "long header.wav": wav_bytes(samples, extra_chunks=[(b"LIST", b"x" * 9000)]),
             "x/cut.wav": wav_bytes(samples, cut_to=30_000), "x/no data.wav": wav_bytes(samples, cut_to=30),
             "junk.flac": b"not audio at all", "100%.wav": wav_bytes(samples, rate=8000)}
    (tmp_path / "x").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    found = sorted(map(tuple, clip_files.probe_folder(spark, str(tmp_path)).collect()))
    assert len(found) == len(files)
    assert found == sorted(map(tuple, P.probe_clips(io.read_audio_folder(spark, str(tmp_path), "*")).collect()))


def test_headers_take_a_few_kilobytes():
    class Counted(stdio.BytesIO):
        taken = 0

        def read(self, size=-1):
            Counted.taken += size
            return super().read(size)

    content = wav_bytes(np.zeros(1_000_000, dtype=np.int16))
    assert clip_files.read_header(Counted(content), len(content))["present_bytes"] == 2_000_000
    assert Counted.taken == P.PREFIX_BYTES
