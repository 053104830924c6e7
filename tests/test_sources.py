import os

import numpy as np

from vaani.operators import probe as P
from vaani.session import scratch_path
from vaani.sources import sinks
from vaani.sources import tables as io
from vaani.sources.clip_files import file_headers, listed_files
from wavgen import wav_bytes


def test_audio_folder_reads_as_clip_table(spark):
    root = scratch_path(spark, "clips")
    for rel, seconds in (("hi/spk_1/a.wav", 1.0), ("te/b.wav", 2.5)):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(wav_bytes(np.zeros(int(seconds * 8000), dtype=np.int16), rate=8000))
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("not audio")
    clips = io.read_audio_folder(spark, root)
    got = {r.audio_path: r.duration_seconds for r in P.probe_clips(clips).collect()}
    assert got == {"hi/spk_1/a.wav": 1.0, "te/b.wav": 2.5}
    assert sorted(r.audio_path for r in io.file_paths(spark, root).collect()) == \
        ["hi/spk_1/a.wav", "notes.txt", "te/b.wav"]


def test_manifest_csv_round_trip_keeps_awkward_text(spark):
    # Made-up transcripts with quoting hazards.
    rows = [("a.wav", 'say "hi", then\nleave', "en", "train"),
            ("b.wav", "  padded  ", "en", "test"),
            ("c.wav", "", "hi", "validation"),
            ("d.wav", None, "te", "train"),
            ("e.wav", "tab\there, comma", "en", "train")]
    df = spark.createDataFrame(rows, "audio_path string, text string, language string, split string")
    path = scratch_path(spark, "csv")
    sinks.write_manifest_csv(df, path)
    back = io.read_manifest_csv(spark, path, multi_line=True)
    assert sorted(back.columns) == sorted(df.columns)
    assert sorted(tuple(r) for r in back.select(*df.columns).collect()) == sorted(rows, key=lambda r: r[0])


def test_processed_folder_skips_other_files(spark):
    path = scratch_path(spark, "processed")
    df = spark.createDataFrame([("a.wav", 1.5)], "audio_path string, duration_seconds double")
    sinks.write_processed(df, path)
    with open(os.path.join(path, "processed_manifest.csv"), "w") as fh:
        fh.write("audio_path,duration_seconds\na.wav,1.5\n")
    assert [tuple(r) for r in io.read_processed(spark, path).collect()] == [("a.wav", 1.5)]


def test_audio_folder_paths_do_not_depend_on_how_the_root_is_written(spark, tmp_path):
    import os

    from vaani.sources.tables import file_paths, read_audio_folder

    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "x.wav").write_bytes(b"RIFF")
    for root in (str(tmp_path), os.path.relpath(tmp_path), f"file://{tmp_path}/"):
        assert [r.audio_path for r in read_audio_folder(spark, root).collect()] == ["a b/x.wav"]
        assert [r.audio_path for r in file_paths(spark, root).collect()] == ["a b/x.wav"]


def test_workers_list_loose_files_as_spark_does(spark, tmp_path):
    for name in ("a b/x.wav", "a b/c/y.wav", "top.wav", "a b/z.mp3", ".hidden.wav", "_tmp/w.wav", "_k=1/v.wav", "50%.wav"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"RIFF")
    (tmp_path / "empty.wav").touch()
    for glob in ("*", "*.wav", "{x,y}.*", "[^x]*.wav"):
        expected = io.read_audio_folder(spark, str(tmp_path), glob).select("audio_path", "length")
        listed = listed_files(spark, str(tmp_path), glob)
        assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, expected.collect()))
    assert "binaryFile" not in file_headers(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
