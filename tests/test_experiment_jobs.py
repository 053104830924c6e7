"""Fine-tuning inputs, result files, suspect transcripts, leak-free splits and delivery profiles."""

import csv
import datetime as dt
import itertools
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from vaani.operators.agreement import suspect_transcripts
from vaani.operators.splits import leak_free_splits
from vaani.plans import corpus, incremental, publishing, scoring, training
from vaani.session import scratch_path
from vaani.sources import tables as io
from vaani.streaming import profile

KEYS = "audio_path string, text string, language string, split string"


def test_runs_get_the_models_own_ids(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    tokens = io.read_table(spark, root, "model_tokens").select("token_id", "piece", "kind")
    other = tokens.withColumn("token_id", F.col("token_id") * 3 + 7)
    runs = [training.FinetuningRun("both", (900, 901), "test", "test"), training.FinetuningRun("plain", ())]
    first, second = ({(r.run_name, r.role, r.audio_path, r.text, r.language): r.labels for r in
                      training.prepare_finetuning_runs(spark, root, runs, vocabulary).collect()}
                     for vocabulary in (tokens, other))
    assert first.keys() == second.keys() and {(run, role) for run, role, *_ in first} == {
        ("both", "train"), ("both", "eval"), ("plain", "train"), ("plain", "eval")}
    ids = {t.piece: t.token_id for t in tokens.where("kind = 'text'").collect()}
    names = {i: piece for piece, i in ids.items()}
    for key, labels in first.items():
        prefix = [900, 901] if key[0] == "both" else []
        assert labels[1:1 + len(prefix)] == prefix
        assert second[key] == [i if i in prefix else 3 * i + 7 for i in labels]
        body = labels[1 + len(prefix):-1]
        if all(i in names for i in body):
            assert "".join(names[i] for i in body) == key[3]


def test_training_examples_keep_a_callers_ids(spark, data_dir):
    class Letters:
        """A made-up tokenizer: one id per code point."""

        n_vocab = 0x110000

        def encode_ordinary(self, text):
            return list(map(ord, text))

    root = f"{data_dir}/sf0.01"
    examples = training.prepare_training_examples(spark, root, "test", tokenizer=Letters, start_ids=(7, 8, 9),
                                                  end_ids=(6,)).select("utterance_id", "labels").collect()
    texts = {r.id: r.text for r in corpus.processed_manifest(spark, root).select(
        training.utterance_id().alias("id"), "text").collect()}
    assert examples
    for row in examples:
        assert row.labels == [7, 8, 9, *map(ord, texts[row.utterance_id]), 6]


def test_results_lie_in_the_named_folder(spark, data_dir):
    root, folders = f"{data_dir}/sf0.01", [scratch_path(spark, "results") for _ in range(2)]
    for folder in (folders[0], *folders):  # the first one twice, so that files are replaced
        found = publishing.publish_experiment_results(spark, root, folder)
        rows = {(r.file, r.run_id, r.language, r.metric): r.value for r in found.collect()}
        path = folder.removeprefix("file:")
        names = {name for name in os.listdir(path) if not name.startswith(".")}
        assert names == {file for file, *_ in rows}
        expected = {r.run_id: r for r in scoring.evaluation_metrics(spark, root).where("split = 'test'").collect()}
        assert names == {f"{run}_metrics.json" for run in expected} | {
            "language_breakdown.csv", "training_resource_usage.csv"}
        for run, rates in expected.items():
            with open(f"{path}/{run}_metrics.json") as stream:
                assert json.load(stream) == {"split": "test", "num_samples": rates.num_samples, "wer": rates.wer,
                                             "cer": rates.cer}
            assert rows[f"{run}_metrics.json", run, "all", "wer"] == rates.wer
        with open(f"{path}/training_resource_usage.csv", newline="") as stream:
            usage = list(csv.DictReader(stream))
        assert len(usage) == io.read_runs(spark, root).count()
        assert any(value is None for (file, *_), value in rows.items() if file.startswith("training"))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suspect_transcripts_match_every_pair_of_runs(spark):
    rng = random.Random(5)  # made-up transcripts and predictions of three words

    def said():
        return " ".join(rng.choice("abc") for _ in range(rng.randrange(5)))

    refs = [(f"{i}.wav", said(), "en", "test") for i in range(60)]
    heard = {(f"r{run}", path): None if rng.random() < 0.1 else said()
             for run in range(4) for path, *_ in refs if rng.random() < 0.9}
    rows = [(*key, text) for key, text in heard.items()]
    want = {}
    for path, text, *_ in refs:
        known = [(run, heard[run, path]) for run in ("r0", "r1", "r2", "r3") if heard.get((run, path)) is not None]
        found = [(-(min(edits(text.split(), x.split()), edits(text.split(), y.split())) - edits(x.split(), y.split())),
                  a, b, x, y) for (a, x), (b, y) in itertools.combinations(known, 2)]
        if found and min(found)[0] < 0:
            want[path] = (-min(found)[0], *min(found)[1:])
    got = suspect_transcripts(spark.createDataFrame(refs, KEYS), spark.createDataFrame(
        rows + rows[:20], "run_id string, audio_path string, prediction string")).collect()
    assert want and {r.audio_path: (r.margin, r.run_a, r.run_b, r.prediction_a, r.prediction_b) for r in got} == want


def test_splits_share_no_speaker_and_no_recording(spark):
    rng = random.Random(3)  # made-up rows: one speaker holds a third, some clips are copies or have no speaker
    rows = []
    for i in range(400):
        speaker = "hot" if i % 3 == 0 else rng.choice([None, *(f"s{n}" for n in range(80))])
        rows.append((f"{i:03}.wav", "x", "en", rng.choice(["train"] * 8 + ["validation", "test"]), speaker,
                     f"c{i if rng.random() < 0.9 else rng.randrange(400)}", rng.randrange(1, 30) / 2))
    rows += [(*rows[0][:3], "test", *rows[0][4:]), (rows[5][0], "y", *rows[5][2:])]
    found = leak_free_splits(spark.createDataFrame(
        rows, KEYS + ", speaker_id string, content_sha256 string, duration_seconds double"))
    got = {(r.audio_path, r.text, r.language): r for r in found.collect()}
    assert got.keys() == {row[:3] for row in rows} and len(got) == found.count()
    parent = {row[0]: row[0] for row in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        if a[4] is not None and a[4] == b[4] or a[5] == b[5]:
            x, y = sorted((top(a[0]), top(b[0])))
            parent[y] = x
    assert all(r.group_id == top(r.audio_path) for r in got.values())
    assert all(len({r.split for r in got.values() if r.group_id == group}) == 1 for group in {*map(top, parent)})
    total = sum(r.duration_seconds for r in got.values())
    shares = {g: sum(r.duration_seconds for r in got.values() if r.group_id == g) / total for g in {*map(top, parent)}}
    former = {s: math.fsum(row[6] for row in {(*r[:4], r[6], r[6], r[6]) for r in rows} if row[3] == s)
              for s in ("train", "validation", "test")}
    taken, last = 0.0, 0.0
    for last in sorted(shares.values(), reverse=True):
        taken += last
        if taken >= former["train"] / sum(former.values()):
            break
    for split, seconds in former.items():
        now = sum(r.duration_seconds for r in got.values() if r.split == split) / total
        assert abs(now - seconds / sum(former.values())) <= last + 1e-9
    assert {k: r.split for k, r in got.items()} == {(r.audio_path, r.text, r.language): r.split for r in found.collect()}


@pytest.fixture(scope="module")
def delivered(spark):
    """Made-up deliveries of rows that repeat, without speakers, and for a clip that cannot be read."""
    rng, start = random.Random(9), dt.datetime(2026, 3, 1)
    rows = []
    for i in range(600):
        batch, clip = i // 60, rng.randrange(300)
        rows.append((f"{clip}.wav", rng.choice(["one", " One", "two"]), rng.choice(["en", "HI"]), "train",
                     rng.choice([None, *(f"spk{n}" for n in range(40))]), "studio", start, f"d{batch}.csv",
                     start + dt.timedelta(hours=batch)))
    manifest = spark.createDataFrame(rows, KEYS + ", speaker_id string, source string, recorded_at timestamp, "
                                                  "batch_file string, received_at timestamp")
    probes = spark.createDataFrame([(f"{i}.wav", -1.0 if i == 7 else 0.5 + i / 20) for i in range(300)],
                                   "audio_path string, duration_seconds double")
    return rows, manifest, probes


def test_profile_in_steps_equals_a_recount(spark, delivered):
    rows, manifest, probes = delivered
    lengths = {r.audio_path: r.duration_seconds for r in probes.collect()}
    table = scratch_path(spark, "profile")
    assert profile.profile_deliveries(spark, manifest.where("batch_file < 'd4'"), probes, table) == 4
    assert profile.profile_deliveries(spark, manifest, probes, table) == 6
    assert profile.profile_deliveries(spark, manifest, probes, table) == 0
    got = {(r.batch_file, r.language): r for r in profile.delivery_profiles(spark, table).collect()}
    assert len(got) == 20
    for (batch, language), found in got.items():
        seen = [r for r in rows if r[7] <= batch and r[2].lower() == language and 0.5 <= lengths[r[0]] <= 30]
        keys = {(r[0], r[1].lower().strip()) for r in seen}
        held = sorted(lengths[path] for path, _ in keys)
        assert found.num_samples == len(keys) and math.isclose(found.hours, sum(held) / 3600)
        assert abs(found.speakers_approx - len({r[4] for r in seen} - {None})) <= 2
        for value, share in ((found.p50, 0.5), (found.p90, 0.9)):
            near = max(1, 0.01 * len(held))
            first, last = held.index(value) + 1, len(held) - held[::-1].index(value)
            assert first - near <= math.ceil(share * len(held)) <= last + near


def test_profile_ends_at_the_processed_manifest(spark, data_dir):
    root = f"{data_dir}/odd"
    found = incremental.profile_each_delivery(spark, root)
    last = io.read_manifest_rows(spark, root).groupBy("batch_file").agg(F.min("received_at").alias("at")).orderBy(
        F.desc("at"), F.desc("batch_file")).first().batch_file
    assert found.where(F.col("batch_file") == last).agg(F.sum("num_samples")).first()[0] == \
        corpus.processed_manifest(spark, root).count()
