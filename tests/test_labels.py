from vaani.operators import labels as L


def test_collator_pads_and_strips_per_batch(spark):
    rows = [(1, "train", [1, 5, 6, 2]), (2, "train", [1, 7, 2]), (3, "train", [1, 5, 2]), (4, "train", [8, 2])]
    df = spark.createDataFrame(rows, "example_id long, split string, labels array<int>")
    got = {r.example_id: (r.batch_id, r.slot, r.labels) for r in L.collate_batches(df, batch_size=2).collect()}
    assert got == {1: (0, 0, [5, 6, 2]), 2: (0, 1, [7, 2, -100]), 3: (1, 0, [1, 5, 2]), 4: (1, 1, [8, 2, -100])}


def test_ranks_follow_example_order_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("id * 3 as example_id", "'train' as split",
                                                "array(1, cast(id % 5 as int)) as labels")
    got = sorted((r.example_id, r.batch_id, r.slot) for r in L.collate_batches(df, batch_size=4).collect())
    assert got == [(3 * i, i // 4, i % 4) for i in range(1000)]


def test_empty_labels_block_stripping(spark):
    rows = [(1, "train", [1, 4]), (2, "train", [])]
    df = spark.createDataFrame(rows, "example_id long, split string, labels array<int>")
    got = {r.example_id: r.labels for r in L.collate_batches(df, batch_size=4).collect()}
    assert got == {1: [1, 4], 2: [-100, -100]}


def test_tokenize_round_trip(spark):
    texts = ["hello world", "namaste duniya", "नमस्ते दुनिया", "నమస్కారం"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = df.select("text", L.tokenize("text").alias("ids")).select("text", "ids", L.decode_labels("ids").alias("back"))
    rows = out.collect()
    assert [r.back for r in rows] == texts
    assert rows[0].ids == [1] + [i + L.ID_OFFSET for i in (675, 1913, 1002)] + [2]


def test_decode_skips_masks_and_specials(spark):
    df = spark.createDataFrame([([1, 675 + 3, -100, 1913 + 3, 2, -100],)], "ids array<int>")
    assert df.select(L.decode_labels("ids")).first()[0] == "hello"


def test_decode_keeps_every_id(spark):
    df = spark.createDataFrame([([1, 675 + 3, 51002, 60000, 1913 + 3, 2],)], "ids array<int>")
    assert df.select(L.decode_labels("ids")).first()[0] == "he<id:51002><id:60000>llo"


def test_callers_tokenizer_makes_the_ids_and_the_text(spark):
    class Letters:
        """A made-up tokenizer: one id per code point."""

        n_vocab = 0x110000

        def encode_ordinary(self, text):
            return list(map(ord, text))

        def decode(self, ids):
            return "".join(map(chr, ids))

    df = spark.createDataFrame([("ab",)], "text string").select(L.tokenize("text", tokenizer=Letters).alias("ids"))
    row = df.select("ids", L.decode_labels("ids", tokenizer=Letters).alias("text")).first()
    assert (row.ids, row.text) == ([1, 97 + 3, 98 + 3, 2], "ab")


def _collate_plainly(rows, batch_size, bos):
    """The collator written out directly, for comparison."""
    rows = sorted(rows)
    out = {}
    for start in range(0, len(rows), batch_size):
        batch = rows[start:start + batch_size]
        width = max(len(labels) for _, labels in batch)
        padded = [(eid, labels + [-100] * (width - len(labels))) for eid, labels in batch]
        strip = all(p and p[0] == bos for _, p in padded)
        for slot, (eid, p) in enumerate(padded):
            out[eid] = (start // batch_size, slot, p[1:] if strip else p)
    return out


def test_collator_matches_a_plain_implementation(spark):
    import random

    rng = random.Random(11)
    rows = []
    for eid in rng.sample(range(10_000), 150):
        n = rng.choice([0, 1, 2, 3, 5, 8, 30])
        start = [1] if rng.random() < 0.85 else []
        rows.append((eid, start + [rng.randint(3, 60) for _ in range(n)] + [2] * (n > 0)))
    df = spark.createDataFrame([(e, "train", l) for e, l in rows], "example_id long, split string, labels array<int>")
    for batch_size in (1, 3, 4):
        got = {r.example_id: (r.batch_id, r.slot, r.labels)
               for r in L.collate_batches(df, batch_size=batch_size).collect()}
        assert got == _collate_plainly(rows, batch_size, 1)
