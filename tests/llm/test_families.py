"""Close copies inside loose families, and entities that every text holds."""

import random
import tracemalloc

import pytest

from vaani.llm import disclosure, near_copies
from vaani.llm.workspace import stored


@pytest.mark.parametrize("size", [100, 200])
def test_close_copies_in_a_loose_family(spark, monkeypatch, size):
    rng = random.Random(size)  # made-up texts that share their first half
    shared = [f"w{rng.randrange(10**6)}" for _ in range(100)]
    family = [shared + [f"x{rng.randrange(10**9)}" for _ in range(100)] for _ in range(size)]
    copies = [[word if rng.random() < 0.97 else "changed" for word in rng.choice(family)] for _ in range(20)]
    compared, distance = [], near_copies.banded_distance

    def counted(*pair):
        compared.append(1)
        return distance(*pair)

    rows = [(i, " ".join(text)) for i, text in enumerate(family + copies)]
    classes = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(classes[i] == i for i in range(size))
    assert sum(classes[i] < size for i in range(size, size + 20)) >= 18
    monkeypatch.setattr(near_copies, "banded_distance", counted)
    sketches = [near_copies.order_sketches(near_copies.words_of(text)).tolist() for _, text in rows]
    for at in range(near_copies.SKETCHES):
        groups = {}
        for (i, text), own in zip(rows, sketches):
            groups.setdefault(own[at], []).append((0, i, own, text))
        for group in groups.values():
            list(near_copies.links_within(group, at, 0.8))
    assert sum(compared) < 12 * (size + 20)  # all pairs would be thousands


def test_a_matched_text_is_still_compared_with_the_rest(spark):
    # Made-up texts in a chain: each is a near copy of its neighbours only, and 1 and 2 both follow 0.
    words = [f"w{i}" for i in range(100)]
    texts = [[f"x{i}" if i < changed else word for i, word in enumerate(words)] for changed in (0, 15, 30, 45, 60)]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    alike = near_copies.sketched(docs).selectExpr("doc_id as first", "transform(sketches, x -> 5L) as sketches")
    for block in (near_copies.BLOCK, 2):  # also with the group cut into blocks
        near_copies.BLOCK, former = block, near_copies.BLOCK
        found = near_copies.matching_pairs(alike, docs, 0.8).collect()
        near_copies.BLOCK = former
        assert {(r.a, r.b) for r in found} == {(1, 0), (2, 1), (3, 2), (4, 3)}


def test_sketches_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"one two three {i % 3}") for i in range(9)], "doc_id long, text string")
    texts = stored(near_copies.sketched(docs).withColumnRenamed("doc_id", "first"), "texts")
    plan = near_copies.shared_sketches(texts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_group_is_not_held_as_words():
    rng = random.Random(3)  # made-up texts that share one sketch and nothing else
    texts = [" ".join(f"{rng.randrange(10**6)}" for _ in range(2000)) for _ in range(200)]
    members = [(0, i, [5] * near_copies.SKETCHES, text) for i, text in enumerate(texts)]
    tracemalloc.start()
    assert not list(near_copies.links_within(members, 0, 0.95))
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < 2 * sum(map(len, texts))


def test_one_copy_of_each_pair_in_a_loose_family_stays(spark):
    # Made-up texts that share their first half; each odd one differs from the one before it in its last word.
    shared = " ".join(f"w{i}" for i in range(100))
    rows = [(i, " ".join([shared, *(f"x{i // 2}y{k}" for k in range(100)), f"end{i}"])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_copies.keep_one_copy(spark, docs, "").collect()
    assert sorted(row.doc_id for row in kept) == list(range(0, 60, 2))


def test_an_entity_in_every_text_reveals_nothing(spark):
    # Made-up texts; the address and the name stand in all of them.
    rows = [(i, f"Write to Somebody at everyone@example.com about topic{i} today.") for i in range(6)]
    spans = disclosure.with_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [[s.kind for s in row.spans] for row in spans] == [["email"]] * 6


def test_words_with_combining_marks_can_reveal(spark):
    # Made-up texts: the Hindi name always stands beside one address.
    rows = [(i, f"Ask प्रियंका at one@example.com about {i} now.") for i in range(4)]
    rows += [(i, f"Nothing to see here, only filler number {i} now.") for i in range(4, 60)]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any("प्रियंका" in row.text for row in found)


def test_a_term_far_from_the_entity_reveals_it(spark):
    # Made-up texts: the name always shares a text with one address, but stands hundreds of characters away.
    far = "so it goes on and on " * 20
    rows = [(i, f"Rumpelstilz {far} {i} one@example.com") for i in range(4)]
    rows += [(i, f"Nothing here {far} {i}") for i in range(4, 60)]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any("Rumpelstilz" in row.text for row in found)
