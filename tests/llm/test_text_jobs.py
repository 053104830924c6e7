"""Text operators on small made-up rows, against brute force or exact round trips."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaani.llm import (decontamination, disclosure, licence_scan, line_chunks, near_copies, ngram_scores, packing,
                       quality_rules)
from vaani.llm.encoding import WordEncoder

CLASHING = ("spans", "repeated", "removed_lines", "copy_id", "leak_id", "repeat_id", "row", "version", "words")
DOCS = ", ".join(["doc_id long, text string, lang string, hash string, start long", *(f"{c} long" for c in CLASHING)])


def prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(3, 8))) for _ in range(words)]


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "en", "x", 7, *range(len(CLASHING))) for i, text in rows], DOCS)


ODD = [(1, None), (2, ""), (3, " \n\t\n"), (4, "one two"), (4, "one two"), (None, "lost words here")]


def test_odd_rows_pass_every_text_operator(spark):
    labels = spark.createDataFrame([(1, 1), (None, None)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, None), (None, "a b c d e"), (2, "one two")], "item_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for rows in (ODD, []):
        docs = table(spark, rows)
        assert quality_rules.judge(docs, labels, docs.columns).count() == len(rows)
        assert [(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()] == [(4, 2)] * bool(rows)
        assert disclosure.with_spans(docs).where("size(spans) > 0").count() == 0
        assert disclosure.sanitise(docs).columns == docs.columns
        assert ngram_scores.score_documents(docs).count() == len(rows)
        assert sorted(map(str, line_chunks.remove_repeats(docs).select("doc_id", "text").collect())) == sorted(
            map(str, docs.select("doc_id", "text").collect()))
        assert licence_scan.scan_documents(docs).count() == len(rows)
        assert near_copies.near_copy_classes(docs).count() == len(rows)
        assert packing.pack_documents(docs, vocabulary).count() == len(rows)


def test_measures_follow_their_definitions():
    text = "a b c a b c #x\nsame line\n\nsame line\n \n "
    found = quality_rules.measure(text)
    assert found[:5] == (11, 24, 1, 1, 6)
    for seed in range(200):
        words = random.Random(seed).choices("abc", k=seed % 12)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_binomial_tail_is_exact():
    for found, trials, share in [(0, 10, 0.1), (3, 50, 0.02), (7, 7, 0.5), (40, 900, 0.05)]:
        exact = sum(math.comb(trials, k) * share**k * (1 - share) ** (trials - k) for k in range(found + 1))
        assert quality_rules.binomial_tail(found, trials, share) == pytest.approx(exact)


def test_cutoffs_reject_junk_and_keep_good_documents(spark):
    good = [(i, " ".join(prose(i, 60))) for i in range(3000)]
    junk = [(i, " ".join(w + "$$$$$$$$$" for w in prose(i, 60))) for i in range(3000, 3050)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in junk], "doc_id long, quality int")
    found = quality_rules.judge(table(spark, good + junk), labels, ["doc_id"]).select("row.doc_id", "kept").collect()
    assert {r.doc_id for r in found if r.kept} == {i for i, _ in good}


def test_toxic_words_are_learnt_and_clean_documents_kept(spark):
    # Insults and their labels are made up for this test.
    clean = [(i, " ".join(prose(i, 60))) for i in range(1500)]
    toxic = [(i, " ".join(prose(i, 60) + ["Zzrude,", "qqvile"])) for i in range(1500, 1600)]
    unlabelled = [(5000, " ".join(prose(5000, 60) + ["zzrude! QQVILE"])), (5001, " ".join(prose(5001, 60)))]
    labels = spark.createDataFrame([(i, 1, int(i >= 1500)) for i, _ in clean + toxic],
                                   "doc_id long, quality int, toxic int")
    docs = table(spark, clean + toxic + unlabelled)
    assert {b"zzrude", b"qqvile"} <= quality_rules.learn_toxic_words(docs, labels).keys()
    kept = {r.doc_id for r in quality_rules.judge(docs, labels).where("kept").select("row.doc_id").collect()}
    assert kept == {i for i, _ in clean} | {5001}


def test_small_language_learns_its_own_toxic_words(spark):
    # Insults and their labels are made up for this test.
    rows = [(i, " ".join(prose(i, 20) + ["zzrude"] * (i < 600)), "en") for i in range(1200)]
    rows += [(i, " ".join(prose(i, 20) + ["qqvil"] * (i < 1230)), "es") for i in range(1200, 1300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int("zzrude" in text or "qqvil" in text)) for i, text, _ in rows], "doc_id long, toxic int")
    found = quality_rules.learn_toxic_words(docs, labels)
    assert found[b"zzrude"].keys() == {"en"} and found[b"qqvil"].keys() == {"es"}


def test_long_document_with_a_test_item_is_found(spark):
    item = prose(1, 30)
    edited = item[:29] + ["other"]
    half = item[:15]
    docs = table(spark, [(1, " ".join(prose(2, 20_000) + item + prose(3, 50))), (2, " ".join(edited).upper()),
                         (3, " ".join(half + prose(4, 40))), (4, " ".join(prose(5, 300)))])
    items = spark.createDataFrame([(9, ", ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.found for r in decontamination.find_items(docs, items).collect()}
    assert found == {1: 26, 2: 25}


def test_short_items_are_found_as_whole_word_rows(spark):
    long = " ".join(prose(2, 20_000) + ["Blue,", "seven", "kites"] + prose(3, 50))
    docs = table(spark, [(1, long), (2, "blue seven green kites"), (3, "blue seven kitesurfers"), (4, "kites")])
    items = spark.createDataFrame([(1, "blue seven kites"), (2, "Kites!"), (3, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(1, 1), (1, 2), (2, 2), (4, 2)}


def test_stages_keep_columns_with_clashing_names(spark):
    item, passage = " ".join(prose(1, 30)), "\n".join(" ".join(prose(s, 70)) for s in (70, 71))
    docs = table(spark, [(1, item), (2, passage + "\nx"), (3, passage), (4, passage), (5, None), (6, "write to ann@mail.example now")])
    others = {r.doc_id: r[2:] for r in docs.collect()}
    cut = line_chunks.cut_repeats(spark, docs, "")
    left = near_copies.keep_one_copy(spark, docs, "")
    clean = disclosure.sanitise(docs)
    assert {r.doc_id: r.text for r in cut.collect()} == {r.doc_id: "" if r.doc_id in (3, 4) else r.text for r in docs.collect()}
    assert [r.text for r in clean.where("doc_id = 6").collect()] == ["write to [EMAIL] now"]
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 5, 6]
    for result in (cut, left, clean):
        assert result.columns == docs.columns
        assert all(r[2:] == others[r.doc_id] for r in result.collect())


def plain_spans(text):
    found = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(x) for x in m[0] if x.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end(), "card"))
    found += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
              if 9 <= sum(x.isdigit() for x in m[0]) <= 15]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_matches_plain_search(spark):
    pick = random.Random(5)
    parts = ["a@b.c", "@", ".", "x_y", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "-", " ",
             "é𝒳", "7", "\n", "+", "a.b@c-d.ef.g"]  # made up for the test
    rows = [(i, "".join(pick.choices(parts, k=pick.randint(1, 9)))) for i in range(400)]
    found = disclosure.with_spans(table(spark, rows)).collect()
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans] == plain_spans(row.text), row.text


def test_terms_that_give_an_entity_away_are_removed(spark):
    # Made up: one address always stands beside the same rare word.
    told = [(i, f"ask the zebrafish keeper or write to anna@example.org and wait {i} days") for i in range(4)]
    plain = [(i, "ask the keeper and write or wait some more days to come") for i in range(10, 60)]
    found = {r.doc_id: r.text for r in disclosure.sanitise(table(spark, told + plain)).collect()}
    assert "zebrafish" not in found[0] and "[EMAIL]" in found[0] and "keeper" in found[0]
    assert found[10] == plain[0][1]


def test_revealing_terms_far_from_the_entity_are_removed(spark):
    # Made up: the rare word stands beside the address once, and far from it everywhere else.
    far = " ".join(["so it goes on"] * 10)
    told = [(0, f"Zebrafish: {far} the zebrafish keeper is anna@example.org {far} (ZEBRAFISH)")]
    told += [(i, f"the zebrafish keeper {far} write to anna@example.org and {far}") for i in range(1, 4)]
    plain = [(i, f"the keeper and {far} write to") for i in range(10, 60)]
    found = {r.doc_id: r.text for r in disclosure.sanitise(table(spark, told + plain)).collect()}
    assert found[0] == f": {far} the  keeper is [EMAIL] {far} ()"
    assert found[1] == f"the  keeper {far} write to [EMAIL] and {far}"
    assert found[10] == plain[0][1]


def test_backoff_scores_match_plain_counting(spark):
    pick = random.Random(3)
    texts = [pick.choices("abcdefgh", k=pick.randint(0, 12)) for _ in range(40)]
    counts = [Counter(tuple(t[i:i + n]) for t in texts for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total = sum(counts[0].values())

    def score(words, order):
        gram = tuple(words[-order:])
        if len(words) >= order > 1:
            if counts[order - 1][gram] >= 2:
                return math.log(counts[order - 1][gram] / counts[order - 2][gram[:-1]])
            return math.log(0.4) + score(words, order - 1)
        return score(words, order - 1) if order > 1 else math.log(counts[0][gram] / total)

    docs = table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    for row in ngram_scores.score_documents(docs, order=3, block_bytes=100).collect():
        words = texts[row.doc_id]
        assert row.log_score == pytest.approx(sum(score(words[:i + 1], 3) for i in range(len(words))))


def test_scores_look_beyond_neighbouring_words(spark):
    # "b d" is the commoner pair, but after "a" the corpus goes on with "b c".
    texts = ["a b c"] * 3 + ["x b d"] * 3 + ["a b d"]
    found = {r.doc_id: r.log_score for r in ngram_scores.score_documents(table(spark, enumerate(texts))).collect()}
    assert found[0] > found[6]


def test_squeezed_values_come_back():
    for kind in ("<u4", "<u8"):
        for size in (0, 1, 1000):
            values = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=kind)
            assert np.array_equal(ngram_scores.unsqueeze(ngram_scores.squeeze(values), kind), values)


def test_repeated_passage_stays_once(spark):
    passage = "\n".join(" ".join(prose(s, 70)) for s in (70, 71))
    own = {i: " ".join(prose(i, 40)) for i in range(6)}
    docs = [(i, f"{own[i]}\n{passage}\nshort note") for i in range(3)] + [(i, f"{own[i]}\nshort note") for i in range(3, 6)]
    found = {r.doc_id: r.text for r in line_chunks.remove_repeats(table(spark, docs)).collect()}
    # The note repeats together with the passage before it, so it goes with it; alone it stays.
    assert found == {i: text if i in (0, 3, 4, 5) else own[i] for i, text in docs}


def test_many_equal_lines_take_seconds(spark):
    docs = table(spark, [(1, "a\n" * 100_000), (2, "own words\n" + "a\n" * 60)])
    begun = time.monotonic()
    found = {r.doc_id: r.text for r in line_chunks.remove_repeats(docs).collect()}
    assert time.monotonic() - begun < 60
    assert found[1].count("a") < 50 and found[2].strip("\n") == "own words"


def test_repeated_passages_match_a_plain_search(spark):
    """Every passage of 50 words that stands in an earlier document goes, and nothing else."""
    pick, fresh = random.Random(3), iter(range(10_000, 20_000))
    passages = [[" ".join(prose(next(fresh), pick.randint(9, 30))) for _ in range(pick.randint(6, 12))] for _ in range(12)]
    lines = {}
    for doc in range(60):
        parts = [[" ".join(prose(next(fresh), 12)) for _ in range(pick.randint(1, 5))]]
        for passage in pick.sample(passages, 2):
            parts += [passage, [" ".join(prose(next(fresh), 12))]]
        lines[doc] = sum(parts, [])
    seen, expected = set(), {}
    for doc, own in lines.items():
        expected[doc] = [line for line in own if line not in seen]
        seen.update(own)
    found = {r.doc_id: r.text for r in line_chunks.remove_repeats(table(spark, [(i, "\n".join(x)) for i, x in lines.items()])).collect()}
    assert found == {i: "\n".join(x) for i, x in expected.items()}


def test_short_lines_and_blank_lines_do_not_hide_a_passage(spark):
    docs, own = [], {}
    for k in range(16):
        passage = ("\n\n" if k % 2 else "\n").join(" ".join(prose(1000 + 2 * k + half, 30)) for half in (0, 1))
        for i in (2 * k, 2 * k + 1):
            own[i] = [" ".join(prose(2000 + 2 * i + side, 20)) for side in (0, 1)]
            docs.append((i, f"{own[i][0]}\n{passage}\n{own[i][1]}"))
    found = {r.doc_id: r.text for r in line_chunks.remove_repeats(table(spark, docs)).collect()}
    assert found == {i: "\n".join(own[i]) if i % 2 else text for i, text in docs}


def test_licence_places_and_notices():
    scanner = licence_scan.Scanner()
    text = "Made here. Released under the MIT License; CC-BY, all rights reserved. GNU General Public License"
    count, places, spans = scanner.scan(text)
    words = re.findall(r"[0-9a-z]+", text.lower())
    plain = sorted((i, label) for phrase, label in licence_scan.PHRASES.items() for i in range(len(words))
                   if words[i:i + len(phrase.split())] == phrase.split())
    assert (count, places) == (len(words), plain)
    assert ("mit", 1.0) in {(label, cover) for _, _, label, cover in spans}
    assert scanner.scan("a text of the kind that has no notice at all")[1:] == ([], [])


def test_matching_statistics_are_longest_runs():
    pick = random.Random(8)
    notices = [[pick.choice([b"a", b"b", b"c"]) for _ in range(9)] for _ in range(3)]
    held = {tuple(n[i:j]) for n in notices for i in range(9) for j in range(i + 1, 10)}
    automaton = licence_scan.LicenceAutomaton(notices)
    for _ in range(200):
        text = [pick.choice([b"a", b"b", b"c", b"x"]) for _ in range(15)]
        ends = {end: length for end, length, _ in automaton.runs(text)}
        for end, length in ends.items():
            assert tuple(text[end - length + 1:end + 1]) in held
            assert end == 14 or tuple(text[end - length + 1:end + 2]) not in held
            assert length == end + 1 or tuple(text[end - length:end + 1]) not in held


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance_matches_full_table():
    pick = random.Random(2)
    for _ in range(2000):
        a = pick.choices("abc", k=pick.randint(0, 12))
        b = [x for x in a if pick.random() > 0.2] + pick.choices("abc", k=pick.randint(0, 3))
        limit = pick.randint(0, 8)
        assert near_copies.banded_distance(a, b, limit) == min(plain_distance(a, b), limit + 1)


def test_near_copies_share_a_class(spark):
    rows, expected = [], {}
    for group in range(30):
        words = prose(group, 120)
        for copy in range(group % 4 + 1):
            edited = list(words)
            for k in range(copy):
                edited[17 * k + copy] = f"edit{group}"
            rows.append((len(rows), " ".join(edited)))
            expected[len(rows) - 1] = len(rows) - 1 - copy
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(table(spark, rows)).collect()}
    assert found == expected


def test_close_copies_in_a_looser_family_meet(spark):
    # Every text shares the first 60 % of its words, so the smallest id leads most groups of sketches.
    shared = prose(1, 120)
    rows = [(i, " ".join(shared + prose(100 + i, 80))) for i in range(12)]
    rows += [(i, " ".join(shared + prose(900 + i // 2, 79) + [f"end{i}"])) for i in range(12, 40)]
    texts = near_copies.sketched(table(spark, rows)).select(F.col("doc_id").alias("first"), F.expr(
        "transform(sketches, x -> 5L)").alias("sketches"))  # one sketch for all: no other group helps
    found = near_copies.matching_pairs(texts, table(spark, rows), 0.8).collect()
    assert {(r.a, r.b) for r in found} == {(i + 1, i) for i in range(12, 40, 2)}


def test_packed_pieces_hold_their_ids(spark):
    for row in packing.packed_pieces(spark, table(spark, [(1, "one two"), (2, None)]), "").collect():
        assert len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32


def test_packed_ids_are_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, " ".join(prose(i, n)) + "! Éa's, <|endoftext|>") for i, n in enumerate([3, 5000, 40, 700, 0, 900])]
    encoder = WordEncoder(path, 2)
    ids, sequences = {}, {}
    for r in packing.pack_documents(table(spark, rows).coalesce(1), path).orderBy("doc_id", "start").collect():
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.window))
    assert ids == {i: encoder.tokenizer.encode(t, add_special_tokens=False).ids + [2] for i, t in rows}
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces])[:-1].tolist()
        assert sum(p[1] for p in pieces) <= pieces[0][2] <= 4096
