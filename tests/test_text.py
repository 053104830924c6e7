import random

import pytest
from pyspark.sql import functions as F

from vaani.functions import text
from vaani.functions.text import char_edit_distance, longest_repeat, word_edit_distance, words


def edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


SCORED = [
    ("hello world", "hello world", 0, 2, 0, 11),
    ("hello world", "Hello world.", 2, 2, 2, 11),
    ("namaste duniya", "namaste", 1, 2, 7, 14),
    ("a", "a b c", 2, 1, 4, 1),
    ("नमस्ते दुनिया", "नमस्कार दुनिया", 1, 2, 3, 13),
    ("namaskaram prapancham", "", 2, 2, 21, 21),
]


def _score(spark, pairs):
    df = spark.createDataFrame(pairs, "text string, prediction string")
    r, h = words("text"), words("prediction")
    return df.select(word_edit_distance(r, h).alias("we"), F.size(r).alias("rw"),
                     char_edit_distance(r, h).alias("ce"),
                     F.length(F.array_join(r, " ")).alias("rc")).collect()


def test_known_pairs(spark):
    got = _score(spark, [(t, p) for t, p, *_ in SCORED])
    assert [tuple(r) for r in got] == [tuple(s[2:]) for s in SCORED]


def test_matches_plain_dynamic_program(spark):
    rng = random.Random(7)
    vocab = ["ka", "kha", "ga", "नम", "తె", "x", "Y.", "zz"]
    pairs = []
    for _ in range(200):
        a = [rng.choice(vocab) for _ in range(rng.randint(0, 30))]
        b = [rng.choice(vocab) for _ in range(rng.randint(0, 30))]
        pairs.append((" ".join(a), "\t".join(b)))
    got = _score(spark, pairs)
    for (t, p), row in zip(pairs, got):
        tw, pw = t.split(), p.split()
        assert row["we"] == edit_distance(tw, pw)
        assert row["ce"] == edit_distance(" ".join(tw), " ".join(pw))


def test_long_texts_score_in_seconds(spark):
    rng = random.Random(11)
    spoken = [rng.choice("abcdefgh") + str(rng.randrange(3000)) for _ in range(20_000)]
    # Marks that stand nowhere in the text make the fewest edits known.
    changed = ["?" if i % 10 == 0 else word for i, word in enumerate(spoken)]
    middle = spoken[:7000] + spoken[7003:]
    got = _score(spark, [(" ".join(spoken), " ".join(changed)), (" ".join(spoken), " ".join(middle)), ("a b", "a c")])
    assert [r.we for r in got] == [2000, 3, 1]
    assert got[0].ce == sum(len(word) for word in spoken[::10]) and got[2].ce == 1


def test_both_ways_of_counting_edits_agree(spark, monkeypatch):
    rng = random.Random(5)
    pairs = [(" ".join(rng.choices("abcd", k=rng.randrange(12))), " ".join(rng.choices("abcd", k=rng.randrange(12))))
             for _ in range(300)]
    short = _score(spark, pairs)
    monkeypatch.setattr(text, "LONG_PAIR", -1)
    assert _score(spark, pairs) == short


def test_symbols_skip_the_surrogate_block(spark):
    from vaani.functions.text import FIRST_SYMBOL, SURROGATE_START, _symbol

    # Word numbers whose code points straddle U+D800-U+DFFF map to distinct
    # single code points outside it.
    first = SURROGATE_START - FIRST_SYMBOL - 2
    idx = list(range(first, first + 6))
    df = spark.createDataFrame([(i,) for i in idx], "i int")
    got = [r[0] for r in df.select(_symbol(F.col("i"))).collect()]
    assert all(len(s) == 1 for s in got)
    cps = [ord(s) for s in got]
    assert len(set(cps)) == 6
    assert not any(0xD800 <= c <= 0xDFFF for c in cps)


@pytest.mark.parametrize("text,expected", [("", 0), ("a", 1), ("a a b a a a", 3), ("x y z", 1)])
def test_longest_repeat(spark, text, expected):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(longest_repeat(words("p"))).first()[0] == expected


def test_unusual_characters_and_separators(spark):
    rng = random.Random(23)
    # Made-up words: supplementary characters, decomposed accents, danda, case pairs.
    vocab = ["😀", "a😀", "é", "é", "।", "Ab", "ab", "నమ", "​"]
    seps = [" ", "\t", "\n", "\r", "\f", "  \t"]
    pairs = []
    for _ in range(150):
        a = [rng.choice(vocab) for _ in range(rng.randint(0, 12))]
        b = [rng.choice(vocab) for _ in range(rng.randint(0, 12))]
        join = lambda ws: "".join(w + rng.choice(seps) for w in ws)
        pairs.append((rng.choice(seps) + join(a), join(b)))
    got = _score(spark, pairs)
    for (t, p), row in zip(pairs, got):
        tw = [w for w in t.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\f", " ").split(" ") if w]
        pw = [w for w in p.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\f", " ").split(" ") if w]
        assert row["rw"] == len(tw)
        assert row["we"] == edit_distance(tw, pw)
        assert row["ce"] == edit_distance(" ".join(tw), " ".join(pw))
        assert row["rc"] == len(" ".join(tw))
