"""Column expressions for words and edit distances.

Word edit distance runs inside the JVM: each pair's distinct words are
numbered, each word becomes the single code point ``FIRST_SYMBOL + number``
(skipping the UTF-16 surrogate block), and Spark's built-in code-point
``levenshtein`` compares the two recoded strings. That takes time in
proportion to the product of both lengths, so the rare pairs of very long
texts go to an Arrow function that handles a whole column of the edit table
at a time.
"""

from __future__ import annotations

from typing import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = r"[ \t\n\r\f]+"

# Recoded words start above Latin-1 and skip the surrogate code points
# U+D800-U+DFFF, which cannot stand alone in a string.
FIRST_SYMBOL = 0x100
SURROGATE_START = 0xD800
SURROGATE_COUNT = 0x800
# Distinct words a single pair may hold before the recoding runs out of
# code points (U+10FFFF is the last).
MAX_DISTINCT_WORDS = 0x10FFFF - FIRST_SYMBOL - SURROGATE_COUNT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Tokens split on runs of whitespace separators, empty tokens dropped.

    A null text gives an empty array.
    """
    parts = F.split(F.coalesce(_col(text), F.lit("")), WORD_SEPARATORS)
    return F.filter(parts, lambda w: w != F.lit(""))


def joined_words(word_array: Column) -> Column:
    """Words joined by single spaces: the string character scores compare."""
    return F.array_join(word_array, " ")


def _symbol(index: Column) -> Column:
    """The one-code-point string standing for word number ``index`` (1-based)."""
    cp = index + F.lit(FIRST_SYMBOL - 1)
    cp = F.when(cp >= SURROGATE_START, cp + SURROGATE_COUNT).otherwise(cp)
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _recode(word_array: Column, vocab: Column) -> Column:
    return F.array_join(F.transform(word_array, lambda w: _symbol(F.array_position(vocab, w))), "")


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Fewest insertions, deletions and substitutions between two sequences.

    A column of the edit table is kept as two integers, whose bits tell where
    it rises and falls by one from cell to cell.
    """
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    tail = 0
    while tail < end - start and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[start:len(a) - tail], b[start:len(b) - tail]
    if not a or not b:
        return len(a) + len(b)
    places: dict = {}
    for at, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << at
    every, last = (1 << len(a)) - 1, len(a) - 1
    rises, falls, distance = every, 0, len(a)
    for item in b:
        equal = places.get(item, 0)
        level = ((equal & rises) + rises ^ rises | equal | falls) & every
        grows, shrinks = falls | every ^ (level | rises), level & rises
        distance += (grows >> last & 1) - (shrinks >> last & 1)
        grows, shrinks = (grows << 1 | 1) & every, shrinks << 1 & every
        kept = equal | falls
        rises, falls = shrinks | every ^ (kept | grows), grows & kept
    return distance


# Pairs with more cells in their edit table than this take longer in the JVM than in Python.
LONG_PAIR = 4_000_000


def _distances(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([None if x is None else edit_distance(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())


def _edits(a: Column, b: Column, cells: Column, short: Column) -> Column:
    """``short``, or for long pairs the distance found in Python, which gets nulls for all others."""
    in_python = F.arrow_udf(_distances, "bigint")
    long = cells > LONG_PAIR
    return F.when(long, in_python(F.when(long, a), F.when(long, b))).otherwise(short.cast("bigint"))


def word_edit_distance(ref_words: Column, hyp_words: Column) -> Column:
    """Fewest word insertions, deletions and substitutions (exact match)."""
    vocab = F.array_distinct(F.concat(ref_words, hyp_words))
    return _edits(ref_words, hyp_words, F.size(ref_words).cast("bigint") * F.size(hyp_words),
                  F.levenshtein(_recode(ref_words, vocab), _recode(hyp_words, vocab)))


def char_edit_distance(ref_words: Column, hyp_words: Column) -> Column:
    """Code-point edit distance between the space-joined word sequences."""
    ref, hyp = joined_words(ref_words), joined_words(hyp_words)
    return _edits(ref, hyp, F.length(ref).cast("bigint") * F.length(hyp), F.levenshtein(ref, hyp))


def code_points(text: Column | str) -> Column:
    """The code points of a string as an array of one-character strings."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit("(?s)(.)"), 1)


def code_point_value(ch: Column) -> Column:
    """Integer value of a one-code-point string."""
    return F.conv(F.hex(F.encode(ch, "UTF-32")), 16, 10).cast("int")


def longest_repeat(word_array: Column) -> Column:
    """Length of the longest run of consecutive identical words (0 if none)."""
    n = F.size(word_array)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    # run[i] = 1 if word i starts a run else run[i-1] + 1; folded left to right.
    init = F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best"), F.lit(None).cast("string").alias("prev"))

    def step(acc, i):
        w = F.element_at(word_array, i)
        cur = F.when(w == acc["prev"], acc["cur"] + 1).otherwise(F.lit(1))
        return F.struct(cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"), w.alias("prev"))

    folded = F.aggregate(idx, init, step)
    return F.when(n == 0, F.lit(0)).otherwise(folded["best"]).cast("bigint")
