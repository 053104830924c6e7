"""Quality rules whose cutoffs keep false rejections under a proven limit.

Each rule scores a text between 0 and 1 (higher is worse) and rejects it above
a cutoff. Cutoffs are learnt per stratum (language) from labelled documents:
starting at the most lenient value, a cutoff is tightened for as long as an
exact binomial test shows that the rule rejects at most its share of the
good documents. Testing in a fixed order needs no correction within one rule;
across rules and strata the error level is divided (Bonferroni), and the
allowed rejections are divided among the rules, so that with probability
``1 - error`` no stratum loses more than ``max_false_rejection`` of its good
documents to all learnt rules together. A stratum with too few labels to prove
anything keeps its documents, apart from the fixed base rules.

The toxicity rule adds up the evidence of words that labelled toxic documents
hold far more often than others. The words come from one half of the labelled
texts, the cutoff from the other half, so the test stays valid. It has a limit
of its own, as toxic texts are often well written.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaani.llm.workspace import read_documents, stored

STYLE_RULES = ("symbol_share", "upper_share", "shout_share", "dup_line_share", "repeat_share")
RULES = (*STYLE_RULES, "toxicity")
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.075, 0.05, 0.03, 0.02, 0.01)
# Equal texts fall into the same half, so no text is both learnt from and tested on.
FITTING_HALF = "text is not null and pmod(xxhash64(text, 'half'), 2) = 0"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 96 and b < 123 or b > 127 else 32 for b in range(256))
HALF_SCORE = 5.0  # evidence, in natural log odds, that scores 0.5


def repeated_words(words: list) -> int:
    """Words lying in a three-word window that the text holds more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(end, start)
            end = start + 3
    return total


def word_features(raw: bytes) -> set[bytes]:
    """Distinct words of a UTF-8 text (runs of letters, A-Z in lower case) and
    their first three bytes, which tell inflected and compound forms."""
    words = set(raw.translate(LETTERS).split())
    return words | {word[:3] + b"*" for word in words}


def measure(text: str | None, evidence: Mapping[bytes, float] = MappingProxyType({})) -> tuple:
    """The five base measures, then the rule scores in the order of RULES."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    chars = len(text) - (len(raw) - len(raw.translate(None, SPACES)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    seen: set = set()
    repeats = lines = 0
    for line in raw.split(b"\n"):
        if line.strip():
            lines += 1
            repeats += line in seen
            seen.add(line)
    repeated = repeated_words(words)
    size = max(chars, 1)
    shouts = raw.count(b"!") + raw.count(b"?")
    toxic = sum(evidence[word] for word in word_features(raw) & evidence.keys()) if evidence else 0.0
    return (len(words), chars, symbols, repeats, repeated,
            symbols / size, (len(raw) - len(raw.translate(None, UPPER))) / size, shouts / size,
            repeats / max(lines, 1), repeated / max(len(words), 1), toxic / (toxic + HALF_SCORE))


def learn_toxic_words(docs: DataFrame, labels: DataFrame, fit_documents: int = 40_000, min_documents: int = 5,
                      min_share: float = 0.05, min_evidence: float = 3.0,
                      max_words: int = 1_000) -> dict[bytes, dict[str, float]]:
    """Words and word beginnings that speak for a toxic text, with their log odds by language.

    Learnt from ``fit_documents`` labelled documents at most, of which the
    fitting half is read and equal texts count once, from words in at least ``min_documents`` and ``min_share`` of
    the toxic ones, so that the vocabulary of a few copied texts does not count. Shares, odds and
    ``max_words`` hold within each language, so that a small one learns its own words. Labels
    without a ``toxic`` column, or without toxic texts, give no words.
    """
    if "toxic" not in labels.columns:
        return {}
    marks = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents))
    # The drawn ids are bounded, so they travel to the texts and not the other way.
    fit = docs.where(FITTING_HALF).select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(F.broadcast(stored(marks, "toxic-marks")), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, toxic, copy, text in zip(*(column.to_pylist() for column in batch.columns)):
                # The empty word stands for the document itself.
                found = [b"", *word_features(text.encode())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()), pa.array([toxic] * len(found), pa.int32()),
                     pa.array([copy] * len(found), pa.int64())], ["lang", "word", "toxic", "copy"])

    words = (fit.select("lang", "toxic", F.xxhash64("text"), "text").mapInArrow(run, "lang string, word binary, toxic int, copy long")
             .groupBy("lang", "word", "copy").agg(F.max("toxic").alias("toxic")))
    counts = stored(words.groupBy("lang", "word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"),
                                              F.count_if(F.col("toxic") != 1).alias("clean")), "toxic-words")
    total = counts.where(F.length("word") == 0).select("lang", F.col("toxic").alias("all_toxic"), F.col("clean").alias("all_clean"))
    odds = F.expr("ln((toxic + 0.5D) / (all_toxic + 1) / ((clean + 0.5D) / (all_clean + 1)))")
    best = (counts.where(F.length("word") > 0).join(F.broadcast(total), "lang")
            .where((F.col("toxic") >= min_documents) & (F.col("toxic") >= min_share * F.col("all_toxic")))
            .select("lang", "word", odds.alias("odds")).where(F.col("odds") > min_evidence)
            .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("odds"), "word")))
            .where(F.col("place") <= max_words))
    evidence: dict[bytes, dict[str, float]] = {}
    for row in best.collect():
        evidence.setdefault(bytes(row.word), {})[row.lang] = row.odds
    return evidence


def with_measures(docs: DataFrame, keep: list[str], evidence: Mapping[bytes, Mapping[str, float]]) -> DataFrame:
    """``keep`` columns of each row beside the measures and scores of its ``text``."""
    source = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs["text"].alias("measured"),
                         F.coalesce(docs["lang"], F.lit("")).alias("language"))
    by_language: dict[str, dict[bytes, float]] = {}
    for word, odds in evidence.items():
        for language, value in odds.items():
            by_language.setdefault(language, {})[word] = value
    scores = ", ".join(f"{rule} double" for rule in RULES)
    row_type = source.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, {MEASURES}, {scores}"
    names = [part.split()[0] for part in f"{MEASURES}, {scores}".split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(measure(text, by_language.get(language, {}))
                                for text, language in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())))) or [[] for _ in names]
            kinds = [pa.int64()] * 5 + [pa.float64()] * len(RULES)
            columns = [pa.array(values, kind) for values, kind in zip(found, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", *names])

    return source.mapInArrow(run, schema)


def binomial_tail(found: int, trials: int, share: float) -> float:
    """P(X <= found) for ``trials`` draws of probability ``share``, exactly."""
    if found >= trials:
        return 1.0
    steps = np.arange(found, dtype=float)
    logs = np.concatenate([[0.0], np.cumsum(np.log((trials - steps) / (steps + 1)))])
    logs += np.arange(found + 1) * math.log(share / (1 - share)) + trials * math.log1p(-share)
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum()))


def strictest_cutoff(rejected: list[int], good: int, share: float, error: float) -> float:
    """The last cutoff that still passes its test; 1.0, which rejects nothing, if none does."""
    chosen = 1.0
    for cutoff, count in zip(CUTOFFS, rejected):
        if not good or binomial_tail(count, good, share) > error:
            break
        chosen = cutoff
    return chosen


def learn_cutoffs(docs: DataFrame, labels: DataFrame, evidence: Mapping[bytes, Mapping[str, float]],
                  max_false_rejection: float = 0.02, max_false_toxic: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum: ``stratum`` and the cutoff of each rule.

    ``labels`` (doc_id, quality and, if known, toxic) marks good documents with
    quality 1; those marked toxic are not good. Rows with nulls or without a
    document say nothing and are left out. The style rules share
    ``max_false_rejection``; the toxicity rule may reject ``max_false_toxic``.
    """
    measured = with_measures(docs.withColumn("fitted", F.expr(FITTING_HALF)), ["doc_id", "lang", "fitted"], evidence)
    measured = measured.select(F.col("row.doc_id").alias("doc_id"), F.col("row.fitted").alias("fitted"),
                               F.coalesce("row.lang", F.lit("")).alias("stratum"), *RULES)
    clean = "coalesce(toxic, 0) = 0" if "toxic" in labels.columns else "true"
    good = labels.where("quality = 1").where(clean).select("doc_id").distinct()
    usable = {rule: F.lit(True) for rule in STYLE_RULES} | {"toxicity": ~F.col("fitted")}
    above = [F.count_if(usable[rule] & (F.col(rule) > cutoff)) for rule in RULES for cutoff in CUTOFFS]
    counts = stored(measured.join(good, "doc_id").groupBy("stratum").agg(
        F.array(*[F.count_if(usable[rule]) for rule in RULES]).alias("good"),
        F.array(*above).alias("rejected")), "rule-counts")
    tests = max(counts.count(), 1) * len(RULES)
    shares = [max_false_rejection / len(STYLE_RULES)] * len(STYLE_RULES) + [max_false_toxic]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                parts = [row["rejected"][i * len(CUTOFFS):(i + 1) * len(CUTOFFS)] for i in range(len(RULES))]
                rows.append({"stratum": row["stratum"]} | {
                    f"max_{rule}": strictest_cutoff(part, good, share, error / tests)
                    for rule, part, good, share in zip(RULES, parts, row["good"], shares)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "stratum string, " + ", ".join(f"max_{rule} double" for rule in RULES)
    return stored(counts.mapInArrow(run, schema), "rule-cutoffs")


def judge(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, **limits: float) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, lang, ...) with its verdict.

    Returns ``row`` (a struct of the ``keep`` columns, doc_id by default), the
    measures and scores, ``base_failed`` (under 50 words, or more than half
    of the words in repeated three-word windows) and ``kept``. A null text
    counts as empty and fails the base rules; a null language is a stratum of
    its own; repeated rows are judged alike, each on its own.
    """
    keep = keep or ["doc_id"]
    evidence = learn_toxic_words(docs, labels)
    cutoffs = learn_cutoffs(docs, labels, evidence, **limits)
    found = with_measures(docs, keep + [c for c in ["lang"] if c not in keep], evidence)
    found = found.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    found = found.join(cutoffs, F.coalesce(found["row.lang"], F.lit("")) == cutoffs["stratum"], "left")
    broken = F.lit(False)
    for rule in RULES:
        broken = broken | (F.col(rule) > F.coalesce(f"max_{rule}", F.lit(1.0)))
    return found.withColumn("kept", ~F.col("base_failed") & ~broken)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures, base result and verdict for every document under ``root``."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return judge(read_documents(spark, root), labels).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *RULES)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass every rule, with the columns they came with."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return judge(docs, labels, docs.columns).where("kept").select("row.*")
