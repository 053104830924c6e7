"""Sanitising texts of personal data and of the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are the
protected entities. A term that shares texts with an entity can reveal it even
when the entity itself is gone, however far apart the two stand. How strongly follows from the corpus: the pointwise
mutual information of term and entity, as a share of the entity's own
information, is 0 for independent terms and 1 for a term found with that entity
alone. Terms above one threshold are generalised, above a higher one removed,
at every place in the texts that hold the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaani.llm.workspace import broadcast_if_small, read_documents, stored

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = "[A-Za-z0-9._%+-]"
# Possessive and anchored where a match can start, so that long runs are read once.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A pattern is tried only on texts that pass this cheap test.
HINTS = {"email": "%@%", "ip": "%.%", "card": "%", "phone": "%+%"}
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
VALID = rf"""case kind when 'email' then true
    when 'ip' then hit rlike '^{PART}([.]{PART}){{3}}$'
    when 'phone' then length(regexp_replace(hit, '[^0-9]', '')) between 9 and 15
    else length(regexp_replace(hit, '[^0-9]', '')) between 12 and 19 and
        aggregate(split(reverse(regexp_replace(hit, '[^0-9]', '')), ''), named_struct('sum', 0, 'twice', false),
            (acc, digit) -> named_struct('sum', acc.sum + case when not acc.twice then int(digit)
                when int(digit) > 4 then 2 * int(digit) - 9 else 2 * int(digit) end, 'twice', not acc.twice)).sum % 10 = 0
    end"""
LETTER = r"\p{L}\p{M}"
TERM = rf"(?<!\S)[{LETTER}]{{3,}}(?=[.,;:!?]*(?:\s|\z))"


def _hits(kind: str) -> Column:
    """Matches of a kind with the length of the text before each."""
    gaps, hits = F.split("text", PATTERNS[kind], -1), F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
    found = F.transform(F.array(F.struct(gaps.alias("gaps"), hits.alias("hits"))), lambda x: F.transform(
        x["hits"], lambda hit, at: F.struct(
            F.lit(kind).alias("kind"), at.alias("at"), hit.alias("hit"),
            F.length(x["gaps"][at]).cast("long").alias("gap"))))[0]
    return F.when(F.col("text").like(HINTS[kind]), found)


def find_entities(docs: DataFrame) -> DataFrame:
    """Valid matches in the whole texts: doc_id, version, kind, start, end, hit.

    Matches are leftmost and do not overlap within a kind. ``version`` is a
    hash of the text and tells rows of one doc_id apart.
    """
    kinds = F.array_compact(F.array(*[_hits(kind) for kind in PATTERNS]))
    found = docs.select("doc_id", F.xxhash64("text").alias("version"), F.explode(F.flatten(kinds)).alias("found")).select(
        "doc_id", "version", "found.*").dropDuplicates(["doc_id", "version", "kind", "at"])
    order = Window.partitionBy("doc_id", "version", "kind").orderBy("at")
    return found.withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(order)).withColumn(
        "start", F.col("end") - F.length("hit")).where(F.expr(VALID)).select(
        "doc_id", "version", "kind", "start", "end", "hit")


def revealing_terms(docs: DataFrame, holders: DataFrame, threshold: float, min_documents: int) -> DataFrame:
    """(entity, term, disclosure) for pairs that share ``min_documents`` or more and reach ``threshold``.

    ``holders`` (place, entity) tells which texts hold an entity. A term counts
    wherever it stands in them, and must stand as a whole word in one of them.
    """
    total = docs.count()
    # An entity that stands everywhere tells nothing, and nothing reveals it.
    entity_counts = holders.groupBy("entity").agg(F.count("*").alias("with_entity")).where(
        F.col("with_entity").between(min_documents, total - 1))
    frequent = stored(holders.join(entity_counts, "entity"), "frequent")
    terms = F.array_distinct(F.split(F.lower("text"), rf"[^{LETTER}]+"))
    # Even a term that stands in every text with the entity misses the threshold if it is in more texts than this.
    most = F.pow(F.lit(float(total)), F.lit(1 - threshold)) * F.pow(F.col("with_entity"), F.lit(threshold)) * (1 + 1e-9)
    highest = frequent.agg(F.max(most)).first()[0] or 0
    term_counts = docs.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count("*").alias("with_term")).where(
        F.col("with_term").between(min_documents, highest))
    places = stored(frequent.select("place").distinct(), "places")
    whole = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.lower))
    words = docs.join(broadcast_if_small(places), "place", "left_semi").dropDuplicates(["place"]).select("place", F.explode(F.concat(
        F.transform(terms, lambda term: F.struct(term.alias("term"), F.lit(False).alias("whole"))),
        F.transform(whole, lambda term: F.struct(term.alias("term"), F.lit(True).alias("whole"))))).alias("word")).select("place", "word.*")
    together = words.join(term_counts, "term").join(frequent, "place").where(F.col("with_term") <= most).groupBy(
        "entity", "term", "with_entity", "with_term").agg(
        F.count_if(~F.col("whole")).alias("both"), F.max("whole").alias("whole")).where(F.col("whole") & (F.col("both") >= min_documents))
    return together.select("entity", "term", F.expr(
        f"ln(both * {total}D / (with_entity * with_term)) / ln({total}D / with_entity)").alias("disclosure")).where(
        F.col("disclosure") >= threshold)


def term_places(docs: DataFrame, holders: DataFrame, revealing: DataFrame) -> DataFrame:
    """Every place of a revealing term in the texts that hold its entity, with its disclosure."""
    told = stored(holders.join(revealing, "entity").groupBy("place", "term").agg(F.max("disclosure").alias("disclosure")).groupBy(
        "place").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("told")), "told")
    texts = docs.join(broadcast_if_small(told, "2 * size(told)"), "place").withColumn("pattern", F.concat(
        F.lit(rf"(?iu)(?<![{LETTER}])(?:"), F.array_join(F.map_keys("told"), "|"), F.lit(rf")(?![{LETTER}])")))
    gaps, hits = F.split("text", F.col("pattern"), -1), F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    found = F.transform(F.array(F.struct(gaps.alias("gaps"), hits.alias("hits"))), lambda x: F.transform(
        x["hits"], lambda hit, at: F.struct(at.alias("at"), F.lower(hit).alias("term"), F.length(hit).alias("size"),
                                            F.length(x["gaps"][at]).cast("long").alias("gap"))))[0]
    order = Window.partitionBy("place").orderBy("at")
    return texts.select("doc_id", "version", "place", "told", F.explode(found).alias("t")).select(
        "doc_id", "version", "place", "t.*", F.col("told")[F.col("t.term")].alias("disclosure")).dropDuplicates(
        ["place", "at"]).withColumn("end", F.sum(F.col("gap") + F.col("size")).over(order)).select(
        "doc_id", "version", (F.col("end") - F.col("size")).alias("start"), "end", "disclosure")


def find_spans(docs: DataFrame, generalise: float = 0.8, remove: float = 0.95, min_documents: int = 3) -> DataFrame:
    """One row per distinct (doc_id, text) with findings: doc_id, version, ``spans``.

    ``spans`` holds start, rank (place of the kind in KINDS), end, kind and
    action (``replace``, ``generalise`` or ``remove``), in text order, counted
    in code points. Estimates rest on ``min_documents`` shared documents or more.
    """
    entities = stored(find_entities(docs), "entities")
    place = F.xxhash64("doc_id", "version").alias("place")
    holders = stored(entities.select(place, F.xxhash64("kind", "hit").alias("entity")).distinct(), "holders")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).select("*", place)
    revealing = stored(revealing_terms(keyed, holders, generalise, min_documents), "revealing")
    rank = F.expr("cast(array_position(array({}), kind) as int)".format(", ".join(f"'{k}'" for k in KINDS)))
    told = term_places(keyed, holders, revealing).select(
        "doc_id", "version", F.lit("term").alias("kind"), "start", "end",
        F.when(F.col("disclosure") >= remove, "remove").otherwise("generalise").alias("action"))
    found = entities.select("doc_id", "version", "kind", "start", "end", F.lit("replace").alias("action")).unionByName(told)
    return found.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(
        F.struct("start", rank.alias("rank"), "end", "kind", "action"))).alias("spans"))


def with_spans(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Every row of ``docs`` with its ``spans``; a null or clean text has an empty array.

    A column that is already named ``spans`` is replaced.
    """
    found = find_spans(docs.select("doc_id", "text"), **thresholds).withColumnsRenamed(
        {"doc_id": "found_id", "version": "found_version"})
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_version"])
    nothing = F.expr("cast(array() as array<struct<start:bigint,rank:int,end:bigint,kind:string,action:string>>)")
    return docs.join(found, same, "left").select(*[docs[c] for c in docs.columns if c != "spans"], F.coalesce(found["spans"], nothing).alias("spans"))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with entities replaced by their kind, revealing terms by ``[TERM]`` or nothing.

    Of overlapping spans the first counts. Null texts stay null.
    """
    clean = F.expr("""aggregate(spans, named_struct('out', '', 'at', 0L), (acc, s) -> case when s.start < acc.at then acc
        else named_struct('out', concat(acc.out, substr(text, int(acc.at) + 1, int(s.start - acc.at)),
            case when s.action = 'remove' then '' else concat('[', upper(s.kind), ']') end), 'at', s.end) end,
        acc -> concat(acc.out, substr(text, int(acc.at) + 1)))""")
    found = with_spans(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), **thresholds)
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data and of revealing terms in every document under ``root``."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    base = "filter(spans, s -> s.kind <> 'term')"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return with_spans(read_documents(spark, root).select("doc_id", "text")).select(
        "doc_id", *counts[:-1], F.sha2(F.expr(listed(base)), 256).alias("base_sha256"),
        F.expr(listed("spans")).alias("spans"), counts[-1])
