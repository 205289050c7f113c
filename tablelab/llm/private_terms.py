"""Removing personal data, and the terms that would give it away, with Spark expressions only.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
Each distinct one is a protected entity. A term discloses an entity when
knowing the term all but tells the entity: their pointwise mutual information,
from how many texts of the corpus hold both, comes close to the entity's
own information content. Such terms are generalised like the entities
themselves, wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.tables import keep
from tablelab.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "term"]
# Possessive quantifiers match the same strings here and need no stack for long runs.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap tests that every text with a match passes.
HINTS = {
    "email": lambda t: F.contains(t, F.lit("@")), "phone": lambda t: F.contains(t, F.lit("+")),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]"), "card": lambda t: t.rlike(r"[0-9][0-9\x20-]{12}"),
}
SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"
_WORD = r"[\x20\x09-\x0D]+"


def _spans(text: Column, pattern: Column, kind: str) -> Column:
    """Every match with its start and end in code points: the texts between matches give the distances."""
    matches, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    pairs = F.zip_with(matches, F.slice(between, 1, F.size(matches)), lambda m, g: F.struct(m.alias("value"), g.alias("gap")))
    return F.aggregate(pairs, start, add, lambda state: state["found"])


def _valid(kind: str, spans: Column) -> Column:
    """The spans whose digits are as the kind asks."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    if kind == "ip":
        return F.filter(spans, lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255))
    if kind == "card":
        return F.filter(spans, lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s)))
    return F.filter(spans, lambda s: F.length(digits(s)).between(10, 15)) if kind == "phone" else spans


def entity_spans(text: Column) -> Column:
    """The personal data in a text, ordered by start, then kind as in KINDS."""
    none = F.array().cast(SPANS)
    found = [F.when(HINTS[k](text), _valid(k, _spans(text, F.lit(p), k))).otherwise(none) for k, p in PATTERNS.items()]
    return F.array_sort(F.concat(*found))


def _terms(text: Column) -> Column:
    """Distinct words of three or more letters, A-Z in lower case, without marks at their ends."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    bare = F.transform(F.split(lower, _WORD), lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]++|[^\p{L}\p{N}]++$", ""))
    return F.array_distinct(F.filter(bare, lambda w: w.rlike(r"^[\p{L}\p{N}_-]{3,}$") & w.rlike(r"\p{L}")))


def disclosing_terms(found: DataFrame, docs: DataFrame, least_texts: int = 3, disclosure: float = 0.9) -> DataFrame:
    """(``term``) whose mutual information with an entity is at least ``disclosure`` of the entity's information.

    Terms are counted over whole texts, wherever they stand. Only distinct
    texts count, so copies of one text prove nothing, and ``least_texts`` of
    them must hold both the entity and the term.
    """
    n = F.lit(float(found.select("content").distinct().count()))
    texts = found.filter(F.size("spans") > 0).dropDuplicates(["content"]).select(
        "content", "terms", F.array_distinct(F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["value"].alias("value")))).alias("entities"))
    texts = keep(texts, "entity_texts")
    information = F.log(n / F.col("with_entity"))

    def discloses(with_term: str) -> Column:
        mutual = F.log(F.col("both") * n / (F.col(with_term) * F.col("with_entity")))
        return (information > 0) & (mutual >= disclosure * information)

    holders = texts.select("content", F.explode("entities").alias("entity"))
    entities = holders.groupBy("entity").agg(F.count("*").alias("with_entity")).filter(F.col("with_entity") >= least_texts)
    held = holders.join(entities, "entity").groupBy("content").agg(F.collect_list(F.struct("entity", "with_entity")).alias("held"))
    near = texts.join(held, "content").select("terms", F.explode("held").alias("h")).select("h.*", F.explode("terms").alias("term"))
    # a term is at least as frequent as in texts with entities alone, which already rules out the common ones
    seen = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("near_any"))
    pairs = near.groupBy("entity", "with_entity", "term").agg(F.count("*").alias("both")) \
        .filter(F.col("both") >= least_texts).join(seen, "term").filter(discloses("near_any"))
    pairs = keep(pairs, "term_pairs")
    terms = docs.select("content", F.explode(_terms(F.col("text"))).alias("term")).join(pairs.select("term").distinct(), "term", "left_semi") \
        .distinct().groupBy("term").agg(F.count("*").alias("with_term"))
    return pairs.join(terms, "term").filter(discloses("with_term")).select("term").distinct()


def private_spans(docs: DataFrame) -> DataFrame:
    """(``row``, ``spans``, ``term_spans``) of every distinct (``doc_id``, ``text``); ``row`` is their hash.

    Spans hold start, kind (place in KINDS), end and value; null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.xxhash64(text).alias("content"), text.alias("text"))
    found = docs.withColumn("spans", entity_spans(F.col("text"))) \
        .select("row", "content", "spans", F.when(F.size("spans") > 0, _terms(F.col("text"))).alias("terms"))
    found = keep(found, "entities")
    terms = keep(disclosing_terms(found, docs), "terms")
    found = found.select("row", "spans").dropDuplicates(["row"])
    holders = docs.select("row", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term") \
        .groupBy("row").agg(F.concat(F.lit(r"(?i)(?<![\p{L}\p{N}_-])(?:"), F.array_join(F.array_sort(F.collect_set("term")), "|"),
                                     F.lit(r")(?![\p{L}\p{N}_-])")).alias("pattern"))
    marked = docs.join(holders, "row").select("row", _spans(F.col("text"), F.col("pattern"), "term").alias("term_spans")).dropDuplicates(["row"])
    return found.join(marked, "row", "left").withColumn("term_spans", F.coalesce("term_spans", F.array().cast(SPANS)))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms in ``text`` replaced by their kind, as in ``[email]``.

    Where spans overlap, the first stands for both. Null texts stay null, rows
    and other columns as they are.
    """
    found = private_spans(docs).select(F.col("row").alias("__row"), F.array_sort(F.concat("spans", "term_spans")).alias("__spans")) \
        .filter(F.size("__spans") > 0)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(state: Column, span: Column) -> Column:
        names = F.element_at(F.array(*(F.lit(f"[{k}]") for k in KINDS)), span["kind"] + 1)
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        new = F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(before, names)).alias("parts"))
        return F.when(span["start"] >= state["at"], new).otherwise(
            F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts")))

    clean = F.aggregate("__spans", start, replace, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(found, "__row", "left") \
        .withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(clean)).drop("__row", "__spans")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data and disclosing terms in every whole document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row")).join(private_spans(docs), "row")

    def listed(spans: Column) -> Column:
        kind = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kind, s["kind"] + 1), s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("spans", "term_spans"))).alias("spans"))
