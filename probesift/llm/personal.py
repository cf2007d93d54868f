"""Find personal data, and words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Removing these can be too little: a name that stands next to one address again
and again still points to it.  So each identifier is a protected entity, and
corpus counts tell how much a nearby word reveals of it: the pointwise mutual
information of word and entity, as a share of the entity's own information
content.  At 1 the word occurs only with the entity.  Words above one limit are
generalised, and above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probesift.llm.spans import SPANS, in_order, listed, matches, replaced
from probesift.llm.tables import saved, table

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
#: Words on either side of an identifier that count as its context.
CONTEXT_WORDS = 6
#: Different texts in which a word must stand beside an entity; copies of a text count once.
TEXTS = 3
#: Disclosure from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.6, 0.9

#: Octets up to 255, with any number of leading zeros.
_OCTET = "0*([0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
#: Possessive quantifiers and the conditions before a match keep these linear on any text.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9]|[0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def identifiers(text: Column) -> Column:
    """All identifiers in a text, by start and kind."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    none = F.array().cast(SPANS)
    emails = F.when(F.contains(text, F.lit("@")), matches(text, _EMAIL, "email")).otherwise(none)
    ips = F.when(text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), F.filter(matches(text, _IP, "ip"), lambda s: s["value"].rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"))).otherwise(none)
    cards = F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), F.filter(matches(text, _CARD, "card"), lambda s: F.call_function("luhn_check", digits(s)))).otherwise(none)
    phones = F.when(F.contains(text, F.lit("+")), F.filter(matches(text, _PHONE, "phone"), lambda s: F.length(digits(s)).between(10, 15))).otherwise(none)
    return in_order(F.concat(emails, ips, cards, phones), KINDS)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}+"), F.lit(0))


def disclosing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Words that reveal an entity: value, term and disclosure.

    ``found`` has the identifiers of the documents with their contexts.
    """
    total = docs.count()
    near = found.select("row", F.explode("contexts").alias("c")).select("row", "c.value", F.explode(F.array_distinct("c.words")).alias("term"))
    together = saved(near.groupBy("value", "term").agg(F.countDistinct("row.text").alias("texts"), F.countDistinct("row").alias("n_both")).where(F.col("texts") >= TEXTS), "near-words")
    terms = together.select("term").distinct()
    # an inner join, which stays above the counts: a semi join would be moved below them
    used = docs.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")).join(terms, "term")
    entities = found.select(F.explode(F.array_distinct(F.transform("contexts", lambda c: c["value"]))).alias("value")).groupBy("value").agg(F.count("*").alias("n_value"))
    content = F.log2(F.lit(float(total)) / F.col("n_value"))
    shared = F.log2(F.col("n_both") * F.lit(float(total)) / (F.col("n_value") * F.col("n_term")))
    return together.join(used, "term").join(entities, "value").select("value", "term", F.when(content > 0, shared / content).otherwise(0.0).alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns a row per row of ``docs``: doc_id and ``spans``, an array of start,
    end, kind and value sorted by start.  Kinds are email, ip, card, phone, and
    term for words that give an identifier away; these have their disclosure as
    value.  Null and empty texts have no spans.  Repeated rows are searched one
    by one, but a text that repeats counts once.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text, key = F.col("text"), F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")).alias("row")
    around = lambda s: F.concat_ws(
        " ", F.slice(F.reverse(_words(text.substr(F.greatest(F.lit(1), s["start"] - 99), F.least(s["start"], F.lit(100))))), 1, CONTEXT_WORDS),
        F.slice(_words(text.substr(s["end"] + 1, F.lit(100))), 1, CONTEXT_WORDS))
    base = docs.select("doc_id", key, identifiers(text).alias("spans"), "text")
    contexts = F.transform("spans", lambda s: F.struct(s["value"].alias("value"), F.split(around(s), " ").alias("words")))
    base = saved(base.select("doc_id", "row", "spans", contexts.alias("contexts")), "identifiers")
    found = base.where(F.size("spans") > 0)
    revealing = disclosing_words(docs, found)
    pairs = found.select("row", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value")).join(revealing, "value")
    by_row = saved(pairs.groupBy("row", "term").agg(F.max("disclosure").alias("disclosure")).groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("term", F.round("disclosure", 3).cast("string")))).alias("terms")), "revealing")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("terms"), "|"), F.lit(r")(?!\p{L})"))
    words = docs.withColumn("row", key).join(by_row, "row").dropDuplicates(["row"]).select("row", F.transform(matches(text, pattern, TERM), lambda s: F.struct(
        s["start"], s["end"], s["kind"], F.element_at("terms", F.lower(s["value"])).alias("value"))).alias("words"))
    return base.join(words, "row", "left").select("doc_id", in_order(F.concat("spans", F.coalesce("words", F.array().cast(SPANS))), [*KINDS, TERM]).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """The documents' texts without personal data: doc_id and text.

    Identifiers become their kind in brackets, disclosing words ``[TERM]``, and
    words that give an identifier away almost for certain are removed.  Rows
    that repeat a doc_id are left out but for one.
    """
    spans = personal_data(docs).dropDuplicates(["doc_id"])
    by = lambda s: F.when(s["kind"] != TERM, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).when(s["value"].cast("double") >= REMOVE, "").otherwise("[TERM]")
    return docs.select("doc_id", "text").dropDuplicates(["doc_id"]).join(spans, "doc_id").select("doc_id", replaced(F.col("text"), F.col("spans"), by).alias("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the identifiers' spans, and all spans."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(table(spark, folder, "documents")).select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(listed(F.filter(spans, lambda s: s["kind"] != TERM)).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))
