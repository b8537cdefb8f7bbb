"""Find and hide personal data, and the words that give it away.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Each value found is a protected entity.  A word of the same document can
reveal it even after the entity itself is hidden, so the corpus is asked how much:
the pointwise mutual information of word and entity over documents, as a share of
the entity's own information.  At 1 the word never occurs without the entity, as a
rare name beside an address.  Words at or over ``DISCLOSURE`` are hidden in the
documents that hold the entity; elsewhere, and in documents without personal data,
nothing changes.

Defined results: null and empty texts have no spans and stay as they are; repeated
rows count as often as they come and all come back; all columns are kept,
whatever their names; an empty table gives an empty result; the search is linear in
a text's length.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_documents, stored

# Possessive repeats and the look-behinds keep the search linear in the text's
# length; they find what the plain patterns find.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Text without this cannot match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
DISCLOSURE = 0.9      # share of an entity's information at which a word is hidden
BLOCK = 256           # matches whose places are added up together
WORD = r"(?<!\p{L})\p{L}{3,}+"
SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.split(value, r"\.")
        small = lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
        return F.forall(parts, small)
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _located(text: Column, pattern: str, kind: str) -> Column:
    """All matches with their places in code points: the gaps between matches are measured.

    Lists that grow are copied at every step, so matches are added up in blocks.
    """
    none = F.expr(f"CAST(array() AS {SPAN})")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        found = F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), add)
        return _let(found, lambda f: F.struct(f["at"].alias("at"), F.concat(done["blocks"], F.array(f["spans"])).alias("blocks")))

    def spans(matches: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / BLOCK).cast("int")), lambda i: F.slice(matches, i * BLOCK + 1, F.lit(BLOCK)))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(f"CAST(array() AS array<{SPAN}>)").alias("blocks"))
        return F.flatten(F.aggregate(blocks, start, add_block)["blocks"])

    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    return F.when(F.regexp_like(text, F.lit(pattern)), _let(found, spans)).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans of the four patterns, by kind in the order of ``PATTERNS``, then by start."""
    found = []
    for kind, pattern in PATTERNS.items():
        spans = F.filter(_located(text, pattern, kind), lambda s: _valid(kind, s["value"]))
        if kind in NEEDS:
            spans = F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(F.expr(f"CAST(array() AS {SPAN})"))
        found.append(spans)
    return F.concat(*found)


def _terms(text: str = "text") -> Column:
    return F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))).alias("term")


def revealing_terms(corpus: DataFrame, holders: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``key, term``: for each document with protected entities, its lower-case words that give one away.

    ``corpus``: text of every document; ``holders``: key, text and base of those with entities.
    Entities that the same documents hold share all figures and are looked at once.
    """
    total = corpus.count()
    entity = F.explode(F.array_distinct(F.transform("base", lambda s: F.concat_ws(":", s["kind"], F.regexp_replace(s["value"], "[ ()-]", ""))))).alias("entity")
    mentions = holders.select("key", entity)
    alike = stored(mentions.groupBy("entity").agg(
        F.count("*").alias("n_entity"), F.bit_xor("key").alias("a"), F.bit_xor(F.xxhash64("key")).alias("b")))
    groups = mentions.join(alike, "entity").select("key", "n_entity", "a", "b").distinct()

    # A word in more documents than this reveals no entity at all.
    most = alike.agg(F.max(F.pow("n_entity", F.lit(disclosure)))).first()[0] or 0
    counts = stored(corpus.select(_terms()).groupBy("term").agg(F.count("*").alias("n_term")))
    # Words in a hundredth of all documents: at most a hundred times as many as a document has on average.
    common = counts.filter(F.col("n_term") * 100 > total).filter(F.col("n_term") > most * total ** (1 - disclosure)).select("term")
    rare = counts.filter(F.col("n_term") <= most * total ** (1 - disclosure))
    words = holders.select("key", _terms()).join(F.broadcast(common), "term", "left_anti").join(rare, "term")
    both = F.count("*").over(Window.partitionBy("n_entity", "a", "b", "term"))
    pairs = words.join(groups, "key").withColumn("n_both", both)
    own = F.log(F.lit(float(total)) / F.col("n_entity"))
    shared = F.log(F.lit(float(total)) * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    return pairs.filter((own > 0) & (shared >= disclosure * own - 1e-9)).select("key", "term").distinct()


def _found(docs: DataFrame, disclosure: float) -> DataFrame:
    """``row`` (a struct of all columns), ``base`` and ``spans`` of every document."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), base_spans(text).alias("base"))
    corpus = docs.select("doc_id", "text")
    holders = corpus.select(F.xxhash64("doc_id", "text").alias("key"), "text", base_spans(text).alias("base")).filter(F.size("base") > 0)
    holders = stored(holders.dropDuplicates(["key"]))
    terms = revealing_terms(corpus.select("text"), holders, disclosure)
    outside = lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    placed = holders.select("key", F.explode(F.filter(_located(F.col("text"), WORD, "term"), outside)).alias("s"))
    added = stored(placed.withColumn("term", F.lower("s.value")).join(terms, ["key", "term"]).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("s.start", "s"))).alias("added")))
    own = F.transform("added", lambda a: a["s"])
    return rows.join(added, "key", "left").select("row", "base", F.concat("base", F.when(F.col("added").isNull(), F.expr(f"CAST(array() AS {SPAN})")).otherwise(own)).alias("spans"))


def personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """The documents with ``base`` and ``spans``: arrays of kind, start, end (code points, end exclusive) and value.

    ``base`` holds what the patterns find, ``spans`` also the revealing words
    (kind ``term``) outside of it.  Null texts count as empty.  Columns named
    ``base`` or ``spans`` are replaced.
    """
    return _found(docs.drop("base", "spans"), disclosure).select("row.*", "base", "spans")


def hide_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """The documents with every span replaced by its kind, such as ``[EMAIL]``; null texts stay null."""
    found = _found(docs, disclosure)
    text, one = F.col("row.text"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    hidden = F.aggregate(
        F.array_sort(F.transform("spans", one)),
        F.struct(F.lit(0).cast("long").alias("upto"), F.lit("").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done["upto"], s["end"]).alias("upto"),
            F.when(s["start"] < done["upto"], done["out"]).otherwise(F.concat(
                done["out"], F.substring(text, (done["upto"] + 1).cast("int"), (s["start"] - done["upto"]).cast("int")),
                F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, (done["upto"] + 1).cast("int"), F.length(text))))
    clean = F.when(F.size("spans") > 0, hidden).otherwise(text)
    return found.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it is."""
    found = personal_data(read_documents(spark, tables_dir).select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
