"""Find passages of benchmark items in documents by winnowing.

Texts are lower-cased (A to Z only) and cut into words of ASCII letters, digits
and all characters beyond ASCII.  Ten consecutive words of an item form a
window; an item with fewer words is one window.  A document word inside any
occurrence of a window is hit.

Of every window only one short word sequence is kept as its fingerprint: the
one with the smallest hash.  Equal windows have equal fingerprints, so joining
the fingerprints of documents and items misses no shared window.  Hits are then
extended: the whole windows that a shared fingerprint stands for are compared.
Which join is used, and whether the items' side is broadcast, is left to Spark,
which knows the sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import broadcast_if_small, python_ready, read_documents, row_slices, stored
from .words import as_lists, hash_words, mix

WINDOW = 10
WORD_BYTES = [48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)]
COLUMNS = ["id", "text_hash", "n_words", "length", "fingerprint", "start", "a", "b"]
SCHEMA = ("id long, text_hash long, n_words long, length int, fingerprint long, start long, "
          "a array<long>, b array<long>")


def _fingerprints(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Per text one row of length 0, and one per fingerprint with the windows it stands for.

    ``texts``: id, text_hash, text.  ``start`` is the word where the first of
    the windows starts; ``a`` and ``b`` together hash each whole window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 2):
                words = hash_words(part.column(2), WORD_BYTES, lower=True)
                counts, n = np.diff(words.first), part.num_rows
                nothing, zeros = np.zeros(0, np.uint64), np.zeros(n, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counts), pa.array(zeros.astype(np.int32)), pa.array(zeros),
                     pa.array(zeros), as_lists(nothing, zeros, zeros), as_lists(nothing, zeros, zeros)], COLUMNS)
                for length in lengths:
                    valid = np.flatnonzero(words.inside(length))
                    if not len(valid):
                        continue
                    # The smallest of the hashes of the short sequences in each window, the first of equal ones.
                    short = (length + 1) // 2
                    hashes = mix(words.sequences(short, seed=1))
                    chosen, where = hashes[valid].copy(), valid.copy()
                    for step in range(1, length - short + 1):
                        less = hashes[valid + step] < chosen
                        chosen[less] = hashes[valid + step][less]
                        where[less] = (valid + step)[less]
                    rows = words.row[valid]
                    opens = np.flatnonzero(np.append(True, (where[1:] != where[:-1]) | (rows[1:] != rows[:-1])))
                    ends = np.append(opens[1:], len(valid))
                    row = rows[opens]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(counts[row]),
                         pa.array(np.full(len(row), length, np.int32)), pa.array(chosen[opens].view(np.int64)),
                         pa.array(valid[opens] - words.first[row]),
                         as_lists(words.sequences(length, seed=2)[valid], opens, ends),
                         as_lists(words.sequences(length, seed=3)[valid], opens, ends)], COLUMNS)

    return python_ready(texts).mapInArrow(run, SCHEMA)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id, text_hash, n_words, n_hit, items, spans``.

    ``items`` are the ids of items with a window in the document, ``spans`` the
    occurrences as (first word, length).  Null and empty texts have no words.
    Repeated rows come back repeated.  Items without an id hit words but are not
    listed.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.lit(0).cast("long").alias("text_hash"), "text")
    every = stored(_fingerprints(items, list(range(1, window + 1))))
    every = every.filter((F.col("length") == F.least("n_words", F.lit(window))) & (F.col("length") > 0))
    lengths = sorted(r["length"] for r in every.select("length").distinct().collect())
    windows = stored(every.select("id", "length", F.explode(F.arrays_zip("a", "b")).alias("w"))
                     .groupBy("length", "w.a", "w.b").agg(F.collect_set("id").alias("items")))
    prints = stored(every.select("length", "fingerprint").distinct().withColumn("shared", F.lit(True)))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    found = _fingerprints(texts, lengths).join(prints, ["length", "fingerprint"], "left").filter("shared OR length = 0")
    spread = found.select("id", "text_hash", "n_words", "length", "start", F.posexplode_outer(F.arrays_zip("a", "b")).alias("step", "w"))
    spread = spread.select("id", "text_hash", "n_words", "length", (F.col("start") + F.col("step")).alias("start"), "w.a", "w.b")
    per_text = spread.join(windows, ["length", "a", "b"], "left").groupBy("id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.count_if(F.col("length") == 0).alias("copies"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.sort_array(F.collect_set(F.expr("IF(items IS NULL, NULL, struct(start, length))"))).alias("spans"))
    covered = F.expr("""aggregate(spans, named_struct('upto', 0L, 'n', 0L), (done, s) -> named_struct(
        'upto', greatest(done.upto, s.start + s.length),
        'n', done.n + greatest(0L, s.start + s.length - greatest(done.upto, s.start)))).n""")
    return per_text.withColumn("n_hit", covered).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias("doc_id"), "text_hash", "n_words", "n_hit", "items", "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with all their columns, whatever their names."""
    hits = broadcast_if_small(stored(benchmark_hits(docs, benchmark, window).filter("n_hit > 0").select("doc_id", "text_hash").distinct()))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    return rows.join(hits, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    hits = benchmark_hits(read_documents(spark, tables_dir), benchmark)
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
