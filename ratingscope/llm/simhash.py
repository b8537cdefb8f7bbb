"""Near-duplicate documents by SimHash fingerprints.

Texts are lower-cased (A to Z only) and cut into words at ASCII white space.
Every run of three words is hashed to 64 bits, repeats included, and a
fingerprint bit is set if it is set in more than half of the hashes.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
and linked documents form groups.

Close fingerprints are found by the pigeonhole principle: of ``max_bits + 2``
blocks, two close fingerprints share at least two, so fingerprints meet in
buckets keyed by a pair of blocks and are then compared bit by bit.  A bucket
with many different fingerprints is split again by the same rule over its free
bits.  After at most three levels the free bits allow only a few hundred
fingerprints in a bucket, so no bucket is capped and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import python_ready, read_documents, row_id, stored
from .components import connected_components

HASH_SEED = 42
CROWDED = 128  # fingerprints in a bucket beyond which it is split again
COUNT_ROWS = 1 << 15


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of one UTF-8 text; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    span = min(shingle, len(words))
    count = len(words) - span + 1
    parts = map(joined.__getitem__, map(slice, starts[:count].tolist(), ends[span - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, COUNT_ROWS):
        octets = hashes[at:at + COUNT_ROWS].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``id, doc_id, text_key, fingerprint`` (a signed long) for every row of ``docs``; ``text_key`` tells texts of one id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3).cast(pa.large_binary())
            prints = np.fromiter((simhash(t.as_py(), shingle) for t in texts), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(prints.view(np.int64))], ["id", "doc_id", "text_key", "fingerprint"])

    rows = docs.select(row_id(F.col("doc_id"), F.col("text")).alias("id"), F.col("doc_id").cast("long"),
                       F.xxhash64("text").alias("text_key"), "text")
    return python_ready(rows).mapInArrow(run, "id long, doc_id long, text_key long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _finer(mask: int, max_bits: int) -> list[int]:
    """Masks that fix, beside ``mask``, two of ``max_bits + 2`` blocks of its free bits."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = [sum(1 << bit for bit in part.tolist()) for part in np.array_split(free, max_bits + 2)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fingerprint``, unique) at most ``max_bits`` bits apart."""
    spark = prints.sparkSession
    masks, crowd, found = [0], prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), None
    while True:
        finer = [(_signed(old), _signed(new)) for old in masks for new in _finer(old, max_bits)]
        last = min(64 - new.bit_count() for old in masks for new in _finer(old, max_bits)) <= 8
        table = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        rows = stored(crowd.join(table, "mask").select(
            "fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("bucket")))
        sizes = stored(rows.groupBy("mask", "bucket").agg(F.count("*").alias("n")).filter("n > 1"))
        shared = rows.join(sizes, ["mask", "bucket"])
        small = shared if last else shared.filter(F.col("n") <= CROWDED)
        left, right = small.withColumnRenamed("fingerprint", "a"), small.withColumnRenamed("fingerprint", "b").drop("n")
        pairs = left.join(right, ["mask", "bucket"]).filter(
            (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
        found = pairs if found is None else found.union(pairs)
        if last or sizes.filter(F.col("n") > CROWDED).isEmpty():
            return found.distinct()
        crowd = shared.filter(F.col("n") > CROWDED).select("fingerprint", "mask")
        masks = [new for old in masks for new in _finer(old, max_bits)]


def near_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id, doc_id, text_key, fingerprint, root, component_id`` per row of ``docs``; a group is known by its ``root``.

    ``component_id`` is the smallest id reachable over links, the document
    itself included.  Texts without words share fingerprint zero and are linked
    like any others.  Repeated rows come back repeated, in one group.
    """
    rows = stored(fingerprints(docs, shingle))
    firsts = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(close_pairs(firsts.select("fingerprint"), max_bits))
    linked = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    linked = stored(linked)
    smallest = stored(linked.groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = stored(linked.join(smallest, "root").select("fingerprint", "root", "component_id"))
    return rows.join(groups, "fingerprint").select("id", "doc_id", "text_key", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents, one of each near-duplicate group: the one with the smallest id.

    Rows without an id stay only if no row of their group has one.  Different texts
    that share an id are different documents; of a repeated row one stays.  All
    columns come back as they are, whatever their names.
    """
    kept = stored(near_groups(docs, shingle, max_bits).groupBy("root").agg(F.min(F.struct("id", "text_key")).alias("k")).select("k.id", "k.text_key"))
    rows = docs.select(F.struct("*").alias("row"), row_id(F.col("doc_id"), F.col("text")).alias("id"), F.xxhash64("text").alias("text_key"))
    return rows.join(kept, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_groups(read_documents(spark, tables_dir))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
