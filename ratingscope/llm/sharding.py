"""Deal rows into shards of equal bytes by histogram sort.

Rows are ordered by a hash of what should stay together, such as the text, then
by a hash of the row.  The boundaries between shards are found by counting: the
exact bytes below each of 4,096 candidate boundaries are summed over all
partitions, and each boundary whose best candidate is not close enough is looked
for again among 4,096 finer ones.  Only these sums reach the driver, at most
4,096 per shard and pass.  With the boundaries known, all rows move once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_documents, stored

DIGIT = 12            # bits that each pass refines a boundary by
TOLERANCE = 0.001     # of an even shard, by which a boundary may be off
SPLIT_GROUP = 0.005   # of an even shard: equal rows are parted only if keeping them together is off by more
CELL_ROWS = 10_000    # rows numbered together
LOWEST = -(1 << 63)


@dataclass
class Probe:
    """A boundary that is looked for: rows of ``inside`` lie around it, ``below`` bytes lie before them."""

    target: float
    below: int = 0
    inside: int = 0    # prefix of the order key, at the last pass's length


def _refine(rows: DataFrame, key: str, probes: list[Probe], slack: float, last_slack: float) -> tuple[list, list]:
    """Boundaries on ``key`` (a signed long) for each probe, and the probes that end inside rows of one key."""
    found: list[tuple[Probe, int]] = []
    bits = 0
    while probes and bits < 64:
        inside = sorted({p.inside for p in probes})
        here = rows if not bits else rows.filter(F.shiftright(key, 64 - bits).isin(inside))
        before, bits = bits, min(64, bits + DIGIT)
        sums = here.groupBy(F.shiftright(key, 64 - bits).alias("prefix")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("prefix").collect()
        by_parent: dict[int, list] = {}
        for s in sums:
            by_parent.setdefault(s["prefix"] >> (bits - before) if before else 0, []).append(s)
        left = []
        for probe in probes:
            cells, at, below = by_parent[probe.inside], 0, probe.below
            while at < len(cells) - 1 and below + cells[at]["size"] < probe.target:
                below += cells[at]["size"]
                at += 1
            cell = cells[at]
            off = min(probe.target - below, below + cell["size"] - probe.target)
            if abs(off) <= (last_slack if bits == 64 else slack) or cell["n"] == 1:
                after = probe.target - below > below + cell["size"] - probe.target
                found.append((probe, (cell["prefix"] + after) << (64 - bits)))
            else:
                left.append(Probe(probe.target, below, cell["prefix"]))
        probes = left
    return found, probes


def find_boundaries(rows: DataFrame, shards: int) -> list[tuple[int, int]]:
    """The smallest (group_key, row_key) of every shard but the first.  ``rows``: group_key, row_key, size."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    even = total / shards
    if not total:
        return []
    probes = [Probe(even * i) for i in range(1, shards)]
    found, left = _refine(rows, "group_key", probes, TOLERANCE * even, SPLIT_GROUP * even)
    bounds = [(at, LOWEST) for _, at in found]
    # What is left ends inside a large group of equal rows: part it by the rows' own keys.
    for group in sorted({p.inside for p in left}):
        own = [Probe(p.target, p.below) for p in left if p.inside == group]
        parted, rest = _refine(rows.filter(F.col("group_key") == group), "row_key", own, TOLERANCE * even, float("inf"))
        bounds += [(group, at) for _, at in parted] + [(group, p.inside) for p in rest]
    return sorted(bounds)


def shard_by_bytes(rows: DataFrame, size: Column, group: Column, shards: int) -> DataFrame:
    """The rows with ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    ``size`` is a row's bytes (null counts as none); rows equal in ``group``
    share a shard unless that would leave shards uneven.  Columns named
    ``shard`` or ``slot`` are replaced.
    """
    kept = rows.drop("shard", "slot")
    marked = stored(kept.select(
        F.struct(*kept.columns).alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(group).alias("group_key"), F.xxhash64(F.monotonically_increasing_id()).alias("row_key")))
    bounds = find_boundaries(marked, shards)
    after = [((F.col("group_key") > a) | ((F.col("group_key") == a) & (F.col("row_key") >= b))).cast("int")
             for a, b in bounds if a < 1 << 63]
    # Large shards are numbered in cells, each from where the one before ends.
    cells = max(1, ceil(marked.count() / shards / CELL_ROWS))
    placed = marked.withColumn("shard", reduce(add, after, F.lit(0))).withColumn("cell", F.pmod("row_key", F.lit(cells)))
    counts = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    offsets = stored(counts.select("shard", "cell", (
        F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("group_key", "row_key")) - 1
    numbered = placed.withColumn("place", place).join(offsets, ["shard", "cell"])
    return numbered.select("row.*", "shard", (F.col("offset") + F.col("place")).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, for shards of equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    dealt = shard_by_bytes(docs, F.col("size"), F.col("text_hash"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
