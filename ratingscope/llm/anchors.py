"""First step of finding repeated text: which short anchors occur more than once.

Equal texts share a ``row_key`` and are searched once: all but the first of them
repeat it whole.  Every task first compares the anchors of its own texts and sends
each different one only once, so an anchor that a third of all texts share
reaches the next task as one row per sender.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import python_ready, row_id, row_slices, written

HELD = 4_000_000  # anchors or windows that a task compares at a time

# From texts to anchor hashes and the texts they are in.
Anchors = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def keyed(docs: DataFrame) -> DataFrame:
    """``row_key, id, text``: rows with equal texts share the key."""
    return docs.select(F.xxhash64("text").alias("row_key"), row_id(F.col("doc_id"), F.col("text")).alias("id"), "text")


def copied_texts(docs: DataFrame) -> DataFrame:
    """``row_key, first_id`` of texts that more than one id has."""
    ids = docs.groupBy("row_key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return written(ids.filter("last_id > first_id").drop("last_id"))


def first_copies(docs: DataFrame, anchors: DataFrame, copied: DataFrame) -> DataFrame:
    """The texts with repeated anchors, each only under its smallest id."""
    listed = written(anchors.join(copied, "row_key", "left"))
    return docs.join(listed, "row_key").filter("first_id IS NULL OR id = first_id").drop("first_id")


def repeated_anchors(docs: DataFrame, anchors: Anchors, within_text: bool, crowded: int | None = None) -> DataFrame:
    """``row_key, anchors``: per text, the anchors that other texts have too.

    ``within_text`` also counts an anchor that one text has twice.  With
    ``crowded``, a column of that name lists those that more than so many texts have.
    """

    def compare(keys: list[np.ndarray], hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, anchor = np.concatenate(keys), np.concatenate(hashes)
        order = np.lexsort((key, anchor))
        key, anchor = key[order], anchor[order]
        same = anchor[1:] == anchor[:-1]
        again = np.append(False, same & (key[1:] == key[:-1]))     # the same text has it once more
        opens = np.flatnonzero(np.append(True, ~same))
        texts = np.add.reduceat((~again).astype(np.int64), opens)
        counts = np.diff(np.append(opens, len(key)))
        known = np.repeat((counts if within_text else texts) > 1, counts) & ~again
        for rows, sure in ((np.flatnonzero(known), True), (opens, False)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[rows]), pa.array(anchor[rows].view(np.int64)), pa.array(np.full(len(rows), sure)),
                 pa.array(np.zeros(len(rows), np.int32) if sure else texts.astype(np.int32))], ["row_key", "anchor", "sure", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, hashes, held = [], [], 0
        seen: set[int] = set()
        for batch in batches:
            names = batch.column(0).to_pylist()
            new = [name not in seen and not seen.add(name) for name in names]
            for part in row_slices(batch.filter(pa.array(new, pa.bool_())), 1):
                found, row = anchors(part.column(1))
                keys.append(part.column(0).to_numpy()[row])
                hashes.append(found)
                held += len(found)
                if held > HELD:
                    yield from compare(keys, hashes)
                    keys, hashes, held = [], [], 0
        if held:
            yield from compare(keys, hashes)

    rows = python_ready(docs.select("row_key", "text")).mapInArrow(run, "row_key long, anchor long, sure boolean, texts int")
    # What is already known to be repeated needs no comparison and is dealt out evenly.
    place = F.when(F.col("sure"), F.xxhash64("row_key", "anchor")).otherwise(F.col("anchor"))
    alike = Window.partitionBy("place")
    shared = F.min("row_key").over(alike) < F.max("row_key").over(alike)
    counted = [] if crowded is None else [F.sum("texts").over(alike).alias("texts")]
    compared = rows.select("row_key", place.alias("place"), F.when(F.col("sure"), F.col("anchor")).alias("known"), "texts").select(
        "row_key", F.coalesce("known", "place").alias("anchor"), (F.col("known").isNotNull() | shared).alias("repeated"), *counted)
    found = written(compared.filter("repeated").drop("repeated"))
    lists = [F.collect_set("anchor").alias("anchors")]
    if crowded is not None:
        common = written(found.filter(F.col("texts") > crowded).select("anchor").distinct().withColumn("common", F.lit(True)))
        found = found.join(common, "anchor", "left")
        lists.append(F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias("crowded"))
    return found.groupBy("row_key").agg(*lists)
