"""Remove word sequences that an earlier document already has.

Words are separated by ASCII white space and compared unchanged.  A window is
13 consecutive words of one document.  A word is removed if a window over it also
starts in a document with a smaller id; windows are judged on the texts as given.

Anchors are sequences of seven words that start at positions 0, 1 or 3 modulo 7.
These residues form a difference cover: however two equal windows lie in their
documents, some anchor starts at the same offset in both.  So only windows with
a repeated anchor can be repeated; these are then compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .anchors import HELD, copied_texts, first_copies, keyed, repeated_anchors
from .common import python_ready, read_documents, row_id, row_slices, written
from .words import Words, hash_words

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
WORD_BYTES = [b != 32 and not 9 <= b <= 13 for b in range(256)]


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors."""
    place = np.arange(len(words.hash)) - words.first[words.row]
    at = np.flatnonzero(words.inside(ANCHOR) & np.isin(place[:max(0, len(place) - ANCHOR + 1)] % PERIOD, COVER))
    return at, words.sequences(ANCHOR, seed=1)[at]


def _text_anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts, WORD_BYTES)
    at, hashes = _anchors(words)
    return hashes, words.row[at]


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``row_key, first_id, starts``: per text, the words where a window starts that a document with a smaller id has too.

    ``starts`` holds for the text's smallest id, ``first_id``; null if only one id has the text.

    ``docs``: row_key, id, text.
    """

    def compare(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        a, b, ids, keys, start = map(np.concatenate, zip(*held))
        order = np.lexsort((ids, b, a))
        a, b, ids, keys, start = a[order], b[order], ids[order], keys[order], start[order]
        opens = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        least = np.repeat(ids[opens], np.diff(np.append(np.flatnonzero(opens), len(ids))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (a.view(np.int64), b.view(np.int64), ids, keys, start, ids > least)],
            ["a", "b", "id", "row_key", "start", "sure"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in row_slices(batch, 2):
                words = hash_words(part.column(2), WORD_BYTES)
                at, hashes = _anchors(words)
                # An anchor counts if its own text is listed with it.
                lists = part.column(3)
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                listed = lists.flatten().to_numpy().view(np.uint64)
                hit = at[np.isin(hashes + words.row[at].astype(np.uint64), listed + owner.astype(np.uint64))]
                # Windows that start up to PERIOD - 1 words before it hold the whole anchor.
                starts = np.unique((hit[:, None] - np.arange(PERIOD)).ravel())
                starts = starts[(starts >= 0) & (starts < len(words.hash) - WINDOW + 1)]
                starts = starts[words.inside(WINDOW)[starts]]
                row = words.row[starts]
                held.append((words.sequences(WINDOW, seed=2)[starts], words.sequences(WINDOW, seed=3)[starts],
                             part.column(1).to_numpy()[row], part.column(0).to_numpy()[row], starts - words.first[row]))
                size += len(starts)
                if size > HELD // 2:
                    yield from compare(held)
                    held, size = [], 0
        if size:
            yield from compare(held)

    copied = copied_texts(docs)
    shared = first_copies(docs, repeated_anchors(docs, _text_anchors, within_text=False), copied)
    rows = python_ready(shared.select("row_key", "id", "text", "anchors")).mapInArrow(
        run, "a long, b long, id long, row_key long, start long, sure boolean")
    # Windows already known as repeated need no comparison; they are dealt out evenly.
    apart = F.when(F.col("sure"), F.xxhash64("row_key", "start")).otherwise(F.lit(0))
    least = F.min("id").over(Window.partitionBy("a", "b", "apart"))
    found = rows.withColumn("apart", apart).withColumn("least", least).filter("sure OR id > least")
    starts = found.groupBy("row_key").agg(F.collect_set("start").alias("starts"))
    return written(starts.join(copied, "row_key", "full"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` per document; ``kept`` is the remaining words joined by spaces.

    Null and empty texts have no words.  Rows that share an id remove nothing
    from each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1):
                counts, removed, kept = [], [], []
                for text, starts, copy in zip(part.column(1).cast(pa.large_binary()), part.column(2), part.column(3).to_pylist()):
                    words = (text.as_py() or b"").split()
                    gone = np.zeros(len(words) + 1, np.int64)
                    if copy and len(words) >= WINDOW:
                        gone[0] = 1
                    elif starts.is_valid and not copy:
                        at = starts.values.to_numpy()
                        np.add.at(gone, at, 1)
                        np.add.at(gone, at + WINDOW, -1)
                    gone = np.cumsum(gone)[:-1] > 0
                    counts.append(len(words))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    starts = repeated_windows(keyed(docs))
    texts = docs.select(
        "doc_id", "text", F.xxhash64("text").alias("row_key"), row_id(F.col("doc_id"), F.col("text")).alias("id")).join(starts, "row_key", "left")
    later = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False)).alias("later")
    return python_ready(texts.select(F.col("doc_id").cast("long"), "text", "starts", later)).mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document earlier ones have, and a digest of the rest."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
