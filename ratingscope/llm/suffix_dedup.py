"""Remove byte strings that occur earlier in the corpus, by sorting suffixes.

Texts are UTF-8 bytes.  A byte is removed if a string of ``LENGTH`` bytes over it
also starts earlier: in a document with a smaller id, or before it in the same
document.  Strings are judged on the texts as given.

A suffix array of the whole corpus would be many times its size.  Only strings
that can be repeated are sorted instead.  Each string of ``LENGTH`` bytes belongs
to an anchor, the 50 bytes in it with the smallest hash; equal strings have equal
anchors.  Neighbouring strings share their anchor and travel as one segment.
Segments of repeated anchors meet by anchor, and the suffixes that start in them
are ordered by deep-shallow sorting, which puts equal strings side by side.

An anchor inside a very common passage may have more different surroundings than
one task should hold.  Its strings are compared singly, dealt out by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .anchors import copied_texts, first_copies, keyed, repeated_anchors
from .common import python_ready, read_documents, row_id, row_slices, utf8, written
from .suffix_sort import sort_windows
from .words import mix, numbers

LENGTH, ANCHOR = 100, 50
CROWDED = 20_000      # texts with an anchor beyond which its strings are compared singly
HELD_STRINGS = 1_000_000
SEGMENT = "anchor long, other long, id long, row_key long, start long, strings long, segment binary"


def hash_strings(data: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """A hash of the ``length`` bytes from each byte on, from hashes of 1, 2, 4, ... bytes."""
    factors = numbers(16, seed)
    power, size, level = mix(np.arange(1, 257, dtype=np.uint64) + factors[0])[data], 1, 1
    out, done = None, 0
    while True:
        if length & size:
            if out is None:
                out = power
            else:
                count = len(data) - done - size + 1
                out = out[:max(0, count)] * factors[level] + power[done:done + max(0, count)]
            done += size
        if size * 2 > length:
            return mix(out)
        power = power[:max(0, len(power) - size)] * factors[level + 7] + power[size:]
        power ^= power >> np.uint64(29)
        size, level = size * 2, level + 1


def segments(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: the anchor's hash, the text, the first start and how many; all bytes and text bounds."""
    data, offsets = utf8(texts)
    starts = np.arange(max(0, len(data) - LENGTH + 1))
    row = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + LENGTH <= offsets[row + 1]
    if not inside.any():
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3, data, offsets)
    hashes = hash_strings(data, ANCHOR)
    # High half: hash; low half: place.  The smallest is the first of the smallest hashes.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, wanted = 1, LENGTH - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[inside]
    starts, row = starts[inside], row[inside]
    opens = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])))
    return hashes[place[opens]], row[opens], starts[opens], np.diff(np.append(opens, len(starts))), data, offsets


def _text_anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return segments(texts)[:2]


def _repeated(strings: np.ndarray, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each occurrence has an earlier one; ``strings`` numbers the different strings."""
    order = np.lexsort((ids, strings))
    opens = np.append(True, strings[order][1:] != strings[order][:-1])
    least = np.empty_like(ids)
    least[order] = np.repeat(ids[order][opens], np.diff(np.append(np.flatnonzero(opens), len(ids))))
    out = ids > least
    order = np.lexsort((starts, keys, strings))
    opens = np.append(True, (strings[order][1:] != strings[order][:-1]) | (keys[order][1:] != keys[order][:-1]))
    least[order] = np.repeat(starts[order][opens], np.diff(np.append(np.flatnonzero(opens), len(starts))))
    return out | (starts > least)


def _runs(keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """Ranges of starts per text, joined where they touch."""
    order = np.lexsort((first, keys))
    keys, first, last = keys[order], first[order], last[order]
    opens = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (first[1:] > last[:-1] + 1))) if len(keys) else np.zeros(0, int)
    ends = np.maximum.reduceat(last, opens) if len(opens) else last
    return pa.RecordBatch.from_arrays([pa.array(keys[opens]), pa.array(first[opens]), pa.array(ends)], ["row_key", "first", "last"])


def _candidates(docs: DataFrame) -> DataFrame:
    """Segments of repeated anchors, each different one of a task once for each smallest id.

    A row without a segment and anchor is a range of starts already known to be repeated.
    """

    def combine(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        # Copies of a whole segment within this task: only the earliest goes on.
        held.sort(key=lambda x: x[2:5])
        earliest: dict[tuple, tuple] = {}
        out = []
        for row in held:
            anchor, other, id_, key, start, count, segment = row
            first = earliest.setdefault((anchor, other, segment), row)
            if first is not row and (id_ > first[2] or (key == first[3] and start > first[4])):
                row = (None, 0, id_, key, start, count, None)
            out.append(row)
        columns = list(zip(*out))
        kinds = [pa.int64()] * 6 + [pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "other", "id", "row_key", "start", "strings", "segment"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in row_slices(batch, 2):
                anchors, row, start, count, data, offsets = segments(part.column(2))
                text = data.tobytes()
                ids, keys = part.column(1).to_numpy(), part.column(0).to_numpy()

                def listed(column: int) -> np.ndarray:
                    lists = part.column(column)
                    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())).astype(np.uint64)
                    return np.isin(anchors + row.astype(np.uint64), lists.flatten().to_numpy().view(np.uint64) + owner)

                crowded = listed(4)
                for i in np.flatnonzero(listed(3) & ~crowded).tolist():
                    r, at, n = int(row[i]), int(start[i]), int(count[i])
                    held.append((int(anchors[i].view(np.int64)), 0, int(ids[r]), int(keys[r]), at - int(offsets[r]), n, text[at:at + n + LENGTH - 1]))
                    size += n
                if crowded.any():
                    one, two = hash_strings(data, LENGTH, 2).view(np.int64), hash_strings(data, LENGTH, 3).view(np.int64)
                    for i in np.flatnonzero(crowded).tolist():
                        r = int(row[i])
                        for at in range(int(start[i]), int(start[i] + count[i])):
                            held.append((int(one[at]), int(two[at]), int(ids[r]), int(keys[r]), at - int(offsets[r]), 1, None))
                            size += 1
                if size > HELD_STRINGS:
                    yield from combine(held)
                    held, size = [], 0
        if held:
            yield from combine(held)

    return python_ready(docs.select("row_key", "id", "text", "anchors", "crowded")).mapInArrow(run, SEGMENT)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated starts, from rows sorted by anchor."""

    def solve(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        known = rows.filter(pc.is_null(rows["anchor"]))
        first = known["start"].to_numpy()
        yield _runs(known["row_key"].to_numpy(), first, first + known["strings"].to_numpy() - 1)
        rows = rows.filter(pc.is_valid(rows["anchor"])).combine_chunks()
        for whole in (True, False):
            part = rows.filter(pc.is_valid(rows["segment"]) if whole else pc.is_null(rows["segment"]))
            if not part.num_rows:
                continue
            ids, keys, start, count = (part[c].to_numpy() for c in ("id", "row_key", "start", "strings"))
            if whole:
                data, offsets = utf8(part["segment"].combine_chunks())
                owner = np.repeat(np.arange(len(ids)), count)
                step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                order, fresh = sort_windows(data, offsets[owner] + step, LENGTH)
                strings = np.empty(len(owner), np.int64)
                strings[order] = np.cumsum(fresh)
                ids, keys, start = ids[owner], keys[owner], start[owner] + step
            else:
                pairs = np.stack([part["anchor"].to_numpy(), part["other"].to_numpy()], axis=1)
                strings = np.unique(pairs, axis=0, return_inverse=True)[1].ravel()
            hit = _repeated(strings, ids, keys, start)
            yield _runs(keys[hit], start[hit], start[hit])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            held.append(part)
            size += int(part.column(5).to_numpy().sum())
            if size > HELD_STRINGS:
                rows = pa.Table.from_batches(held)
                # The last anchor may go on in the next rows.
                last = rows["anchor"][-1]
                here = pc.fill_null(pc.not_equal(rows["anchor"], last), True) if last.is_valid else None
                done = rows if here is None else rows.filter(here)
                if done.num_rows:
                    yield from solve(done)
                held = [] if here is None else rows.filter(pc.invert(here)).to_batches()
                size = sum(int(b.column(5).to_numpy().sum()) for b in held)
    if held:
        yield from solve(pa.Table.from_batches(held))


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``row_key, first_id, runs``: per text, ranges (first, last) of bytes where a string starts that also starts earlier.

    ``runs`` holds for the text's smallest id, ``first_id``; null if only one id has the text.
    """
    copied = copied_texts(docs)
    found = _candidates(first_copies(docs, repeated_anchors(docs, _text_anchors, within_text=True, crowded=CROWDED), copied))
    place = F.coalesce("anchor", F.xxhash64("row_key", "start"))
    dealt = found.withColumn("place", place).repartition("place").sortWithinPartitions("anchor").drop("place")
    runs = python_ready(dealt).mapInArrow(_compare, "row_key long, first long, last long")
    runs = runs.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return written(runs.join(copied, "row_key", "full"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per document; ``kept`` is the remaining bytes.

    Null texts count as empty.  Rows that share an id remove nothing from each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1):
                data, offsets = utf8(part.column(1))
                runs = part.column(2)
                owner = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
                flat = runs.flatten()
                gone = np.zeros(len(data) + 1, np.int64)
                np.add.at(gone, offsets[owner] + flat.field(0).to_numpy(), 1)
                np.add.at(gone, offsets[owner] + flat.field(1).to_numpy() + LENGTH, -1)
                gone = np.cumsum(gone)[:-1] > 0
                total = np.concatenate([[0], np.cumsum(gone)])
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                borders = offsets[:-1][offsets[:-1] < len(data)]
                opens[borders] = gone[borders]
                spans = np.concatenate([[0], np.cumsum(opens)])
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets)), pa.array(np.diff(total[offsets])), pa.array(np.diff(spans[offsets])),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    runs = repeated_starts(keyed(docs))
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("row_key"), row_id(F.col("doc_id"), F.col("text")).alias("id"),
        F.octet_length("text").cast("long").alias("n")).join(runs, "row_key", "left")
    # A later copy repeats the whole text, if it is long enough.
    whole = F.when(F.col("n") >= LENGTH, F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("n") - LENGTH).alias("last"))))
    own = F.when(F.col("id") > F.col("first_id"), whole).otherwise(F.col("runs")).alias("runs")
    return python_ready(texts.select("doc_id", "text", own)).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document occur earlier, and a digest of the rest."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
