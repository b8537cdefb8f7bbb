"""Align the tokens that two tokenizers make of the same texts, and count which tokens go together.

A byte offset where tokens of both tokenizers end closes a group; groups are the
connected components of overlapping tokens.  They are found by pointer jumping:
every token points to the token of the other side that overlaps it and reaches
farthest right, and all pointers are doubled at once until each one holds the
last token of its group, which names the group.

Neither tokenizer has tokens that reach over the start of white space after a
word, so texts are cut there.  Most pieces come up again and again, and a task
aligns each one once.

Defined results: null and empty texts have no tokens, nor has a text that either
tokenizer cannot give back byte by byte; repeated rows count as often as they
come; an empty table gives an empty result.  Texts are read whole; memory grows
with the longest single text, not with the number of texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import store
from .common import python_ready, read_documents, row_slices, stored

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
REMEMBERED = 200_000        # pieces of text that a task keeps aligned
REMEMBERED_LENGTH = 100     # longer ones are aligned anew each time
AT_ONCE = 1 << 15           # characters that are aligned in one step
LOST = "!"
COMMON_PAIRS = 1_000_000    # pairs of ids whose counts are broadcast, at most


@dataclass
class Tokenizer:
    """The bytes of every token, and the ids of many pieces of text that each begin with white space."""

    tokens: list[bytes]
    encode: Callable[[list[str]], list[list[int]]]


def byte_level(path: str) -> Tokenizer:
    """A byte-level BPE tokenizer from a ``tokenizers`` JSON file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer as Model

    model = Model.from_file(path)
    model.encode_special_tokens = True
    # The vocabulary writes a printable byte as its own character, the others as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [b""] * model.get_vocab_size()
    for text, i in model.get_vocab().items():
        tokens[i] = bytes(byte_of[c] for c in text)
    return Tokenizer(tokens, lambda texts: [e.ids for e in model.encode_batch(texts, add_special_tokens=False)])


def sentence_pieces(path: str) -> Tokenizer:
    """A SentencePiece model, which puts a space before every text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.vocab_size())]
    # A letter in front takes the model's own space, and no token joins it to the white space after it.
    lead = len(model.encode("x"))
    return Tokenizer(tokens, lambda texts: [ids[lead:] for ids in model.encode(["x" + t for t in texts], num_threads=1)])


def cutter(*tokenizers: Tokenizer) -> re.Pattern[str]:
    """A pattern of the pieces of text that can be tokenized apart from each other.

    A piece is white space and the word after it.  White space that some token
    joins to the word before it, such as a carriage return, doesn't begin a piece.
    """
    texts = [t.decode("utf-8", "ignore") for tokenizer in tokenizers for t in tokenizer.tokens]
    joined = {c for text in texts for c in re.findall(f"(?<=[^{SPACE}])[{SPACE}]", text)}
    if not joined:
        return re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
    held = "".join(map(re.escape, sorted(joined)))
    return re.compile(f"[{SPACE}]*[^{SPACE}]+(?:[{SPACE}]*[{held}][{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the number of the B token that ends its group.

    ``ends_a`` and ``ends_b``: byte offsets after each token, ascending; both cover the same bytes.
    """
    # The token that reaches over or up to an end is the first one that doesn't end before it.
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_b)) + len(ends_a)
    points = np.concatenate([over_a + len(ends_a), np.where(ends_a[over_b] == ends_b, own, over_b)])
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            return points[:len(ends_a)] - len(ends_a), points[len(ends_a):] - len(ends_a)
        points = farther


class Aligner:
    """Aligns pieces of text and remembers them; made anew in each task.

    Groups are written with a point between the ids of A, so that those of each
    side can be counted; ``LOST`` stands for a piece that isn't given back.
    """

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.a, self.b, self.cut = a, b, cutter(a, b)
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in (a, b)]
        # How each id is written where more of its side follow, and where it is the last one.
        self.written = [f"{i}{sign}" for i in range(len(a.tokens)) for sign in ".|"] + [f"{i}{sign}" for i in range(len(b.tokens)) for sign in ",;"]
        self.groups: dict[str, str] = {}
        self.links: dict[str, bytes] = {}

    def _align(self, pieces: list[str]) -> None:
        """Align pieces that neither tokenizer joins with each other, all in one go."""
        text = "".join(pieces)
        (a,), (b,), raw = self.a.encode([text]), self.b.encode([text]), text.encode()
        if not b"".join(map(self.a.tokens.__getitem__, a)) == raw == b"".join(map(self.b.tokens.__getitem__, b)):
            if len(pieces) == 1:
                self.groups[text], self.links[text] = LOST, b""
                return
            half = len(pieces) // 2
            self._align(pieces[:half])
            self._align(pieces[half:])
            return
        ids = np.array(a), np.array(b)
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        group = last_tokens(*ends)
        last = [np.append(g[1:] != g[:-1], True) for g in group]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        codes = np.concatenate([2 * ids[0] + last[0], 2 * (len(self.a.tokens) + ids[1]) + last[1]])[order]
        written = list(map(self.written.__getitem__, codes.tolist()))
        pairs = (ids[0][last[0]] * len(self.b.tokens) + ids[1][last[1]]).tobytes()
        # Each piece ends where a group does.
        sizes = np.cumsum(np.fromiter((len(piece.encode()) for piece in pieces), np.int64, len(pieces)))
        tokens = sum(np.searchsorted(end, sizes) + 1 for end in ends).tolist()
        links = (8 * (np.searchsorted(ends[0][last[0]], sizes) + 1)).tolist()
        for piece, t0, t1, l0, l1 in zip(pieces, [0, *tokens], tokens, [0, *links], links):
            self.groups[piece], self.links[piece] = "".join(written[t0:t1]), pairs[l0:l1]

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces; those that end in white space would change the next one, so they go alone."""
        joined: list[str] = []
        size = 0
        for piece in pieces:
            if self.ends_open.search(piece):
                self._align([piece])
                continue
            joined.append(piece)
            size += len(piece)
            if size > AT_ONCE:
                self._align(joined)
                joined, size = [], 0
        if joined:
            self._align(joined)

    ends_open = re.compile(f"[{SPACE}]\\Z")

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, bytes]]:
        """Per text: how many tokens of A and of B it has, its groups, and its linked pairs."""
        rows = [self.cut.findall(" " + text) if text else [] for text in texts]
        needed = set(chain.from_iterable(rows))
        new = [piece for piece in needed if piece not in self.groups]
        if len(self.groups) + len(new) > REMEMBERED:
            for known in (self.groups, self.links):
                for piece in known.keys() - needed:
                    del known[piece]
        self._learn(new)
        for row in rows:
            groups = "".join(map(self.groups.__getitem__, row))
            if not groups or LOST in groups:
                yield 0, 0, "", b""
            else:
                points, bars, commas, ends = map(groups.count, ".|,;")
                yield points + bars, commas + ends, groups[:-1].replace(".", ","), b"".join(map(self.links.__getitem__, row))
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del self.groups[piece], self.links[piece]


def align_tokens(docs: DataFrame, carried: list[str], byte_level_file: str, sentence_piece_file: str) -> DataFrame:
    """``row`` (a struct of the ``carried`` columns), ``n_a``, ``n_b``, ``groups`` and ``links`` of every text.

    ``groups`` lists the ids, as in ``a1,a2|b1;a3|b2,b3``.  ``links`` has one entry
    per group, for the two tokens that end it: A's id times B's vocabulary size, plus B's id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(byte_level_file), sentence_pieces(sentence_piece_file))
        for batch in batches:
            for part in row_slices(batch, 1, 1 << 20):
                n_a, n_b, groups, links = zip(*aligner.align(part.column(1).to_pylist()))
                bounds = np.cumsum([0, *map(len, links)]) // 8
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), lists],
                    ["row", "n_a", "n_b", "groups", "links"])

    rows = docs.select(F.struct(*carried).alias("row"), F.col("text").cast("string"))
    return python_ready(rows).mapInArrow(
        run, f"row {rows.schema['row'].dataType.simpleString()}, n_a long, n_b long, groups string, links array<long>")


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair, n, best``: how many links hold each pair of ids, and whether no other pair of the same B id has more."""
    counts = stored(aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    b = F.pmod(F.col("pair"), F.lit(size_b))
    most = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))  # at most one row per id of B
    return counts.join(F.broadcast(most), b == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """Stored rows of ``align_tokens`` with a unique ``key``; two more columns replace ``links``.

    ``n_best``: links whose pair is the most frequent one of its B id;
    ``count_sum``: the sum of the links' pair counts.  The counts of common pairs
    are broadcast.  The links of rarer ones, few of all, are joined by a shuffle.
    """
    counts = stored(pair_counts(aligned, size_b))
    # The smallest power of two that at most COMMON_PAIRS pairs reach.
    levels = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("level")).agg(F.count("*").alias("pairs")).orderBy(F.desc("level")).collect()
    total, least = 0, 1 << 62
    for level, pairs in levels:
        total += pairs
        if total > COMMON_PAIRS:
            break
        least = 1 << level
    links = aligned.select("key", F.explode("links").alias("pair"))
    common = links.join(F.broadcast(counts.filter(F.col("n") >= least)), "pair", "left")
    sums = common.groupBy("key").agg(F.count_if("best").alias("n_best"), F.coalesce(F.sum("n"), F.lit(0)).alias("count_sum"))
    if total > COMMON_PAIRS:
        rare = common.filter("n IS NULL").groupBy("key", "pair").agg(F.count("*").alias("times"))
        rare = rare.join(counts.filter(F.col("n") < least), "pair").select(
            "key", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
        sums = sums.union(rare).groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(sums, "key", "left").fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of the two public tokenizers align in every document."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rows = align_tokens(read_documents(spark, tables_dir), ["doc_id"], *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = store(rows.select(F.monotonically_increasing_id().alias("key"), "row", "n_a", "n_b", digest.alias("groups_sha256"),
                             F.size("links").cast("long").alias("n_groups"), "links"))
    return with_link_counts(rows, len(sentence_pieces(files[1]).tokens)).select(
        "row.doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
