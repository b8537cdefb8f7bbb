"""Toxicity scores from class-conditional Kneser-Ney language models.

One pair of models is fitted to toxic and ordinary texts over words, one pair
over the characters of words, which also judges words never seen before.  All
use interpolated Kneser-Ney smoothing, and both classes back off to the same
lowest-order table: in how many contexts a word or character occurs in either
class.  So an expression too rare for one class is judged by counts of both.

The evidence of a word is the difference of its toxic and ordinary
log-likelihoods.  A text is scored on the mean difference per character, on its
strongest words, and on the sum of its words' clear evidence.  A logistic
curve, fitted to labelled texts that the models did not see, turns these into a
score from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import python_ready, read_documents, row_slices, stored
from .words import mix

FEATURES = 5
ORDER = 5           # characters in the longest n-gram
CHAR_BITS = 12      # an n-gram fits in one long
DISCOUNT = 0.75     # taken from every count, and spread by the next lower order
MOST_LABELLED = 40_000  # labelled texts that a model is fitted to, at most
CLEAR = 1.0         # evidence of a word that counts as more than noise
CALIBRATION_PARTS = 4   # one labelled text in so many is kept for the logistic curve


def _letters() -> np.ndarray:
    """For each UTF-16 code unit, whether it belongs to a word."""
    return np.array([chr(c).isalpha() if not 0xD800 <= c < 0xE000 else True for c in range(1 << 16)])


LETTERS = _letters()
BLOCK_CHARS = 1 << 18   # characters looked at together
# Pieces of a text that end before white space, or in a word only if it is longer than a block.
PIECES = re.compile(rf"(?s).{{1,{BLOCK_CHARS}}}(?=\s|\Z)|.{{1,{BLOCK_CHARS}}}")


@dataclass
class Words:
    """The words of some texts: character codes, with code 0 before and after each word."""

    codes: np.ndarray
    starts: np.ndarray   # of each word in codes
    text_of: np.ndarray  # which text each word belongs to

    def keys(self) -> np.ndarray:
        """One number per word, equal for equal words."""
        lengths = np.diff(np.append(self.starts, len(self.codes)))
        place = np.arange(self.starts[0], len(self.codes)) - np.repeat(self.starts, lengths)
        letters = mix((place.astype(np.uint64) << np.uint64(CHAR_BITS)) | self.codes[self.starts[0]:].astype(np.uint64))
        return np.add.reduceat(letters, self.starts - self.starts[0]).view(np.int64)


def words_of(texts: pa.Array) -> Words:
    """Lower-cased words of each text; characters beyond the common scripts share codes."""
    joined = "\n".join(t or "" for t in texts.to_pylist()).lower()
    units = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    lengths = [len((t or "").lower()) + 1 for t in texts.to_pylist()]
    inside = LETTERS[np.minimum(units, 0xFFFF)]
    codes = np.where(inside, np.where(units < 2048, units, 2048 + units % 2047), 0).astype(np.int64)
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    opens = np.flatnonzero((codes[:-1] == 0) & (codes[1:] != 0)) + 1
    # Where each word starts in the texts, to tell whose it is.
    padded = np.concatenate([[False], inside])
    at = np.flatnonzero(padded[1:] & ~padded[:-1])
    return Words(codes, opens, np.searchsorted(np.cumsum(lengths), at, side="right"))


def grams(codes: np.ndarray) -> np.ndarray:
    """For each character after the first, the n-gram that ends there; it reaches back to its word's start at most."""
    keys, alive = codes[1:].copy(), np.ones(len(codes) - 1, bool)
    for back in range(1, ORDER):
        before = np.zeros(len(keys), np.int64)
        before[back - 1:] = codes[:max(0, len(codes) - back)]
        keys |= np.where(alive, before, 0) << (CHAR_BITS * back)
        alive &= before != 0
    return keys


def count_grams(labelled: DataFrame) -> DataFrame:
    """``word, gram, toxic, n``: how often each longest n-gram occurs in each class, and in how many texts each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0, BLOCK_CHARS):
                words, toxic = words_of(part.column(0)), part.column(1).to_numpy()
                if not len(words.starts):
                    continue
                keys = grams(words.codes)
                word = np.searchsorted(words.starts, np.arange(1, len(words.codes)), side="right") - 1
                label = toxic[words.text_of[np.maximum(word, 0)]]
                for value in (0, 1):
                    found, n = np.unique(keys[(label == value) & (keys != 0)], return_counts=True)
                    yield counted(False, found, value, n)
                once = np.unique(np.stack([words.text_of, words.keys()]), axis=1)
                for value in (0, 1):
                    found, n = np.unique(once[1][toxic[once[0]] == value], return_counts=True)
                    yield counted(True, found, value, n)

    def counted(word: bool, found: np.ndarray, toxic: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), word)), pa.array(found), pa.array(np.full(len(found), toxic, np.int32)), pa.array(n)],
            ["word", "gram", "toxic", "n"])

    rows = python_ready(labelled.select("text", "toxic")).mapInArrow(run, "word boolean, gram long, toxic int, n long")
    return rows.groupBy("word", "gram", "toxic").agg(F.sum("n").alias("n"))


class KneserNey:
    """Log-likelihood differences of two smoothed models over the same n-grams."""

    def __init__(self, counts: pd.DataFrame, words: pd.DataFrame, totals: np.ndarray, kinds: np.ndarray):
        """``counts`` and ``words``: gram, n0 and n1, the counts in ordinary and toxic texts.

        ``totals`` and ``kinds``: per class, the sum of the word counts and the
        number of different words, also of words that ``words`` leaves out.
        """
        n = words[["n0", "n1"]].to_numpy(float)
        shared = (n > 0).sum(axis=1, keepdims=True) / kinds.sum()
        p = np.maximum(n - DISCOUNT, 0) / totals + DISCOUNT * kinds / totals * shared
        self.words, self.word_difference = pd.Index(words["gram"]), np.append(np.log(p[:, 1] / p[:, 0]), 0.0)
        self.levels: list[tuple[pd.Index, np.ndarray, pd.Index, np.ndarray]] = []
        keys, n = counts["gram"].to_numpy(), counts[["n0", "n1"]].to_numpy(float)
        for length in range(ORDER, 1, -1):
            # A context is an n-gram without its last character.
            contexts = pd.Series(keys >> CHAR_BITS)
            per_context = pd.DataFrame(n).groupby(contexts).sum()
            kinds = pd.DataFrame(n > 0).groupby(contexts).sum()
            total = per_context.to_numpy()
            spare = np.where(total > 0, DISCOUNT * kinds.to_numpy() / np.maximum(total, 1), 1.0)
            share = np.maximum(n - DISCOUNT, 0) / np.maximum(total[per_context.index.get_indexer(contexts)], 1)
            self.levels.append((pd.Index(keys), share, per_context.index, spare))
            # Lower orders count in how many contexts an n-gram continues, not how often.
            shorter = keys & ((1 << CHAR_BITS * (length - 1)) - 1)
            lower = pd.DataFrame((n > 0).astype(float)).groupby(shorter).sum()
            keys, n = lower.index.to_numpy(), lower.to_numpy()
        shared = n.sum(axis=1)
        self.base, self.base_share = pd.Index(keys), (shared + 1) / (shared.sum() + (1 << CHAR_BITS))
        self.unseen = 1 / (shared.sum() + (1 << CHAR_BITS))
        seen = counts["gram"].to_numpy()
        self.known = pd.Index(seen)
        self.known_difference = self.smoothed(seen)

    def smoothed(self, keys: np.ndarray) -> np.ndarray:
        """Log of toxic over ordinary probability of each n-gram's last character."""
        at = self.base.get_indexer(keys & ((1 << CHAR_BITS) - 1))
        p = np.repeat(np.where(at >= 0, self.base_share[at], self.unseen)[:, None], 2, axis=1)
        for back, (index, share, contexts, spare) in enumerate(reversed(self.levels), start=2):
            short = keys & ((1 << CHAR_BITS * back) - 1)
            at, context = index.get_indexer(short), contexts.get_indexer(short >> CHAR_BITS)
            p = np.where((at >= 0)[:, None], share[at], 0) + np.where((context >= 0)[:, None], spare[context], 1) * p
        return np.log(p[:, 1] / p[:, 0])

    def difference(self, keys: np.ndarray) -> np.ndarray:
        at = self.known.get_indexer(keys)
        out = self.known_difference[at]
        rare = np.flatnonzero(at < 0)
        if len(rare):
            distinct, where = np.unique(keys[rare], return_inverse=True)
            out[rare] = self.smoothed(distinct)[where]
        return out

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: mean difference per character, strongest word per character and in
        total by its characters, strongest word by word counts, sum of clear evidence by word counts.

        Texts are cut between words and looked at in blocks, as each character needs
        some hundred bytes here; sums and maxima of the pieces are combined.
        """
        whole = np.zeros((len(texts), 2))
        out = np.zeros((len(texts), FEATURES))
        out[:, 1:4] = -np.inf
        block, rows, size = [], [], 0
        for row, text in enumerate(texts):
            for piece in PIECES.findall(text.as_py() or ""):
                if size + len(piece) > BLOCK_CHARS and block:
                    self._add(block, np.array(rows), whole, out)
                    block, rows, size = [], [], 0
                block.append(piece)
                rows.append(row)
                size += len(piece)
        if block:
            self._add(block, np.array(rows), whole, out)
        out[:, 0] = whole[:, 0] / np.maximum(whole[:, 1], 1)
        return np.where(np.isinf(out), 0.0, out)

    def _add(self, pieces: list[str], row: np.ndarray, whole: np.ndarray, out: np.ndarray) -> None:
        """Add the evidence of some pieces to that of their texts."""
        words = words_of(pa.array(pieces))
        if not len(words.starts):
            return
        per_char = self.difference(grams(words.codes))
        # Entry i of per_char is character i + 1; a word owns its letters and the end mark.
        total = np.add.reduceat(per_char, words.starts - 1)
        length = np.diff(np.append(words.starts, len(words.codes)))
        text_of = row[words.text_of]
        first = np.flatnonzero(np.append(True, np.diff(text_of) > 0))
        rows = text_of[first]
        # Words known from one text or none have no evidence of their own: the index -1 reads the final 0.
        by_word = self.word_difference[self.words.get_indexer(words.keys())]
        whole[rows] += np.column_stack([np.add.reduceat(total, first), np.add.reduceat(length, first)])
        for feature, value in ((1, total / length), (2, total), (3, by_word)):
            out[rows, feature] = np.maximum(out[rows, feature], np.maximum.reduceat(value, first))
        out[rows, 4] += np.add.reduceat(np.maximum(by_word - CLEAR, 0), first)


def _logistic(features: np.ndarray, label: np.ndarray, ridge: float = 0.01) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights (the last is the constant), means and scales of a ridge-penalised logistic curve."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * len(x) ** 0.5 * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (label - p) - ridge * len(x) ** 0.5 * w)
    return w, mean, scale


@dataclass
class ToxicityModel:
    models: KneserNey
    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        x = (self.models.evidence(texts) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit(labelled: DataFrame) -> ToxicityModel | None:
    """A model from labelled texts (``text``, ``toxic`` 0 or 1); None unless both classes have texts.

    The model's size grows with the texts; ``labelled_documents`` bounds their number.
    """
    labelled = labelled.filter("text IS NOT NULL AND toxic IN (0, 1)").select("text", F.col("toxic").cast("int"))
    labelled = labelled.withColumn("part", F.pmod(F.xxhash64("text", F.lit(2)), F.lit(CALIBRATION_PARTS)))
    labelled = stored(labelled)
    counts = stored(count_grams(labelled.filter("part > 0")).groupBy("word", "gram").agg(
        F.sum(F.expr("IF(toxic = 0, n, 0)")).alias("n0"), F.sum(F.expr("IF(toxic = 1, n, 0)")).alias("n1")))
    letters = counts.filter("NOT word").select("gram", "n0", "n1").toPandas()
    if not letters["n0"].sum() or not letters["n1"].sum():
        return None
    words = counts.filter("word")
    sums = words.agg(F.sum("n0"), F.sum("n1"), F.count_if(F.col("n0") > 0), F.count_if(F.col("n1") > 0)).first()
    common = words.filter("n0 + n1 > 1").select("gram", "n0", "n1").toPandas()
    models = KneserNey(letters, common, np.array(sums[:2], float), np.array(sums[2:], float))
    sent = labelled.sparkSession.sparkContext.broadcast(models)

    names = [f"f{i}" for i in range(FEATURES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                found = sent.value.evidence(part.column(0))
                yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), part.column(1)], [*names, "toxic"])

    unseen = labelled.filter("part = 0").select("text", "toxic")
    seen = python_ready(unseen).mapInArrow(run, ", ".join(f"{n} double" for n in names) + ", toxic int").toPandas()
    if seen["toxic"].nunique() < 2:
        return None
    return ToxicityModel(models, *_logistic(seen[names].to_numpy(), seen["toxic"].to_numpy()))


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The documents with ``toxicity``, from 0 to 1; 0 for all without a model.

    Null and empty texts get the score of a text without evidence.  A column
    named ``toxicity`` is replaced.
    """
    kept = docs.drop("toxicity")
    if model is None:
        return kept.withColumn("toxicity", F.lit(0.0))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    text = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(sent.value.score(part.column(text)))], [*part.schema.names, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return python_ready(kept).mapInArrow(run, f"{fields}, toxicity double")


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """Documents with their label; one is toxic if any of its labels says so.

    If there are more than ``most`` labels, about so many are chosen by a hash of the
    id.  They are chosen first and broadcast, so no other text is moved.
    """
    one_each = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(one_each.count(), 1))
    chosen = one_each.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _held_out(doc_id: str = "doc_id") -> F.Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn_from(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from the labelled documents outside the held-out fifth."""
    return fit(labelled_documents(docs, labels.filter(~_held_out())))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from the labels outside the held-out fifth."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = score(docs, learn_from(docs, labels))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
