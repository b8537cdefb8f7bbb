"""Encode texts to SentencePiece ids and back, exactly, with a published model.

A space is the mark that begins a word.  The distinct marked words of a slice of
documents are sorted, which lists the paths of their trie depth first, and one
forward pass walks it: a word reuses the cells of the prefix it shares with the
word before.  Prefixes that later pieces cannot tell apart share one cell.

The published models hold merge ranks, not probabilities, so a path is scored by
the merges: a piece may follow the pieces before it only if merging the two
texts would give back these two pieces.  Exactly one last piece then remains
for each prefix, and the ids are those of the model's own encoder.  Characters
outside the vocabulary become byte pieces, and so does a literal mark character,
so that decoding returns every text unchanged.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import python_ready, read_documents, row_slices

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

MARK = "▁"
# Texts are cut where no piece reaches over: after words, or also between a letter
# and punctuation if the model has no piece with such a place.
WORDS = re.compile(r" *[^ \n]+| +|\n")
LETTERS, SIGNS = "0-9A-Za-zÀ-ɏ", r"!-/:-@\[-^`{-~"
PARTS = re.compile(rf" *[^ \n{LETTERS}]*[{LETTERS}]++(?=[{SIGNS} \n]|\Z)| *[^ \n]+| +|\n")
PART_END = re.compile(rf"[{LETTERS}][{SIGNS}]")
REMEMBERED = 250_000  # encoded words, and cells, that a task keeps for its next documents


class Vocabulary:
    """Pieces of a model with their merge ranks; spaces stand for the mark."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], raw: list[bytes], byte_ids: list[int]):
        self.pieces, self.scores, self.raw, self.byte_ids = pieces, scores, raw, byte_ids
        self.units = PARTS if not any(PART_END.search(piece) for piece in pieces) else WORDS
        if any(re.search(r"[^ ] |\n", piece) for piece in pieces):
            raise ValueError("the model has pieces that reach over word ends")
        self.heads = {piece[:n] for piece in pieces for n in range(1, len(piece))}
        self.follows: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start with the empty text as the only cell."""
        self.cells: list[tuple[str, tuple[str, ...]]] = [("", ("",))]
        self.numbers: dict[tuple[str, tuple[str, ...]], int] = {}
        self.steps: list[dict[str, int]] = [{}]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces, scores, raw, byte_ids = {}, {}, [], [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                raw.append(bytes([int(piece[3:5], 16)]))
                byte_ids[raw[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                raw.append(b"")
            else:
                piece = piece.replace(MARK, " ")
                pieces[piece], scores[piece] = i, model.get_score(i)
                raw.append(piece.encode())
        return cls(pieces, scores, raw, byte_ids)

    def merged(self, text: str) -> list[str]:
        """The text's characters after merging the best neighbours until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.pieces:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging the text of both gives these two pieces back."""
        fits = self.follows[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return fits

    def step(self, cell: int, character: str) -> int:
        """The cell after one more character.

        A cell is all that later pieces depend on: the longest end of the prefix
        that begins a piece, and the last pieces before those ends of it that do, too.
        """
        end, last = self.cells[cell]
        end, fitting = end + character, character  # a single character if nothing else fits
        for at in range(len(end) - 1):
            if last[at] is not None and (piece := end[at:]) in self.pieces:
                fits = self.follows.get((last[at], piece))
                if self.may_follow(last[at], piece) if fits is None else fits:
                    fitting = piece
                    break
        begins = [end[at:] in self.heads for at in range(len(end))]
        live = begins.index(True) if True in begins else len(end)
        new = end[live:], (*[piece if begun else None for piece, begun in zip(last[live:], begins[live:])], fitting)
        number = self.numbers.setdefault(new, len(self.cells))
        if number == len(self.cells):
            self.cells.append(new)
            self.steps.append({})
        self.steps[cell][character] = number
        return number

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word, as the bytes of 32-bit integers."""
        if len(self.cells) > REMEMBERED:
            self.forget()
        out: dict[str, bytes] = {}
        path, previous = [0], ""  # the cell of each prefix of the word
        pieces, cells, steps = self.pieces, self.cells, self.steps
        for word in sorted(words):
            del path[len(commonprefix((previous, word))) + 1:]
            cell = path[-1]
            for character in word[len(path) - 1:]:
                known = steps[cell].get(character)
                cell = self.step(cell, character) if known is None else known
                path.append(cell)
            ids, end = [], len(word)
            while end:
                piece = cells[path[end]][1][-1]
                if piece in pieces:
                    ids.append(pieces[piece])
                else:
                    ids += [self.byte_ids[b] for b in reversed(piece.encode())]
                end -= len(piece)
            ids.reverse()
            out[word] = array("i", ids).tobytes()
            previous = word
        return out


def texts_of(ids: pa.ListArray, raw: pa.BinaryArray) -> pa.StringArray:
    """The text of each list of ids; ``raw`` holds the bytes of every piece."""
    joined = raw.take(ids.flatten())  # the bytes of all lists lie one after another
    ends = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1)
    bounds = ends[np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])]
    whole = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), joined.buffers()[2]])
    try:
        texts = whole.cast(pa.string())
    except pa.ArrowInvalid:  # ids of which some cut a character in two
        texts = pa.array([x.decode("utf-8", "replace") for x in whole.to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), pc.utf8_slice_codeunits(texts, 1), pa.scalar(None, pa.string()))


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _encoding(sent: Broadcast, text: int) -> Step:
    """Adds ``ids`` to batches whose column ``text`` holds texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for part in row_slices(batch, text):
                units = [sent.value.units.findall(" " + t) if t else [] for t in part.column(text).to_pylist()]
                here = set(chain.from_iterable(units))
                new = here.difference(known)
                if len(known) + len(new) > REMEMBERED:
                    known = {word: known[word] for word in here - new}  # common words stay
                known |= sent.value.encode_words(new)
                rows = [b"".join(map(known.__getitem__, row)) for row in units]
                bounds = (np.cumsum([0, *map(len, rows)]) // 4).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(bounds), pa.array(np.frombuffer(b"".join(rows), np.int32)), mask=part.column(text).is_null())
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])

    return run


def _decoding(sent: Broadcast, ids: int) -> Step:
    """Adds ``decoded`` to batches whose column ``ids`` holds ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = pa.array(sent.value.raw, pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, texts_of(part.column(ids), raw)], [*part.schema.names, "decoded"])

    return run


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The documents with ``ids`` (array of int); a column of that name is replaced.

    A null text has null ids, an empty text none.
    """
    kept = docs.drop("ids")
    step = _encoding(docs.sparkSession.sparkContext.broadcast(vocabulary), kept.columns.index("text"))
    return python_ready(kept).mapInArrow(step, f"{_fields(kept)}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows with ``decoded``, the text of their ``ids``; null ids have a null text."""
    kept = encoded.drop("decoded")
    step = _decoding(encoded.sparkSession.sparkContext.broadcast(vocabulary), kept.columns.index("ids"))
    return python_ready(kept).mapInArrow(step, f"{_fields(kept)}, decoded string")


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_ids, ids, decoded, exact``: every text's ids, the text made from them, and whether it is the same."""
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model or default_model()))
    encoding, decoding = _encoding(sent, 1), _decoding(sent, 2)
    # Both steps run in one Python worker, which holds one vocabulary and passes no ids through the JVM.
    kept = docs.select("doc_id", "text")
    rows = python_ready(kept).mapInArrow(
        lambda batches: decoding(encoding(batches)), f"{_fields(kept)}, ids array<int>, decoded string")
    return rows.select("doc_id", F.size("ids").alias("n_ids"), "ids", "decoded",
                       F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and decoded text of every document."""
    return encode_and_decode(read_documents(spark, tables_dir))
