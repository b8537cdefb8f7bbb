"""Quality rules whose thresholds adapt to each language and source.

What is usual differs between languages and between sources, so no fixed cutoff
fits all.  Every measure of the texts that pass two base rules goes into a
quantile sketch of its language and source: a table of counts per logarithmic
bucket.  Two sketches merge by adding their counts, in any order and with the
same result, so sketches can be kept and extended by later documents.  A
document fails a rule where it lies far outside the middle of its group.

Defined results: a null or empty text has no words and fails a base rule; a
null language or source is a group of its own; groups with few documents use the
merged sketch of their language, then that of all documents; repeated rows are
judged alike and all come back; an empty table gives an empty result; texts of
any length are read whole, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import broadcast_if_small, python_ready, read_documents, stored

LEAST_WORDS = 50        # shorter texts fail
MOST_REPEATED = 50      # percent of words in repeated windows beyond which a text fails
SYMBOLS = b"#*$%&|<>"
BLOCK = 4 << 20         # bytes of a text that are cut into words at a time
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

GROWTH = 1.02           # upper over lower bound of a sketch bucket: quantiles are right to 1 percent
LEAST_VALUE = 1e-6      # smaller values count as zero
ENOUGH = 200            # documents from which a group has thresholds of its own
REACH = 4.0             # spreads between the median and a threshold


@dataclass(frozen=True)
class Rule:
    """A measure that may not lie ``REACH`` spreads above its group's median (or below it, if ``both``).

    The spread is the smaller distance from the median to the first or the last
    tenth, so that junk on one side cannot widen it; it counts as ``least_spread`` at least.
    """

    name: str
    value: str
    least_spread: float
    both: bool = False


RULES = [
    Rule("word_length", "word_chars / n_words", 0.5, both=True),
    Rule("symbols", "n_symbols / n_words", 0.05),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.1),
    Rule("repeated_words", "n_repeat_words / n_words", 0.1),
]


def _word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; words end at ASCII white space."""
    parts, start = [], 0
    while start < len(text):
        end = min(start + BLOCK, len(text))
        while end < len(text) and not text[end:end + 1].isspace():
            end += 1
        words = text[start:end].split()
        parts.append(np.fromiter(map(hash, words), np.int64, len(words)))
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def repeated_words(words: np.ndarray, span: int = 3) -> int:
    """How many words lie in a window of ``span`` words that the text has more than once."""
    count = len(words) - span + 1
    if count < 2:
        return 0
    bits = words.view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for at in range(span):
        windows = (windows ^ bits[at:at + count]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(32)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(count, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for at in range(span):
        covered[at:at + count] |= again
    return int(covered.sum())


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text in UTF-8."""
    text = text or b""
    words = _word_hashes(text)
    inside = text.translate(None, b" \t\n\v\f\r")
    continued = len(inside) - len(inside.translate(None, bytes(range(0x80, 0xC0))))  # bytes that begin no character
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(inside) - continued, len(inside) - len(inside.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def measured(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``row`` (a struct of the ``carried`` columns), ``lang``, ``source`` and the ``COUNTS`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3).cast(pa.large_binary())
            counts = np.array([count_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(c) for c in counts.T)], [*batch.schema.names[:3], *COUNTS])

    rows = docs.select(F.struct(*carried).alias("row"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    fields = f"row {rows.schema['row'].dataType.simpleString()}, lang string, source string, "
    counted = python_ready(rows).mapInArrow(run, fields + ", ".join(f"{name} long" for name in COUNTS))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def sketch(rows: DataFrame) -> DataFrame:
    """``lang, source, measure, bucket, n``: the quantile sketches of the texts that pass the base rules."""
    measures = F.array(*(F.struct(F.lit(r.name).alias("measure"), F.expr(r.value).alias("value")) for r in RULES))
    values = rows.filter("NOT base_failed").select("lang", "source", F.inline(measures))
    bucket = F.when(F.col("value") >= LEAST_VALUE, F.floor(F.log("value") / F.log(F.lit(GROWTH))).cast("int"))
    return values.groupBy("lang", "source", "measure", bucket.alias("bucket")).agg(F.count("*").alias("n"))


def merged(sketches: DataFrame, by: list[str]) -> DataFrame:
    """One sketch for each value of ``by``."""
    return sketches.groupBy(*by, "measure", "bucket").agg(F.sum("n").alias("n"))


def limits(sketches: DataFrame, by: list[str]) -> DataFrame:
    """``by`` and, per rule, the lowest and highest value allowed, of groups with enough documents.

    A group has at most some thousand buckets, whatever its number of documents.
    """
    group = Window.partitionBy(*by, "measure")
    rows = merged(sketches, by).select(
        *by, "measure", F.when(F.col("bucket").isNull(), 0.0).otherwise(F.pow(F.lit(GROWTH), F.col("bucket") + 0.5)).alias("value"),
        F.sum("n").over(group.orderBy(F.col("bucket").asc_nulls_first())).alias("up_to"), F.sum("n").over(group).alias("total"))

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("up_to") >= q * F.col("total"), F.col("value")))

    found = rows.filter(F.col("total") >= ENOUGH).groupBy(*by, "measure").agg(
        quantile(0.1).alias("low"), quantile(0.5).alias("middle"), quantile(0.9).alias("high"))
    spread = F.least(F.col("middle") - F.col("low"), F.col("high") - F.col("middle"))
    columns = []
    for rule in RULES:
        reach = REACH * F.greatest(spread, F.lit(rule.least_spread))
        here = F.col("measure") == rule.name
        least = F.col("middle") - reach if rule.both else F.lit(0.0)
        columns.append(F.struct(F.max(F.when(here, least)).alias("least"), F.max(F.when(here, F.col("middle") + reach)).alias("most")).alias(rule.name))
    return found.groupBy(*by).agg(F.struct(*columns).alias("limits"))


def judged(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """Measured rows with ``failed``, the names of the adaptive rules they break, and ``kept``."""
    own = stored(limits(sketches, ["lang", "source"])).withColumnsRenamed({"lang": "l", "source": "s", "limits": "own"})
    language = stored(limits(sketches, ["lang"])).withColumnsRenamed({"lang": "l", "limits": "language"})
    overall = limits(sketches, []).select(F.col("limits").alias("overall"))
    joined = rows.join(broadcast_if_small(own, 20_000), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left").drop("l", "s")
    joined = joined.join(broadcast_if_small(language, 20_000), F.col("lang").eqNullSafe(F.col("l")), "left").drop("l")
    joined = joined.join(F.broadcast(overall), how="left")   # one row
    joined = joined.withColumn("limits", F.coalesce("own", "language", "overall")).drop("own", "language", "overall")
    broken = [F.when(~F.expr(r.value).between(F.col(f"limits.{r.name}.least"), F.col(f"limits.{r.name}.most")), F.lit(r.name)) for r in RULES]
    failed = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*broken)))
    return joined.withColumn("failed", failed).withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)).drop("limits")


def keep_good_documents(docs: DataFrame, earlier: list[DataFrame] | None = None) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    ``earlier``: stored sketches of documents judged before, to be merged with these.
    """
    rows = measured(docs, docs.columns)
    sketches = stored(reduce(DataFrame.unionByName, earlier or [], sketch(rows)))
    return judged(rows, sketches).filter("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    rows = stored(measured(read_documents(spark, tables_dir), ["doc_id"]))
    found = judged(rows, stored(sketch(rows)))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
