"""Reading the lines of a named member out of zip archives.

Archives are read with the ``binaryFile`` source (one row per archive, so
each archive is one task's input) and decompressed by a vectorised
``mapInPandas`` step with the standard ``zipfile`` module; Spark's text
readers do not decode zip.  Lines are streamed out of the member and
emitted in bounded Arrow batches, so memory holds one archive's compressed
bytes plus one batch of lines.  An archive must fit the ``binaryFile`` limit
of 2 GiB.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ..session import ship_package

LINE_SCHEMA = "archive string, line_no long, line string"

# Lines per emitted batch.
BATCH_LINES = 65536


def _split_lines(stream, chunk_bytes: int = 1 << 20) -> Iterator[str]:
    """Lines of a binary stream split on b'\\n' only, decoded as UTF-8.  Bytes
    that are not UTF-8 become U+FFFD, so a damaged line reaches the line
    parser (and its quarantine) instead of failing the archive."""
    rest = b""
    while True:
        chunk = stream.read(chunk_bytes)
        if not chunk:
            break
        parts = (rest + chunk).split(b"\n")
        rest = parts.pop()
        for part in parts:
            yield part.decode("utf-8", errors="replace")
    # Newlines stand between lines, so the last line may be blank.
    yield rest.decode("utf-8", errors="replace")


def _member_lines(member: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive = path.rstrip("/").rsplit("/", 1)[-1]
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    if member not in zf.namelist():
                        continue
                    with zf.open(member) as stream:
                        chunk, line_no = [], 0
                        for line in _split_lines(stream):
                            chunk.append(line)
                            if len(chunk) == BATCH_LINES:
                                yield _frame(archive, line_no, chunk)
                                line_no += len(chunk)
                                chunk = []
                        if chunk:
                            yield _frame(archive, line_no, chunk)
    return read


def _frame(archive: str, before: int, lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"archive": archive, "line_no": range(before + 1, before + 1 + len(lines)), "line": lines})


def read_archive_lines(spark: SparkSession, folder: str, member: str = "drop/ratings.dat",
                       glob: str = "*.zip") -> DataFrame:
    """``archive, line_no, line`` for every line of ``member`` in every zip
    archive of ``folder``.  Lines are split on '\\n'; a carriage return stays.
    Archives without the member add nothing."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .load(folder).select("path", "content"))
    return files.mapInPandas(_member_lines(member), LINE_SCHEMA)
