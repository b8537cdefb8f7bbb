"""Quality counts against a plain version, and adaptive verdicts, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ratingscope.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, failed string"


def _plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("block", [4 << 20, 7])
def test_counts_equal_a_plain_version(monkeypatch, block):
    monkeypatch.setattr(quality_rules, "BLOCK", block)
    texts = [None, "", " ", "a", "a a a a", "a b c a b c", "é ü # 😀|", "x\n\nx\n x\n \n\x0bx\n", "no end" * 3000]
    texts += ["".join(random.Random(i).choices("ab \n#é", k=300)) for i in range(80)]
    for text in texts:
        assert quality_rules.count_text(None if text is None else text.encode()) == _plain_counts(text)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)

    def text(letters: int, sign: str = "", words: int = 80) -> str:
        return " ".join("".join(rng.choices("aeioustrnl", k=rng.randint(letters - 1, letters + 1))) + sign for _ in range(words))

    # Long words are usual in one source and odd in the other; signs are odd in both.
    rows = [(i, text(5), "en", "news", None) for i in range(300)] + [(i, text(12), "en", "law", None) for i in range(300, 600)]
    rows += [(600, text(12), "en", "news", "x"), (601, text(5), "en", "law", "x"), (602, text(5, "#"), "en", "news", "x"), (603, text(5, "#"), "en", "new", "x")]
    rows += [(604, text(5), None, None, "x"), (605, text(5, "|"), None, None, "x"), (606, None, "en", "news", "x"), (607, "short", "en", "news", "x"), rows[0], rows[0]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_thresholds_follow_the_source(docs):
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[0] == 3 and all(ids[i] == 1 for i in [*range(1, 600), 604])
    assert not any(ids[i] for i in (600, 601, 602, 603, 605, 606, 607))


def test_sketches_of_parts_merge_to_the_sketch_of_all(docs):
    rows = quality_rules.measured(docs, ["doc_id"])
    parts = quality_rules.sketch(rows.filter("row.doc_id % 3 = 0")).union(quality_rules.sketch(rows.filter("row.doc_id % 3 != 0")))
    key = ["lang", "source"]
    whole = quality_rules.merged(quality_rules.sketch(rows), key).collect()
    assert sorted(map(str, quality_rules.merged(parts, key).collect())) == sorted(map(str, whole))


def test_every_document_has_counts_and_a_verdict(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = quality_rules.document_quality(spark, str(tmp_path))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = found.collect()
    assert len(rows) == 610
    for r in rows:
        n_words, word_chars, n_symbols, _, n_dup_lines, n_repeat_words = _plain_counts(texts[r["doc_id"]])
        assert tuple(r)[1:6] == (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
        assert r["base_failed"] == (n_words < 50 or 100 * n_repeat_words > 50 * n_words) and r["kept"] == (not r["base_failed"] and not r["failed"])


def test_an_empty_table_keeps_nothing(spark):
    assert quality_rules.keep_good_documents(spark.createDataFrame([], SCHEMA)).count() == 0
