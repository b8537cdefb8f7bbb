"""Token alignment against a plain version over whole texts, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from ratingscope.llm import token_alignment

ODD = ["Hello world", "  two  spaces\n\n and\ttabs \r\n", "", None, "Größe ﬁ 😀 \x00", " ", "\n", "a" * 60_000, "x" + " " * 40 + "y",
       "a \r\n b; \r\r\n(c)\r", "it's 3.14%<|endoftext|> <s> <0x0A>", "a ▁ mark", "a　b \x85 c\x1cd \x1f e", "one", "one"]


def _groups(a: list[int], b: list[int], tokens_a: list[bytes], tokens_b: list[bytes]) -> list[tuple[list[int], list[int]]]:
    """Walk over both lists, closing a group where both have consumed as many bytes."""
    out, left, right, i, j, at_a, at_b = [], [], [], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            left.append(a[i])
            at_a, i = at_a + len(tokens_a[a[i]]), i + 1
        else:
            right.append(b[j])
            at_b, j = at_b + len(tokens_b[b[j]]), j + 1
        if at_a == at_b:
            out.append((left, right))
            left, right = [], []
    return out


@pytest.mark.parametrize("common_pairs", [1_000_000, 40])
def test_alignment_equals_a_walk_over_whole_texts(spark, tmp_path, monkeypatch, common_pairs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files here")
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common_pairs)
    folder = os.environ["TOKENIZER_DIR"]
    texts = ODD + ["".join(random.Random(i).choices("the quick\n\r\t .;)é中'", k=200)) for i in range(60)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "no id", 0, "x"), (0, texts[0], 0, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, key int, row string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    tokens_a = token_alignment.byte_level(f"{folder}/byte_bpe_50k.json").tokens
    tokens_b = token_alignment.sentence_pieces(f"{folder}/piece_bpe_32k.model").tokens
    found = []
    for doc_id, text, *_ in rows:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        raw = (" " + (text or "")).encode()
        same = b"".join(tokens_a[i] for i in ids_a) == raw == b"".join(tokens_b[i] for i in ids_b)
        found.append((doc_id, ids_a, ids_b, _groups(ids_a, ids_b, tokens_a, tokens_b)) if same else (doc_id, [], [], []))
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in found for g in groups)
    best = Counter()
    for (_, right), n in counts.items():
        best[right] = max(best[right], n)
    want = []
    for doc_id, ids_a, ids_b, groups in found:
        linked = [(g[0][-1], g[1][-1]) for g in groups]
        line = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        want.append((doc_id, len(ids_a), len(ids_b), len(groups), len(groups), sum(counts[p] == best[p[1]] for p in linked),
                     sum(counts[p] for p in linked), hashlib.sha256(line.encode()).hexdigest() if line else ""))
    got = [tuple(r) for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_pointers_reach_the_end_of_long_groups():
    # Tokens of two bytes each, shifted by one: one group of a thousand tokens, then one of two.
    ends_a, ends_b = np.append(np.arange(2, 1002, 2), [1001, 1003]), np.append(np.arange(1, 1002, 2), 1003)
    a, b = token_alignment.last_tokens(ends_a, ends_b)
    assert a.tolist() == [500] * 501 + [501] and b.tolist() == [500] * 501 + [501]


def test_an_empty_table_has_no_alignment(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files here")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.aligned_documents(spark, str(tmp_path)).count() == 0
