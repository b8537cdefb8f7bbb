"""Encoding, sharding, neighbours and tool chats on small rows made up for the tests."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingscope.llm import chat_tools, neighbours, sentencepiece, sharding, suffix_sort


def test_encoding_round_trip_and_ids(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files here")
    from sentencepiece import SentencePieceProcessor

    texts = ["Hello world", "  two  spaces\n\n and\ttabs ", "", None, "Größe ﬁ 😀 \x00", " ", "a" * 5000, "x" + " " * 40 + "y", "it's 3.14%"]
    texts += ["".join(random.Random(i).choices("the quick\n.é中", k=200)) for i in range(20)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "a ▁ mark"])], "doc_id long, text string")
    found = {r["doc_id"]: r for r in sentencepiece.encode_and_decode(rows).collect()}
    assert all(r["exact"] for r in found.values()) and found[3]["ids"] is None
    own = SentencePieceProcessor(model_file=sentencepiece.default_model())
    assert all(found[i]["ids"] == own.encode(t) for i, t in enumerate(texts) if t is not None)


def test_ids_of_any_slice_become_texts():
    raw = pa.array([b" a", b"bc", "é".encode()[:1], "é".encode()[1:], b""], pa.binary())
    ids = pa.array([[1], [0, 1], None, [], [0, 2, 3], [4], [0, 2], [0]], pa.list_(pa.int32()))
    want = ["c", "abc", None, "", "aé", "", "a\ufffd", "a"]   # the last but one is cut within a character
    for first in range(len(want)):
        assert sentencepiece.texts_of(ids.slice(first), raw).to_pylist() == want[first:]
        assert sentencepiece.texts_of(ids.slice(first, 2), raw).to_pylist() == want[first:first + 2]
    assert sentencepiece.texts_of(ids.slice(0, 0), raw).to_pylist() == []


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(2)
    # A third of all rows are copies of one text.
    rows = [(i, "copy" if i % 3 == 0 else str(rng.random()), rng.randint(1, 100) if i % 3 else 40) for i in range(6000)]
    frame = spark.createDataFrame([*rows, (None, None, None)], "id long, text string, n long")
    found = sharding.shard_by_bytes(frame, F.col("n"), F.coalesce("text", F.lit("")), 8).toPandas()
    sizes = found.groupby("shard")["n"].sum()
    assert len(found) == 6001 and len(sizes) == 8 and sizes.max() / sizes.min() < 1.02
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in found.groupby("shard"))
    assert sharding.shard_by_bytes(frame.limit(0), F.col("n"), F.col("text"), 8).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + rng.normal(scale=0.3, size=(3000, 16))
    points[::3] = points[0]     # a third of all vectors are the same
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (None, [1.0] * 16), (5003, [1.0]), (5004, [None] * 16)]
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<float>")
    rows = neighbours.usable(frame)
    found = neighbours.nearest_neighbours(rows, rows.filter("vec_id % 100 = 0")).toPandas()
    stored, hits = points.astype(np.float32).astype(float), 0
    for query, part in found.groupby("query_id"):
        distance = np.sqrt(((stored - stored[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        part = part.sort_values("rank")
        assert np.allclose(part["score"], distance[part["vec_id"]])
        hits += len(set(best) & set(part["vec_id"]))
    assert found["query_id"].nunique() == 30 and hits / 300 >= 0.9


def test_windows_are_sorted(monkeypatch):
    monkeypatch.setattr(suffix_sort, "SHALLOW", 16)
    rng = random.Random(6)
    block = bytes(rng.choices(b"ab", k=70))
    data = np.frombuffer(b"".join(block[:rng.randint(20, 70)] + bytes([rng.randint(97, 99)]) for _ in range(40)), np.uint8)
    starts = np.arange(len(data) - 39)
    order, fresh = suffix_sort.sort_windows(data, starts, 40)
    windows = [data[s:s + 40].tobytes() for s in order]
    assert windows == sorted(windows) and sorted(order) == starts.tolist()
    assert fresh.tolist() == [True] + [a != b for a, b in zip(windows, windows[1:])]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # The chat and its tools are made up for the test.
    call = lambda i, name, arguments: (i, name, json.dumps(arguments) if isinstance(arguments, dict) else arguments)
    messages = [
        (1, 0, "user", "What is the weather?", None, None),
        (1, 1, "assistant", "Let me see.", [
            call("b", "report", {"words": 5, "data": {"$result": "a"}}), call("a", "weather", {"town": "Ulm", "days": 2}),
            call("x", "report", {"data": {"$result": "y"}}), call("y", "report", {"data": {"$result": "x"}, "words": "many"}),
            call("z", "weather", "{broken")], None),
        (1, 2, "tool", "sun", None, "a"), (1, 3, "tool", "sunny", None, "b"), (1, 4, "tool", "late", None, "q"),
        (None, None, None, None, None, None),
    ]
    frame = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, "
                                            "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    schemas = spark.createDataFrame([("weather", "town", "string", True), ("weather", "days", "integer", False),
                                     ("report", "data", "object", True), ("report", "words", "integer", True)],
                                    "tool string, parameter string, type string, required boolean")
    rows = chat_tools.format_chats(frame, schemas).collect()
    calls = {r["call_id"]: r for r in rows if r["part"] == "call"}
    assert [(k, calls[k]["step"]) for k in "abxyz"] == [("a", 1), ("b", 2), ("x", None), ("y", None), ("z", 1)]
    assert calls["a"]["line"] == '{"arguments":{"days":2,"town":"Ulm"},"id":"a","name":"weather","role":"call"}'
    assert calls["a"]["problems"] == [] and calls["b"]["problems"] == []
    assert calls["y"]["problems"] == ["wrong type of words", "call without result", "circular reference"]
    assert "missing words" in calls["x"]["problems"] and "arguments are not a JSON object" in calls["z"]["problems"]
    results = {r["call_id"]: r for r in rows if r["part"] == "result"}
    assert results["q"]["problems"] == ["result without call"] and json.loads(results["b"]["line"])["content"] == "sunny"
    assert sum(r["part"] == "message" for r in rows) == 3
    assert all(json.loads(r["line"]) for r in rows)


def test_no_call_or_result_is_lost(spark):
    # These chats are made up for the test.
    call = lambda i, text: (i, "look", json.dumps({"of": text}))
    after = lambda i, other: (i, "look", json.dumps({"of": {"$result": other}}))
    messages = [
        (None, 1, "assistant", None, [call("a", "no conversation")], None), (None, 2, "tool", "linked", None, "a"),
        (1, 1, "assistant", None, [call(None, "one"), call(None, "two")], None), (1, 2, "tool", "whose?", None, None),
        (2, 1, None, "no role", [call("r", "first"), call("r", "first")], None), (2, 2, "assistant", "", [call("r", "later")], None),
        (2, 3, "tool", "early", None, "r"), (2, 4, "tool", "late", None, "r"),
        (3, 1, "assistant", None, [call("c0", "start"), *[after(f"c{i}", f"c{i - 1}") for i in range(1, 12)], after("in", "in"), after("to", "in")], None),
    ]
    frame = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, "
                                            "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    schemas = spark.createDataFrame([("look", "of", "string", True)], "tool string, parameter string, type string, required boolean")
    rows = chat_tools.format_chats(frame, schemas).collect()
    calls, results = ([r for r in rows if r["part"] == part] for part in ("call", "result"))
    assert len(calls) == sum(len(m[4] or []) for m in messages) and len(results) == sum(m[2] == "tool" for m in messages)
    assert [r["problems"] for r in rows if r["conv_id"] is None] == [[]] * 3
    assert sorted(json.loads(r["line"])["arguments"]["of"] for r in calls if r["conv_id"] == 1) == ["one", "two"]
    assert all("circular reference" not in r["problems"] for r in rows if r["conv_id"] != 3)
    repeated = [r for r in calls + results if "repeated id" in r["problems"]]
    assert len(repeated) == 3 and all(r["conv_id"] == 2 for r in repeated)
    assert [json.loads(r["line"])["content"] for r in results if r["conv_id"] == 2 and not r["problems"]] == ["early"]
    steps = {r["call_id"]: r["step"] for r in calls if r["conv_id"] == 3}
    assert steps == {**{f"c{i}": i + 1 for i in range(12)}, "in": None, "to": None}
    assert chat_tools.format_chats(frame.limit(0), schemas).count() == 0
