"""Document operators against brute force, on small rows made up for the tests.

The rows hold nulls, empty texts, repeated rows, repeated ids, copies and shared
passages; the extra column ``kept`` clashes with a name that operators use.
"""

from __future__ import annotations

import math
import random
import re

import pytest
import xxhash

from ratingscope.llm import decontaminate, personal_data, simhash, substring_dedup, suffix_dedup, toxicity

SCHEMA = "doc_id long, text string, kept string"


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeioustrn", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    shared, long = _sentence(rng, 40), _sentence(rng, 300)
    texts = [_sentence(rng, 60) + " " + shared + "\n" + _sentence(rng, 20) for _ in range(6)]
    texts += [long, long, long.replace("a", "e", 1), shared + " " + shared, "", None, "ä" * 150, "Ä b c", "one", "one"]
    out = [(i, t, "x") for i, t in enumerate(texts)]
    return out + [out[0], out[7], (3, long + " end", None), (None, long, None), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _order(doc_id: int | None) -> int:
    return 1 << 62 if doc_id is None else doc_id


def _key(row) -> tuple:
    return tuple((x is None, x) for x in row)


def _spans(gone: list[bool]) -> int:
    return sum(g and not before for before, g in zip([False, *gone], gone))


def test_earlier_byte_strings_are_removed(docs, rows, monkeypatch):
    texts = [(d, (t or "").encode()) for d, t, _ in rows]
    first: dict[bytes, int] = {}
    for d, t in texts:
        for i in range(len(t) - 99):
            first[t[i:i + 100]] = min(first.get(t[i:i + 100], _order(d)), _order(d))
    want = []
    for d, t in texts:
        gone, seen = [False] * len(t), set()
        for i in range(len(t) - 99):
            if first[t[i:i + 100]] < _order(d) or t[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(t[i:i + 100])
        want.append((d, len(t), sum(gone), _spans(gone), bytes(c for c, g in zip(t, gone) if not g)))
    for crowded in (suffix_dedup.CROWDED, 1):
        monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
        got = [(*r[:4], bytes(r[4])) for r in suffix_dedup.remove_repeats(docs).collect()]
        assert sorted(got, key=_key) == sorted(want, key=_key)


def test_word_windows_of_earlier_documents_are_removed(docs, rows):
    texts = [(d, (t or "").split()) for d, t, _ in rows]
    first: dict[tuple, int] = {}
    for d, w in texts:
        for i in range(len(w) - 12):
            first[tuple(w[i:i + 13])] = min(first.get(tuple(w[i:i + 13]), _order(d)), _order(d))
    want = []
    for d, w in texts:
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < _order(d) for j in range(i, i + 13)}
        want.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [tuple(r) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_simhash_groups_and_one_row_of_each(docs, rows):
    def fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [(_order(d), fingerprint(t)) for d, t, _ in rows]
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    named = {p: min(d for d, q in prints if q in group[p]) for _, p in prints}
    found = simhash.near_groups(docs).collect()
    got = sorted((min(r["id"], 1 << 62), r["fingerprint"] % (1 << 64), r["component_id"]) for r in found)
    assert got == sorted((d, p, named[p]) for d, p in prints)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    groups = {frozenset(g) for g in group.values()}
    assert sorted(_order(r["doc_id"]) for r in kept.collect()) == sorted(named[min(g)] for g in groups)


def test_filters_keep_every_column_and_different_texts_of_one_id(spark):
    a, b = _sentence(random.Random(1), 50), _sentence(random.Random(2), 50)
    schema = "doc_id long, text string, kept_id int, hit_id int, id string, row string, key string"
    docs = spark.createDataFrame([(1, a, 1, 2, "i", "r", "k"), (1, b, 3, 4, "i", "r", "k"), (1, a, 1, 2, "i", "r", "k")], schema)
    items = spark.createDataFrame([(1, "not there at all")], "item_id long, text string")
    want = sorted(map(tuple, docs.distinct().collect()))
    assert sorted(map(tuple, simhash.keep_one_per_group(docs).collect())) == want
    assert sorted(set(map(tuple, decontaminate.drop_contaminated(docs, items).collect()))) == want
    assert sorted(set(map(tuple, personal_data.hide_personal_data(docs).collect()))) == want


def test_crowded_buckets_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 3)
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    prints = sorted({centre ^ (1 << a) ^ (1 << b) for a, b in (rng.sample(range(63), 2) for _ in range(60))} | {centre})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    assert {tuple(r) for r in simhash.close_pairs(frame).collect()} == want


def test_benchmark_windows_are_hit(spark, docs, rows):
    shared = rows[9][1].split()
    items = [(1, " ".join(shared[3:15]).upper()), (2, "B, c"), (3, None), (4, ""), (5, "not there at all"), (1, "one")]
    found = {}
    for r in decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        found.setdefault(r["doc_id"], []).append((r["n_hit"], sorted(r["items"])))
    assert found[0] == [(12, [1])] * 2 and found[9] == [(24, [1])]
    assert found[13] == [(2, [2])] and found[14] == [(1, [1])] and found[10] == found[11] == found[12] == [(0, [])]
    assert sum(map(len, found.values())) == len(rows)


def test_personal_data_and_revealing_words(spark):
    # All names, addresses and numbers here are made up for the test.
    rng = random.Random(7)
    common = [_sentence(rng, 1) + "x" for _ in range(30)]
    texts = [" ".join(rng.choices(common, k=25)) for _ in range(60)]
    for i in range(8):
        texts[i] += f" Zorbulina{'' if i < 4 else 'b'} wrote to mail{i // 4}@example.org and zorbulina{i} to a{i}@example.org"
    texts[20] += " zorbulina"
    texts += ["call +1 (202) 555-0143, card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25", None, "", texts[0]]
    rows = [*enumerate(texts), (0, texts[0])]
    docs = spark.createDataFrame([(*r, 0, "k") for r in rows], "doc_id long, text string, spans int, key string").repartition(3)

    words = {r: set(re.findall(r"(?<![a-z])[a-z]{3,}", (r[1] or "").lower())) for r in rows}
    found = [(r["doc_id"], r["text"], [tuple(s) for s in r["spans"]], len(r["base"])) for r in personal_data.personal_data(docs).collect()]
    values = {(d, t): {s[3] for s in spans[:n]} for d, t, spans, n in found}
    total, times = len(rows), lambda test: sum(bool(test(r)) for r in rows)
    distinct = set(rows)
    for d, t, spans, n in found:
        want = set()
        for value in values[d, t]:
            n_entity = sum(value in values[r] for r in distinct)
            for word in words[d, t]:
                n_term, n_both = times(lambda r: word in words[r]), sum(value in values[r] and word in words[r] for r in distinct)
                if math.log(total * n_both / (n_term * n_entity)) >= 0.9 * math.log(total / n_entity) - 1e-9:
                    want.add(word)
        covered = [s[1:3] for s in spans[:n]]
        places = [("term", m.start(), m.end(), m[0]) for m in re.finditer(r"(?<![A-Za-z])[A-Za-z]{3,}", t or "") if m[0].lower() in want]
        assert spans[n:] == [p for p in places if not any(a < p[2] and p[1] < b for a, b in covered)]
    by_id = {d: spans for d, _, spans, _ in found}
    assert "zorbulina5" not in str(by_id[1]) and ("term", "Zorbulinab") in {(s[0], s[3]) for s in by_id[5]}
    assert [s[:1] + s[3:] for s in by_id[60] if s[0] != "term"] == [("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]

    hidden = personal_data.hide_personal_data(docs)
    assert hidden.columns == docs.columns
    shown = {r["doc_id"]: r["text"] for r in hidden.collect()}
    assert shown[61] is None and shown[62] == "" and shown[20] == texts[20]
    assert "[EMAIL]" in shown[5] and "[TERM] wrote to" not in shown[20] and "[CARD]" in shown[60] and "[PHONE]" in shown[60] and "10.0.0.256" in shown[60]


def test_many_numbers_take_time_in_proportion(spark):
    text = " ".join(f"10.0.{i % 256}.7 {i % 90 + 10}" for i in range(40_000))
    docs = spark.createDataFrame([(text,)], "text string")
    spans = docs.select(personal_data.base_spans(docs["text"]).alias("s")).first()["s"]
    assert len(spans) == 40_000 and all(text[s["start"]:s["end"]] == s["value"] for s in spans)


def test_patterns_equal_their_plain_forms(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab1.@-+ ()_%9é", k=60)) for _ in range(400)] + ["a@b.co_m@z.org", "1.2.3.4.5.6.7.8", "a" * 50_000 + "@"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in docs.select("text", personal_data.base_spans(docs["text"]).alias("s")).collect():
        want = [("email", m.start(), m.end()) for m in re.finditer(plain["email"], r["text"])] if len(r["text"]) < 1000 else []
        want += [("ip", m.start(), m.end()) for m in re.finditer(plain["ip"], r["text"]) if all(int(x) < 256 for x in m[0].split("."))]
        assert [tuple(s)[:3] for s in r["s"] if s["kind"] in plain] == want


def test_toxic_texts_score_higher(spark):
    # The insults are made up for the test.
    rng = random.Random(4)
    texts = [(_sentence(rng, 40) + (" " + rng.choice(["grobnik", "grobniker", "vlarpish"]) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    model = toxicity.fit(spark.createDataFrame(texts[:500], "text string, toxic int"))
    unseen = spark.createDataFrame([*texts[500:], ("", 0), (None, 0)], "text string, toxic int")
    scored = toxicity.score(unseen, model).collect()
    right = sum((r["toxicity"] >= 0.5) == r["toxic"] for r in scored)
    assert right / len(scored) > 0.95 and all(0 <= r["toxicity"] <= 1 for r in scored)


def test_without_both_classes_nothing_is_toxic(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    assert toxicity.fit(empty) is None
    assert [r["toxicity"] for r in toxicity.score(spark.createDataFrame([("a",)], "text string"), None).collect()] == [0.0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (suffix_dedup.remove_repeats(docs), substring_dedup.remove_repeats(docs), simhash.near_groups(docs),
                   simhash.keep_one_per_group(docs), decontaminate.benchmark_hits(docs, items), personal_data.hide_personal_data(docs)):
        assert result.count() == 0
