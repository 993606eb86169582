"""Lexical search, repeated wording and the conversation tree against plain-Python versions, on
rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cadence.llm import repeated_keys
from cadence.llm.conversation_tree import conversation_tree
from cadence.llm.lexical_search import lexical_search
from cadence.llm.repeated_wording import repeated_wording

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts() -> list[str | None]:
    """Made-up texts with copies, shared passages, periodic and empty ones."""
    random.seed(11)
    word = lambda: random.choice("oak Elm ash fir yew bay Été ÉTÉ ivy".split()) + str(random.randrange(30))
    words = lambda n: [word() for _ in range(n)]
    passage, base = words(25), words(90)
    out = [None, "", " \n\t", "-- !!", " ".join(base), "\n".join(base), " ".join(base[:19]), " ".join(base[5:25]), "go " * 70]
    out += [" ".join(words(k) + passage[k % 4:] + words(9)) for k in range(12)]
    return out + [" ".join(words(6) + passage + words(3) + passage), " ".join(words(3000)), "x\x00y " * 30, " ".join(base)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i, t, "extra", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, counts string, bucket int").repartition(3)


@pytest.mark.parametrize("task_bytes", [32 << 20, 2000])
def test_repeated_wording_equals_a_scan_of_all_windows(documents, task_bytes):
    seen, expect = set(), {}
    for i, text in enumerate(texts()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            if tuple(words[k:k + 20]) in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(tuple(words[k:k + 20]))
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expect[3 * i] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest(), kept.decode() if any(gone) else None)
    found = {r.doc_id: tuple(r)[1:] for r in repeated_wording(documents, task_bytes=task_bytes).collect()}
    assert found == expect
    assert sum(e[1] > 0 for e in expect.values()) > 12


def test_repeated_wording_of_odd_tables(spark):
    kind = "doc_id long, text string"
    assert repeated_wording(spark.createDataFrame([], kind)).count() == 0
    text = " ".join(map(str, range(30)))
    rows = repeated_wording(spark.createDataFrame([(None, text), (4, text), (4, text), (7, text), (None, None)], kind)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [(0, 0, 0), (0, 30, 0), (4, 30, 0), (4, 30, 0), (7, 30, 30)]


def ranking(documents: dict[int, str | None], items: dict[int, str | None], limit: int) -> list[tuple]:
    terms = lambda text: TERMS.findall((text or "").translate(LOWER))
    counts = {i: Counter(terms(t)) for i, t in documents.items()}
    held, total = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * held + 2) / (2 * holding[t] + 1)))
    out = []
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * sum(c.values()) * held // max(total, 1)
            score = sum(weight(t) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:limit])]
    return out


def test_lexical_search_equals_a_score_of_every_document(spark, documents, monkeypatch):
    found = texts()
    items = {0: found[4], 1: "ivy3 IVY3 oak1", 2: None, 3: "unheard", 4: "été5 ÉTÉ5 go", 5: found[12]}
    rows = spark.createDataFrame([(k, v, "extra") for k, v in items.items()], "item_id long, text string, item string")
    expect = ranking({3 * i: t for i, t in enumerate(found)}, items, 7)
    assert sorted(map(tuple, lexical_search(documents, rows, 7).collect())) == expect
    monkeypatch.setattr("cadence.llm.lexical_search.BLOCK_BYTES", 100)
    assert sorted(map(tuple, lexical_search(documents, rows.union(rows), 7).collect())) == expect


def test_lexical_search_expands_equal_documents_by_id(spark):
    rows = [(i, "b a!" if i % 3 else "A b") for i in range(60)] + [(None, "a b"), (99, "c d")]
    found = lexical_search(spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
                           spark.createDataFrame([("q", "a")], "item_id string, text string"), 5).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"])] == [0, 1, 2, 3, 4]


def test_lexical_search_of_empty_tables(spark, documents):
    empty, item = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "ivy")], "item_id long, text string")
    assert lexical_search(empty, item).count() == 0
    assert lexical_search(documents, item.limit(0)).count() == 0


def tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, spared = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            spared[node[:d]] += (len(own) - 1) * len(node[-1][1].encode().split()) if node else 0
    return sorted(((own[0], len(n), members[n[:-1]][0] if n else -1, len(own), len(children[n]) if n in children else 0, leaves[n], spared[n],
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, own in list(members.items())))


@pytest.mark.parametrize("width", [2, 8])
def test_conversation_tree_equals_sets_of_prefixes(spark, width):
    random.seed(3)  # made-up chat turns, few enough different ones that conversations share many
    say = lambda: random.choice([("user", "hi there"), ("user", ""), ("assistant", "hi there"), ("user", "a b c")])
    told = {c: [say() for _ in range(random.randrange(5))] for c in range(-9, 40)}
    told |= {50: [("user", "x")] * 9, 51: [("user", "x")] * 9, 52: [("user", "x")] * 11, 53: [("user", "y")] * 12}
    rows = [(c, None if t == 0 else t, r or None, x or None, "extra") for c, turns in told.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "extra"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, words string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    found = conversation_tree(turns, ids, width).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *tuple(r)[3:]) for r in found) == [
        (c, d, p, *rest) for c, d, p, *rest in tree(told)]


def test_conversation_tree_of_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_keys_that_repeat_are_found_in_little_memory():
    draw = np.random.default_rng(3)

    def sent(keys: int, values: int) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        key, bucket = draw.integers(0, values, keys).astype("<u4"), np.sort(draw.integers(0, 16, keys))
        steps = np.diff(bucket, prepend=0).astype("<i4")
        blobs = [pa.array([c.tobytes()], pa.binary()) for c in (key, steps)]
        return key, bucket, pa.table({"first": [int(bucket[0])], "keys": blobs[0], "steps": blobs[1]})

    (key, bucket, some), (other_key, other_bucket, others) = sent(300, 200), sent(200, 400)
    key, bucket, expected = np.append(key, other_key), np.append(bucket, other_bucket), set()
    for value in set((key >> 1).tolist()):
        here = key >> 1 == value
        if here.sum() > 1 and (key[here] & 1).any():
            expected |= {(int(b), 2 * value + int(here.sum() > 4)) for b in bucket[here]}
    used, found = repeated_keys.shared_keys(pa.concat_tables([some, others]), common=4)
    assert {(b, int(k)) for b, keys in zip(used.to_pylist(), found.to_pylist(), strict=True) for k in np.frombuffer(keys, "<u4")} == expected

    *_, many = sent(1 << 20, 1 << 32)
    tracemalloc.start()
    try:
        repeated_keys.shared_keys(many, common=4)
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()
