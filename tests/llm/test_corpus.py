"""Corpus operators against plain-Python versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import (byte_bpe, exact_copies, licenses, near_copies, packing, quality, repeated_passages, suffix_order,
                         text_scores, token_files, url_filter)
from cadence.sources.tables import new_run_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def texts() -> list[str | None]:
    random.seed(5)
    word = lambda: random.choice("oak elm ash fir yew bay fig box ivy may".split()) + str(random.randrange(40))
    base = [word() for _ in range(120)]
    near = [[word() if i % 40 == k else w for i, w in enumerate(base)] for k in range(6)]
    passage = " ".join(word() for _ in range(20))
    return [None, "", " \n\t", "Tiny one", "tiny  ONE", " ".join(base), " ".join(base), "\n".join(base), *map(" ".join, near),
            *(f"{' '.join(word() for _ in range(30))} {passage} é{word()}" for _ in range(5)), "aaaa" * 40, "aaaa" * 50,
            " ".join(word() for _ in range(4000)), "x\0y  <|endoftext|> 'll  10 0"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "s", "extra") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string").repartition(3)


def by_id(frame) -> dict:
    rows = frame.collect()
    assert len(rows) == len(texts()) and len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


@pytest.mark.parametrize("part, bridges", [(2048, 32), (2, 0), (3, 2)])
def test_near_copies_equal_all_pairs(documents, monkeypatch, part, bridges):
    monkeypatch.setattr(near_copies, "PART", part)
    monkeypatch.setattr(near_copies, "BRIDGES", bridges)
    sets, group = {}, {}
    for i, text in enumerate(texts()):
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        group[i] = i
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = by_id(near_copies.near_copies(documents))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_a_group_of_near_copies_is_sent_in_proportion_to_its_size(spark, monkeypatch):
    sent, links = [], near_copies._links
    monkeypatch.setattr(near_copies, "PART", 50)
    monkeypatch.setattr(near_copies, "BRIDGES", 4)
    monkeypatch.setattr(near_copies, "_links", lambda sets, percent: sent.append(sets.groupBy("hub").count().agg(F.max("count")).first()[0]) or links(sets, percent))
    for copies in (400, 800):
        rows = [(i, " ".join(f"w{k}" for k in range(200)) + f" end{i}") for i in range(copies)]
        found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
        assert found.where("component_id = 0").count() == copies
    assert len(sent) == 2 and sent[1] < 2.3 * sent[0]


def test_texts_that_share_only_phrases_are_not_compared(spark, monkeypatch):
    sent, links = [], near_copies._links
    monkeypatch.setattr(near_copies, "_links", lambda sets, percent: sent.append(sets.count()) or links(sets, percent))
    draw = random.Random(3)
    phrases = [" ".join(f"p{k}w{j}" for j in range(8)) for k in range(40_000)]
    rows = [(i, " ".join(draw.sample(phrases, 40))) for i in range(400)]
    rows += [(400 + i, text + " end") for i, (_, text) in enumerate(rows[:20])]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i if i < 400 else i - 400 for i in range(420)}
    assert 40 <= sum(sent) < 80


def test_exact_copies_keep_the_longest_then_the_first(documents):
    groups = defaultdict(list)
    for i, text in enumerate(texts()):
        groups["".join(WORDS.findall(text or ""))].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in by_id(exact_copies.exact_copies(documents)).items()} == expected


@pytest.mark.parametrize("task_bytes, common", [(32 << 20, 50_000), (2000, 50_000), (2000, 3), (32 << 20, 1)])
def test_repeated_passages_equal_a_search_of_all_windows(documents, task_bytes, common):
    seen, expected = {}, {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = True
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected[i] = (int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest())
    found = by_id(repeated_passages.repeated_passages(documents, task_bytes=task_bytes, common=common))
    assert {i: (r.n_removed, r.n_spans, r.kept_sha256) for i, r in found.items()} == expected


def test_suffixes_come_in_order():
    data = np.frombuffer(b"banana bandana aaaa" + bytes(range(60)) + b"zz", np.uint8)
    wanted = np.arange(len(data)) % 3 > 0
    suffixes = sorted(np.flatnonzero(wanted), key=lambda i: data[i:].tobytes())
    assert suffix_order.suffix_order(data, wanted).tolist() == [int(i) for i in suffixes]


def test_quality_counts(documents):
    for i, r in by_id(quality.judge(documents).select("document.doc_id", *quality.COUNTS, "kept")).items():
        text = texts()[i] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(covered)), i
        assert not (r.kept and len(words) < 10)


def test_small_languages_are_judged_by_the_whole_corpus(spark):
    plain = "one two three four five six seven eight nine ten eleven twelve"
    symbols = " ".join(f"{w} $$$$" for w in plain.split())  # made up for this test
    rows = [(i, plain, "en", "s") for i in range(300)] + [(300, symbols, "xx", "s"), (301, plain, "xx", "s"), (302, symbols, "yy", "s")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id"])
    assert [r.doc_id for r in judged.where("NOT kept").select("document.doc_id").orderBy("doc_id").collect()] == [300, 302]


def test_each_language_sets_its_own_limits(spark):
    # Made up for this test: one language writes marks often and unevenly, the other never.
    say = lambda marks: " ".join(f"word{k}{'!' * (k < marks)}" for k in range(20))
    rows = [(i, say(i % 10 if i % 2 else 0), "loud" if i % 2 else "calm", "s") for i in range(2000)]
    rows += [(2000, say(15), "loud", "s"), (2001, say(15), "calm", "s"), (2002, say(20) + "!" * 2000, "loud", "s")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id"])
    assert [r.doc_id for r in judged.where("NOT kept").select("document.doc_id").orderBy("doc_id").collect()] == [2001, 2002]


def test_scores_have_exact_word_counts_and_prefer_seen_text(documents):
    found = by_id(text_scores.text_scores(documents))
    tokens = {i: [*WORDS.findall((t or "").lower()), None] for i, t in enumerate(texts())}
    counts = Counter(w for i, t in tokens.items() if not found[i].held_out for w in t)
    total = sum(counts.values())
    for i, r in found.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_pairs_without_room_in_the_filter_are_looked_up(documents, monkeypatch):
    used, look_up = [], text_scores._pair_scores
    monkeypatch.setattr(text_scores, "_pair_scores", lambda *args: used.append(look_up(*args)) or used[-1])
    none, some = (by_id(text_scores.text_scores(documents, filter_bytes=n)) for n in (1, 8192))
    assert len(used) == 2 and used[1].count() > 10
    assert all(some[i].score == pytest.approx(r.score, rel=0.03) for i, r in none.items())


def test_scores_use_the_counts_that_the_filter_has_no_room_for(documents):
    whole, none = (by_id(text_scores.text_scores(documents, filter_bytes=n)) for n in (64 << 20, 1))
    tokens = {i: [*WORDS.findall((t or "").lower()), None] for i, t in enumerate(texts())}
    learnt = [t for i, t in tokens.items() if not whole[i].held_out]
    words, pairs = Counter(w for t in learnt for w in t), Counter(p for t in learnt for p in zip([None, *t], t, strict=False))
    total = sum(words.values()) + len(words) + 1
    usual = lambda n: 0.75 * 2 ** n.bit_length() if n > 1 else n
    for i, t in tokens.items():
        score = 0
        for a, b in zip([None, *t], t, strict=False):
            before, alone = usual(words[a]), usual(words[b])
            score += math.log10((min(usual(pairs[a, b]), before, alone) + 500 * (alone + 1) / total) / (before + 500))
        assert none[i].score == pytest.approx(score)
        assert whole[i].score == pytest.approx(score, rel=0.02)


def test_url_rules_and_models(spark):
    urls = [f"https://{h}.example.{d}/{p}/{k}" for k in range(60) for h, d, p in
            (("good", "net", "en"), ("casino", "net", "fr"), ("good", "org", "fr"), ("casino", "com", "de"))]
    urls += ["HTTP://A.Example.NET/en/x?q#f", "no scheme", None, "http://casino.example.com/fr/1", "http://good.example.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert tuple(rows[240])[1:5] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert tuple(rows[241])[1:4] == ("", "", None) == tuple(rows[242])[1:4]
    assert (rows[1].verdict, rows[0].verdict, rows[2].rule) == ("block", "allow", "org/fr/")
    assert rows[243].score < rows[244].score


def test_url_models_keep_every_window(spark):
    addresses = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(5000)]
    padded = [f"^{a}$" for a in addresses]
    windows = {a[max(0, end - n):end] for a in padded for end in range(2, len(a) + 1) for n in range(1, 7)}
    labelled = spark.createDataFrame([(a, i % 2 == 0) for i, a in enumerate(addresses)], "address string, allowed boolean")
    assert url_filter.train(labelled).count() == len(windows) > 200_000


def test_licenses_match_after_normalising(spark):
    mit = licenses.TEXTS["MIT"].upper().replace(",", " ,")
    rows = [(1, f"Copyright (c) 2020 A. Person\n\n{mit}"), (2, "Some prose.\nThis work is licenced under CC BY 4.0"), (3, None)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_texts(spark)).collect()
    assert {r.doc_id: (r.whole_text, r.notices) for r in found} == {1: ("MIT", []), 2: (None, ["CC-BY-4.0"]), 3: (None, [])}


def test_whole_licenses_and_file_headers_are_known(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    apache = (folder / "Apache-2.0.txt").read_text().replace("[yyyy] [name of copyright owner]", "2020 A. Person")
    bsd = (folder / "BSD-3-Clause.txt").read_text().replace("<year> <owner>", "2020, A. Person\nAll rights reserved.")
    gpl = (folder / "GPL-3.0.txt").read_text()
    # The headers below are the usual ones around code made up for this test.
    header = """# Copyright 2020 A. Person
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
x = 1"""
    gnu = """/* Copyright (C) 2020 A. Person
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * More. */"""
    rows = [apache, f"BSD 3-Clause License\n\n{bsd}", gpl, header, gnu, "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;"]
    found = licenses.scan(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), licenses.known_texts(spark))
    found = {r.doc_id: r for r in found.collect()}
    assert [found[i].whole_text for i in range(6)] == ["Apache-2.0", "BSD-3-Clause", "GPL-3.0", None, None, None]
    assert [found[i].notices for i in (3, 4, 5)] == [["Apache-2.0"], ["GPL-3.0"], ["GPL-2.0"]]


@needs_tokenizers
def test_packed_sequences_hold_every_id_once(documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    rows = packing.pack_documents(documents, f"{FOLDER}/byte_bpe_50k.json").collect()
    parts, ends = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        parts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert all(n <= 1024 and n & (n - 1) == 0 for n in ends.values())
    for i, text in enumerate(texts()):
        assert [x for _, ids in sorted(parts[i]) for x in ids] == [*library.encode(text or "", add_special_tokens=False).ids, 0]


@needs_tokenizers
def test_token_files_read_back_whole_and_by_document(spark, documents):
    files = token_files.write_token_files(documents, new_run_dir(spark, "tokens"), f"{FOLDER}/word_bpe_49k.json")
    rows, start = by_id(token_files.read_token_files(spark, files)), 0
    for i in sorted(rows):
        assert rows[i].start == start
        start += rows[i].n_tokens
    first = files.orderBy("first_id").first()
    store, name = token_files._file_system(first.path)
    with store.open_input_file(name) as source:
        assert token_files.TokenFileReader(source).document(first.first_id).tobytes() == bytes(rows[first.first_id].ids)


@needs_tokenizers
def test_byte_bpe_is_the_same_in_pieces(documents):
    file = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    whole, pieces = (by_id(byte_bpe.encode_texts(documents, file, piece_chars=n)) for n in (1 << 20, 7))
    assert all(whole[i].ids == pieces[i].ids and bytes(whole[i].decoded) == (texts()[i] or "").encode() for i in whole)


@pytest.mark.parametrize("operator", [near_copies.near_copies, exact_copies.exact_copies, repeated_passages.repeated_passages,
                                      quality.judge, text_scores.text_scores])
def test_empty_tables_and_missing_ids(spark, documents, operator):
    assert operator(documents.where("false")).count() == 0
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = documents.limit(2).unionByName(documents.limit(2)).withColumn("text", F.lit(text)).withColumn(
        "doc_id", F.lit(None).cast("long"))
    assert operator(rows).count() == rows.count(), json.dumps(operator.__name__)
