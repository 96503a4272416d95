"""Exact and near duplicates, components and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import drop_near_copies
from shelfcast.llm.components import components
from shelfcast.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from shelfcast.llm.near_dedup import fast_similarity_sketch, linked, near_duplicates
from shelfcast.llm.passages import _near_classes, repeated_passages
from tests.llm.conftest import DOCS, invented


def _reach(nodes, links) -> dict:
    """The smallest node that each node can reach."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _shingles(text: str | None) -> frozenset:
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_components_match_brute_force(spark):
    r = random.Random(5)
    links = [(r.randrange(80), r.randrange(80)) for _ in range(50)] + [(100 + i, 101 + i) for i in range(30)] + [(7, 7), (None, 3)]
    got = {x["node"]: x["component"] for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == _reach({n for p in real for n in p}, real)


def test_components_of_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 1000])
def test_fingerprints_survive_coding(n):
    values = np.unique(np.random.default_rng(n).integers(0, 2**64, n, dtype=np.uint64))
    assert (golomb_decode(*golomb_encode(values)) == values).all()
    ends = np.array([0, 2**64 - 1], np.uint64)
    assert (golomb_decode(*golomb_encode(ends)) == ends).all()


def test_exact_duplicates_match_brute_force(odd_docs, odd_rows):
    got = exact_duplicates(odd_docs).collect()
    assert len(got) == len(odd_rows)
    groups: dict = {}
    for doc_id, text, *_ in odd_rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    expected = {hashlib.sha256(k.encode()).hexdigest(): (min(v, key=lambda x: (x[0], x[1], x[2] or 0))[2], len(v)) for k, v in groups.items()}
    assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in got} == expected
    assert sum(r["kept"] for r in got) == len(groups)


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(3)
    texts = [invented(100, 150)]
    for _ in range(60):  # a family whose members are linked in part only
        words = texts[0].split()
        for _ in range(r.randrange(8)):
            words[r.randrange(150)] = "changed%d" % r.randrange(10**6)
        texts.append(" ".join(words))
    texts += [invented(s, r.randrange(1, 200)) for s in range(40)] + [texts[3].upper(), "one two", "One  two", None, ""]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    sets = [_shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {x["doc_id"]: x["component_id"] for x in got} == _reach(range(len(sets)), links)
    assert {x["doc_id"]: x["n_shingles"] for x in got} == {i: len(s) for i, s in enumerate(sets)}
    assert all(x["kept"] == (x["doc_id"] == x["component_id"]) for x in got)


def test_pipeline_drops_copies_of_similarity_082(spark):
    words = invented(700, 150).split()
    texts = [" ".join(words), " ".join(words[:-14]) + " " + invented(701, 14)]
    a, b = map(_shingles, texts)
    assert 0.81 < len(a & b) / len(a | b) < 0.83
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], DOCS)
    assert [r["doc_id"] for r in drop_near_copies(spark, docs, "").collect()] == [0]


def test_sketches_estimate_similarity():
    r = np.random.default_rng(1)
    common = r.integers(0, 2**64, 300, dtype=np.uint64)
    a, b = (np.append(common, r.integers(0, 2**64, 50, dtype=np.uint64)) for _ in range(2))
    one, two, tiny = fast_similarity_sketch([a, b, a[:1]], 2000)
    assert abs((one == two).mean() - 300 / 400) < 0.05
    assert (tiny != 2**64 - 1).all()


def test_blocks_link_components_once():
    sets = [np.arange(100), np.arange(1, 101), np.arange(1000, 1100), np.arange(2, 101)]
    found = linked(np.arange(4), np.array([10, 11, 12, 13]), sets, 85)
    assert _reach([10, 11, 12, 13], found) == {10: 10, 11: 10, 12: 12, 13: 10}


def test_near_duplicates_of_odd_rows(odd_docs, odd_rows):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == len(odd_rows)
    component = {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None}
    assert component == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 10: 10, 11: 11, 12: 12}
    assert sorted((r["component_id"] or -1) for r in got if r["doc_id"] is None) == [-1, 1]


def test_passages_are_found_wherever_they_stand(spark):
    passage = invented(500, 60)
    rows = [(i, f"{invented(i, 90)} {passage} {invented(i + 50, 70)}", "en", "a") for i in range(5)]
    rows += [(i, invented(i + 200, 200), "en", "a") for i in range(5, 20)]
    got = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"] for r in got} == set(range(5))
    assert {r["doc_id"] for r in got if not r["removed"]} == {0}
    assert all(90 <= r["start"] and r["start"] + r["n_words"] <= 150 for r in got)


def test_passages_are_returned_whole(spark):
    """Thirty passages, each in two different surroundings, from their first word to their last."""
    texts, expected = {}, set()
    for i in range(30):
        passage, lead = invented(1000 + i, 60 + 2 * i), 20 + i
        for doc_id, ahead in ((i, lead), (100 + i, 2 * lead)):
            texts[doc_id] = f"{invented(2000 + doc_id, ahead)} before{doc_id} {passage} after{doc_id} {invented(3000 + doc_id, 50)}"
            expected.add((doc_id, ahead + 1, 60 + 2 * i, doc_id >= 100))
    got = repeated_passages(spark.createDataFrame([(k, t, "en", "a") for k, t in texts.items()], DOCS)).collect()
    assert {(r["doc_id"], r["start"], r["n_words"], r["removed"]) for r in got} == expected


def test_runs_of_one_word_are_one_shingle(spark, monkeypatch):
    """Of three paragraphs in one bucket two share only a shingle that stands in them six times."""
    marks = {1: list(range(30, 45)), 2: [7] * 6 + list(range(10, 19)), 3: [7] * 6 + list(range(20, 29))}
    sets = spark.createDataFrame(list(marks.items()), "key long, marks array<long>")
    monkeypatch.setattr("shelfcast.llm.passages.paragraphs", lambda docs, bands: sets)
    met = spark.createDataFrame([(k, [1]) for k in marks], "key long, marks array<long>")
    assert _near_classes(None, met).count() == 0


def test_passages_of_odd_rows(odd_docs):
    found = {r["doc_id"] for r in repeated_passages(odd_docs).collect()}
    assert found == {1, 2, 3, 7, 8, None}


def test_empty_tables(no_docs):
    for operator in (exact_duplicates, near_duplicates, repeated_passages):
        assert operator(no_docs).count() == 0
