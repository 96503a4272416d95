"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shelfcast.llm import spelling
from tests.llm.conftest import DOCS


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts: list[str | None], min_letters: int, min_count: int, ratio: int) -> set[tuple]:
    lower = re.compile("[A-Z]+")
    counts = Counter(lower.sub(lambda m: m.group().lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}

    def root(w: str) -> str:
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_forms_and_roots_of_invented_words(spark):
    r = random.Random(5)
    words = ["".join(r.choices("aeiost", k=r.randint(5, 8))) for _ in range(300)] + ["chained", "chaines", "chairnes", "ÀÉÎàéî", "àéîÀÉÎ"]
    texts = [" ".join(r.choices(words, [1 / (k % 40 + 1) ** 2 for k in range(len(words))], k=300)) for _ in range(20)]
    texts += ["chained, " * 200, "chaines-" * 20, "chairnes " * 3]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = rows_of(spelling.spelling_variants(docs, 5, 2, 3))
    assert found == expected(texts, 5, 2, 3)
    assert ("chairnes", "chaines", "chained", 3 + sum(t.split().count("chairnes") for t in texts[:20])) in {f[:4] for f in found}


@pytest.mark.parametrize("tile", [60, 2048])
def test_tiles_lose_no_pair(spark, tile):
    r = random.Random(6)
    words = sorted({"".join(r.choices("abeé", k=r.randint(1, 7))) for _ in range(600)})
    got = [tuple(p) for p in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), tile).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_odd_rows_and_no_rows(odd_docs, odd_rows, no_docs):
    assert rows_of(spelling.spelling_variants(odd_docs, 4, 6, 2)) == expected([t for _, t, *_ in odd_rows], 4, 6, 2)
    assert spelling.spelling_variants(no_docs).count() == 0


def test_very_long_words(spark):
    long = "abcdefghij" * 2000
    docs = spark.createDataFrame([(1, f"{long} {long} {long}x {long[1:]}", None, None)], DOCS)
    got = {r["word"]: r["form"] for r in spelling.spelling_variants(docs, min_count=1, ratio=2).collect()}
    assert got == {long: None, long + "x": long, long[1:]: long}
