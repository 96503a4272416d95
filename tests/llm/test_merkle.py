"""Proofs against a tree built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import merkle
from tests.llm.conftest import DOCS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def root_and_paths(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and what stands beside the path of each leaf."""
    paths = [[] for _ in leaves]
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 2):
            run = nodes[k : k + 2]
            for (_, own), (other, _) in zip(run, run[::-1]):
                if len(run) == 2:
                    for leaf in own:
                        paths[leaf].append(other)
            above.append((digest("".join(d for d, _ in run)), [x for _, own in run for x in own]))
        nodes = above
    return nodes[0][0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_lang = {}
    for doc_id, text, lang, source in rows:
        by_lang.setdefault(lang, []).append((doc_id, digest("".join(map(field, (doc_id, text, source))))))
    langs = sorted(by_lang, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[lang] = own, *root_and_paths([leaf for _, leaf in own])
    root, tops = root_and_paths([trees[lang][1] for lang in langs])
    return [
        (doc_id, leaf, subroot, root, path + top)
        for (own, subroot, paths), top in zip((trees[lang] for lang in langs), tops)
        for (doc_id, leaf), path in zip(own, paths)
    ]


LEAF = ("doc_id", "text", "source")


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_are_those_of_the_whole_tree(spark, levels):
    rows = [(i, f"text {i}", lang, "s") for k, lang in enumerate([None, "de", "en", "fr", "é"]) for i in range(100 * k, 100 * k + [1, 2, 37, 64, 9][k])]
    got = merkle.audit(spark.createDataFrame(rows, DOCS), merkle.row_digest(*LEAF), chunk_levels=levels).collect()
    assert sorted(tuple(r[:5]) for r in got) == sorted(expected(rows))
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_odd_rows_have_proofs(odd_docs, odd_rows):
    got = merkle.audit(odd_docs, merkle.row_digest(*LEAF), chunk_levels=1).collect()
    assert sorted(map(repr, (tuple(r[:5]) for r in got))) == sorted(map(repr, expected(odd_rows)))
    assert all(r["verified"] for r in got)


def test_changed_rows_fail(spark):
    rows = [(i, f"text {i}", "en", "s") for i in range(50)]
    changed = F.when(F.col("doc_id") % 10 == 3, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = merkle.audit(
        spark.createDataFrame(rows, DOCS), merkle.row_digest(*LEAF), merkle.row_digest("doc_id", changed, "source"), chunk_levels=3
    ).collect()
    assert {r["doc_id"] for r in got if not r["verified"]} == {3, 13, 23, 33, 43}
    assert {r["root"] for r in got} == {expected(rows)[0][3]}


def test_one_row_and_no_rows(spark, no_docs):
    row = merkle.audit(spark.createDataFrame([(1, "x", None, None)], DOCS), merkle.row_digest(*LEAF)).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == [] and row["verified"]
    assert merkle.audit(no_docs, merkle.row_digest(*LEAF)).count() == 0


def test_missing_nodes_are_the_fewest():
    assert merkle.missing(range(4), 8) == [(2, 1)]
    assert merkle.missing([0, 5], 6) == [(0, 1), (0, 4), (1, 1)]
    assert merkle.missing(range(7), 7) == []
    assert merkle.missing([0], 1) == []
