"""Packing, mixing, quality, language, toxicity, licences, archives and the pipeline on small tables."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import language, licenses, mixing, packing, quality, toxicity, warc
from shelfcast.llm.common import stored
from shelfcast.llm.queries import tokenizer_file
from tests.llm.conftest import DOCS, invented


def test_packed_pieces_hold_every_token(odd_docs, odd_rows):
    got = packing.pack(odd_docs, tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(str(doc_id), k, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes()))
                     for k, at in enumerate(range(0, len(ids), 2048))]
    assert sorted((str(r[0]), *r[1:5]) for r in got) == sorted(expected)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_word_ids_join_to_those_of_the_text():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = ["don't, it's l'été a.b, ., ,, x.. O'Neil's H\u0331a, é. Ⅷ, 漢字。, İstanbul ŉ ﬁ ΑΣ, ΑΣ", "The the THE, the. e\u0301 e\u0301,", "a\u00a0b\u2003c"]
    words = packing.WordIds(tokenizer)
    for text in texts * 2:
        assert words.of(text.encode()) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.sort(np.random.default_rng(2).integers(1, 100, 500))[::-1]
    capacity = np.array([100.0, 4.0, 7000.0])
    lengths = lengths[lengths.astype(float) ** 2 <= capacity[2]]
    bins, _ = packing.best_fit(lengths, capacity, np.ones(3), rule)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 7000


def test_mix_reaches_targets_and_repeats_itself(spark):
    r = random.Random(1)
    rows = [(i, invented(i, r.randrange(1, 80)), "en", s) for i, s in enumerate(r.choices(["a", "b", "c", "d", None], [8, 4, 2, 1, 1], k=800))]
    docs = spark.createDataFrame(rows, DOCS)
    report = mixing.mix_report(docs).collect()
    by_source = defaultdict(lambda: [0, 0, 0.0])
    source = {i: s for i, _, _, s in rows}
    for x in report:
        assert x["taken"] <= 3 * x["size"]
        own = by_source[source[x["doc_id"]]]
        own[0], own[1], own[2] = own[0] + x["size"], own[1] + x["taken"], x["target"]
    # Targets found by raising a common level until all words are shared out.
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    total = sum(v[0] for v in by_source.values())
    low, high = 0.0, float(total)
    for _ in range(100):
        level = (low + high) / 2
        low, high = (low, level) if sum(min(3 * v[0], weights[s] * level) for s, v in by_source.items()) > total else (level, high)
    for s, (size, taken, target) in by_source.items():
        assert target == pytest.approx(min(3 * size, weights[s] * low), rel=1e-6)
        assert taken == pytest.approx(target, rel=0.05)
    assert sorted(mixing.mix_report(docs).collect()) == sorted(report)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    counts = {x["doc_id"]: x["count"] for x in mixed.groupBy("doc_id").count().collect()}
    assert all(counts.get(x["doc_id"], 0) * x["size"] == x["taken"] for x in report)


def _measures(text: str | None) -> tuple:
    words = [w.decode() for w in (text or "").encode().split()]
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {j for v in places.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_brute_force(spark, odd_docs, odd_rows):
    extra = ["a b c d e f g h " * 4, "x\nx\n\ny y\nx", "w " * 9, invented(4, 30) + " ### $$"]
    docs = odd_docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame([(50 + i, t, "en", "a") for i, t in enumerate(extra)], DOCS))
    got = quality.judge(docs).collect()
    assert sorted(r[1:6] for r in got) == sorted(_measures(t) for t in [*(r[1] for r in odd_rows), *extra])
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_quality_thresholds_follow_the_group(spark):
    usual = [(i, invented(i, 50), "en", "a") for i in range(200)] + [(i, invented(i, 50).replace(" ", "% "), "en", "b") for i in range(200, 400)]
    odd = [(900, invented(9, 50).replace(" ", "%%% "), "en", "a")]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(usual + odd, DOCS)).collect()}
    assert not kept.pop(900) and all(kept.values())


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    letters = {"xa": "abcde", "xb": "cdefg", "xc": "éñßab"}
    rows = [(i, invented(i, 30, letters[lang]), lang, "a") for i, lang in enumerate(random.Random(2).choices(list(letters), k=600))]
    rows += [(1000, "12 34 !", "xa", "a"), (1001, None, "xa", "a")]
    got = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(rows, DOCS)).collect()}
    held = [(got[i]["lang_pred"], lang) for i, _, lang, _ in rows[:600] if got[i]["held_out"]]
    assert len(held) > 60 and np.mean([a == b for a, b in held]) > 0.97
    assert got[1000]["lang_pred"] == got[1001]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.identify(odd_docs).count() == odd_docs.count()
    assert language.identify(no_docs).count() == 0


def test_suffix_automaton_accepts_substrings_only():
    text = [1, 2, 1, 1, 2, 3]
    table = language.suffix_automaton(text, 5)

    def accepts(word):
        at = 0
        for letter in word:
            at = table[at, letter]
            if not at:
                return False
        return True

    inside = {tuple(text[i:j]) for i in range(6) for j in range(i + 1, 7)}
    words = {(a, b, c)[:n] for a in range(5) for b in range(5) for c in range(5) for n in (1, 2, 3)}
    assert {w for w in words if accepts(w)} == {w for w in inside if len(w) <= 3}


def test_toxicity_finds_held_out_texts(spark, odd_docs, no_docs):
    r = random.Random(4)
    docs, labels = [], []
    for i in range(1500):
        words = invented(i, 60).split()
        toxic = int(r.random() < 0.2)
        for _ in range(3 * toxic):  # made-up insults
            words.insert(r.randrange(60), r.choice(["zonk", "zonker", "grumph", "blarg"]))
        docs.append((i, " ".join(words), "en", "a"))
        labels.append((i, toxic))
    labels = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    truth = {x["doc_id"]: x["toxic"] for x in labels.where("toxic is not null and doc_id is not null").collect()}
    got = toxicity.toxicity(spark.createDataFrame(docs, DOCS), labels).collect()
    held = [(x["predicted"], truth[x["doc_id"]]) for x in got if x["held_out"]]
    assert len(held) > 200 and np.mean([a == b for a, b in held]) > 0.97
    odd = toxicity.toxicity(odd_docs, labels).collect()
    assert len(odd) == odd_docs.count() and all(0 <= x["score"] <= 1 for x in odd)
    assert toxicity.toxicity(no_docs, labels).count() == 0
    assert {x["predicted"] for x in toxicity.toxicity(odd_docs, labels.limit(0)).collect()} == {0}


def test_interactions_matter():
    both = [np.array(x, int) for x in ([1, 2], [1], [2], [])] * 100
    labels = np.array([1, 0, 0, 0] * 100)
    model = toxicity.FactorizationMachine(both, labels, passes=60)
    assert (model.score([model.place[x] for x in both[:4]]) >= 0.5).tolist() == [True, False, False, False]


def test_licenses_need_their_sentences_in_order(spark, odd_docs):
    text = licenses.SENTENCES
    mit = "\n * ".join(text[s] for s in ("mit-grant", "mit-condition", "as-is-software"))
    rows = [(1, f"intro. {mit} end"), (2, text["mit-condition"]), (3, "x\n" + text["apache-2-notice"] + "\ny"), (4, "the license of nobody"),
            (5, " ".join(text[s] for s in ("bsd-grant", "bsd-source", "bsd-binary"))), (6, text["cc-by-nc-4-notice"])]
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: ["Apache-2.0"], 4: [], 5: ["BSD-2-Clause"], 6: ["CC-BY-NC-4.0"]}
    assert all(r["licenses"] == [] for r in licenses.scan(odd_docs).collect())


PAGES = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c\r\nX: y", None), (4, "", ""), (5, "http://e", "<b>" * 50_000),
         (None, "http://f", "<p>é</p>"), (7, "http://g", "a\r\n\r\nb")]


def test_archives_come_back_whole(spark):
    got = warc.archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string")).collect()
    first = {}
    for page, _, html in PAGES:
        first.setdefault(html or "", page)
    expected = []
    for page, _, html in PAGES:
        data, head = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page, len(data), digest, *(("response", None) if page == head else ("revisit", head))))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_header_filters_and_plain_archives(spark, tmp_path):
    rows = [(f"<urn:page:{i}>", "response", f"http://{i}", None, None, 5, b"hello" * i) for i in range(20)]
    path = f"file://{tmp_path}/archive"
    warc.write_archives(spark.createDataFrame(rows, warc.SCHEMA), path)
    wanted = warc.read_archives(spark, path).where("target_uri = 'http://7'").collect()
    assert [bytes(r["payload"]) for r in wanted] == [b"hello" * 7]
    assert warc.read_archives(spark, path, payload=False).where("payload is null and payload_bytes = 35").count() == 1
    # Members without the size field and a folder without a manifest, as other programs write them.
    import gzip

    folder = tmp_path / "other"
    folder.mkdir()
    row = dict(zip(["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"], rows[3]))
    (folder / "x.warc.gz").write_bytes(gzip.compress(warc.record_bytes(row)) * 2)
    assert [bytes(r["payload"]) for r in warc.read_archives(spark, f"file://{folder}").collect()] == [b"hello" * 3] * 2
    assert json.loads((tmp_path / "archive" / warc.MANIFEST).read_text())


def test_pipeline_stages_keep_clean_documents(spark, odd_rows, tmp_path):
    passage = invented(2, 60)
    rows = [*odd_rows, *((i, invented(i, 80), "en", "a") for i in range(100, 160)), (200, passage + " more", "en", "a")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(100, 0), (101, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    clean = set(range(100, 160))
    assert all(clean <= set(kept[n]) for n in ("toxicity", "exact duplicates", "near duplicates"))
    assert kept["exact duplicates"].count(12) == 1
    assert len({1, 2, 3, 200} & set(kept["near duplicates"])) == 1
    assert "sequence_id" in docs.columns and os.environ["TOKENIZER_DIR"]
