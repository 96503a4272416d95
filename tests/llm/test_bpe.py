"""Byte-level BPE against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import bpe
from tests.llm.conftest import invented

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def own():
    with open(FILE, encoding="utf-8") as file:
        return bpe.ByteBpe(file.read())


def same(own, library, text: str) -> None:
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text), "<u4").tolist() == expected
    assert own.decode(expected) == library.decode(expected, skip_special_tokens=False) == text


def test_every_kind_of_text_is_encoded_like_the_library(own, library):
    r = random.Random(4)
    bits = ["the", " a", " ", "\n", "\t", "'s", "'LL", "<|endoftext|>", "<|end", "é", "é", "漢", "12", "Ⅷ", "!?", " ", "\x1c", "🙂", "ing"]
    for _ in range(500):
        same(own, library, "".join(r.choices(bits, k=r.randrange(40))))
    for code in [*range(0x3000), *range(0x3000, 0xD800, 37), *range(0xE000, 0x110000, 997)]:
        same(own, library, f"a{chr(code)}b {chr(code)}1 {chr(code)}{chr(code)} ")


@pytest.mark.parametrize("length", [199, 200, 201, 202, 5000])
def test_long_words_are_merged_alike(own, library, length):
    r = random.Random(length)
    for letters in ("a", "ab", "aeinrst", "é漢"):
        same(own, library, "".join(r.choices(letters, k=length)))


def test_known_words_can_be_forgotten(own, library, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 10)
    for seed in range(5):
        same(own, library, invented(seed, 50))


def test_odd_rows_keep_their_text(spark, odd_docs, odd_rows, library):
    tokens = bpe.encode(odd_docs, FILE)
    got = bpe.decode(tokens.withColumn("n", F.size("ids")).withColumn("text", F.lit("earlier")), FILE)
    assert got.columns == ["doc_id", "n", "text"]
    expected = [(i, len(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t, *_ in odd_rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_null_ids_and_no_rows(spark, no_docs):
    tokens = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [tuple(r) for r in bpe.decode(tokens, FILE).orderBy("doc_id").collect()] == [(1, ""), (2, "")]
    assert bpe.decode(bpe.encode(no_docs, FILE), FILE).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises((ValueError, KeyError)):
            bpe.ByteBpe(file.read())
