"""Phrase automata of scripts with thousands of letters; the texts are random letters."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd

from shelfcast.llm import language


def _text(seed: int, letters: str, n: int) -> str:
    """Random two-letter words, the first letters of ``letters`` far more often than the last."""
    random = np.random.default_rng(seed)
    places = np.minimum(random.zipf(1.3, n), len(letters)) - 1
    return "".join(letters[k] + (" " if i % 2 else "") for i, k in enumerate(places))


def test_many_letters_take_little_memory():
    many = "".join(map(chr, range(0x4E00, 0x4E00 + 3000)))
    other = many[1500:] + many[:1500]
    model = language.Phrases({"xa": _text(1, many, 40_000), "xb": _text(2, other, 40_000), "xc": _text(3, "abcdefghij", 40_000)})
    assert all(len(pickle.dumps(steps)) < 10_000_000 for steps in model.steps)
    texts = [_text(10 + i, letters, 200) for i, letters in enumerate([many, other, "abcdefghij"] * 20)]
    assert model.classify(pd.Series(texts))[0] == ["xa", "xb", "xc"] * 20
