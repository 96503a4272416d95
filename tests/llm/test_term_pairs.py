"""Words that are toxic only together; the texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.llm.toxicity import BUCKETS, FactorizationMachine, Terms


def _texts(seed: int, n: int, often: float) -> tuple[list[str], np.ndarray]:
    """Random words, with ``zyxgroup`` in many texts and ``qwvslur`` in few; both together are toxic."""
    random = np.random.default_rng(seed)
    common, rare = random.random(n) < often, random.random(n) < 0.08
    fill = random.integers(0, 400, (n, 30))
    texts = [" ".join([*(f"w{k}" for k in f), *["zyxgroup"] * int(c), *["qwvslur"] * int(r)]) for f, c, r in zip(fill, common, rare)]
    return texts, (common & rare).astype(int)


@pytest.mark.parametrize("often", [0.3, 0.6])
def test_two_words_that_are_toxic_only_together(often):
    terms = Terms(np.arange(BUCKETS))
    texts, labels = _texts(1, 4000, often)
    model = FactorizationMachine([terms.of(t) for t in texts], labels)
    known = Terms(model.place)
    texts, labels = _texts(2, 4000, often)
    predicted = model.score([known.of(t) for t in texts]) >= 0.5
    assert predicted[labels == 1].mean() > 0.95
    assert predicted[labels == 0].mean() < 0.005
