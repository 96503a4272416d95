"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import session

#: Labelled documents that the model is fitted on, at most.
LEARN_ROWS = 12_000
#: Buckets that terms are hashed to.
BUCKETS = 1 << 20
#: Size of the factors whose products weigh pairs of terms.
FACTORS = 4
#: Words whose terms a worker remembers.
KNOWN_WORDS = 200_000
#: First letters of a word that make a term of their own, so that inflected forms share one.
STEMS = (4, 5)

_WORD = re.compile(r"\w+")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) for what ``labels`` (doc_id, toxic) marks as toxic.

    The model learns from labelled documents whose crc32(doc_id) modulo 5 is
    not 0: those whose ids have the LEARN_ROWS smallest hashes; null labels are
    left out, and of several labels of a document the highest counts.
    Labels and ids are never inputs of a score.  A null or empty text gets the
    score of a text without known terms; without any usable label that is 0.

    Returns doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on).
    """
    model = session(docs).sparkContext.broadcast(learn(docs, labels))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _held_out().alias("held_out"), "text")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms(model.value.place)
        for batch in batches:
            found = model.value.score([terms.of(t) for t in batch["text"]])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"],
                "score": found, "predicted": (found >= 0.5).astype(np.int32),
            })

    return rows.mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def learn(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit the model on the hashed terms of a bounded sample; the texts themselves stay on the executors."""
    usable = labels.where("toxic is not null and doc_id is not null").where(~_held_out())
    usable = usable.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_ROWS)

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms(np.arange(BUCKETS))
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [terms.of(t).astype(np.int32).tobytes() for t in batch["text"]]})

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = texts.mapInPandas(buckets, "doc_id long, toxic int, terms binary").toPandas().sort_values("doc_id")
    rows = [np.frombuffer(t, np.int32) for t in sample["terms"]]
    return FactorizationMachine(rows, sample["toxic"].to_numpy())


class Terms(dict):
    """Places in the model of the terms of a text: its words and their stems, each counted once."""

    def __init__(self, place: np.ndarray) -> None:
        self.place = place

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        terms = [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]
        places = [int(self.place[crc32(t.encode("utf-8", "surrogatepass")) % BUCKETS]) for t in terms]
        self[word] = found = tuple(p for p in places if p >= 0)
        return found

    def of(self, text: str | None) -> np.ndarray:
        words = set(_WORD.findall(text.lower())) if isinstance(text, str) else ()
        return np.array(sorted({p for w in words for p in self[w]}), np.int64)


class FactorizationMachine:
    """Logistic model of the terms present: a weight for each, and a product of factors for each pair."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray, passes: int = 12, batch: int = 128) -> None:
        alone = telling_terms(rows, labels)
        kept = np.union1d(alone, telling_pairs(rows, labels))
        self.place = np.full(BUCKETS, -1, np.int32)
        self.place[kept] = np.arange(len(kept))
        rows = [self.place[r] for r in rows]
        rows = [r[r >= 0] for r in rows]
        random = np.random.default_rng(7)
        positive = labels.mean() if len(labels) else 0.0
        self.bias = float(np.log((positive + 1e-9) / (1 - positive + 1e-9)))
        self.weight = np.zeros(len(kept) + 1)
        self.factor = random.normal(0, 0.01, (len(kept) + 1, FACTORS))
        self.factor[-1] = 0
        if not 0 < positive < 1:
            return
        seen_w, seen_v = np.full(len(self.weight), 1e-6), np.full(self.factor.shape, 1e-6)
        for _ in range(passes):
            order = random.permutation(len(rows))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                terms, row = self._flat([rows[i] for i in own])
                sums = self._sums(terms, row, len(own))
                error = _sigmoid(self._raw(terms, row, sums)) - labels[own]
                step = error[row][:, None]
                places, inverse = np.unique(terms, return_inverse=True)
                grad = np.zeros((len(places), 1 + FACTORS))
                both = np.hstack([step, step * (sums[row] - self.factor[terms])])
                for k in range(1 + FACTORS):
                    grad[:, k] = np.bincount(inverse, both[:, k], len(places))
                grad = grad / len(own) + 1e-5 * np.column_stack([self.weight[places], self.factor[places]])
                seen_w[places] += grad[:, 0] ** 2
                seen_v[places] += grad[:, 1:] ** 2
                self.weight[places] -= 0.5 * grad[:, 0] / np.sqrt(seen_w[places])
                self.factor[places] -= 0.05 * grad[:, 1:] / np.sqrt(seen_v[places])
                self.bias -= 0.05 * error.mean()

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Chance that each text is toxic, given the places of its terms."""
        terms, row = self._flat(rows)
        return _sigmoid(self._raw(terms, row, self._sums(terms, row, len(rows))))

    @staticmethod
    def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(r) for r in rows], np.int64)
        terms = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
        return terms, np.repeat(np.arange(len(rows)), sizes)

    def _sums(self, terms: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
        return np.column_stack([np.bincount(row, self.factor[terms, k], n) for k in range(FACTORS)])

    def _raw(self, terms: np.ndarray, row: np.ndarray, sums: np.ndarray) -> np.ndarray:
        own = self.weight[terms] - 0.5 * (self.factor[terms] ** 2).sum(axis=1)
        return self.bias + np.bincount(row, own, len(sums)) + 0.5 * (sums**2).sum(axis=1)


def telling_terms(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms that go with a label more often than chance explains, given how many terms are frequent enough to tell.

    Most words are too rare to learn from; left in, they would let the model remember single documents.
    """
    met, toxic = _counts(rows, labels)
    return np.flatnonzero(_gain(met, toxic, labels) > np.log(max(2, np.count_nonzero(met >= 4))))


def telling_pairs(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms of pairs that, met together, tell more about the label than the better of the two alone.

    The surplus must exceed what chance explains, given how many pairs there
    are.  Only pairs that share enough documents of the rarer label can reach
    it, so all others are left after a look at those documents.  Copies count
    once, since they would make any of their words look like pairs.
    """
    first = _without_copies(rows)
    rows, labels = [rows[i] for i in first], np.asarray(labels)[first]
    if not 0 < labels.sum() < len(labels):
        return np.empty(0, np.int64)
    rare = labels == (labels.mean() <= 0.5)
    met, toxic = _counts(rows, labels)
    gain = _gain(met, toxic, labels)
    in_rare = np.bincount(np.concatenate([r for r, x in zip(rows, rare) if x]), minlength=BUCKETS)
    chance = 2 * np.log(max(2, np.count_nonzero(met >= 4)))
    least = max(4, int(np.ceil(chance / -np.log(rare.mean()))))
    terms = np.flatnonzero(in_rare >= least)
    column = np.full(BUCKETS, -1, np.int64)
    column[terms] = np.arange(len(terms))

    def presence(chosen: np.ndarray) -> np.ndarray:
        """One bit per term and document, 64 documents a number."""
        bits = np.zeros((len(terms), -(-len(chosen) // 64)), np.uint64)
        for at, i in enumerate(chosen):
            own = column[rows[i]]
            bits[own[own >= 0], at // 64] |= np.uint64(1 << at % 64)
        return bits

    few, rest = presence(np.flatnonzero(rare)), presence(np.flatnonzero(~rare))
    found = np.zeros(len(terms), bool)
    for i in range(len(terms) - 1):
        both_rare = np.bitwise_count(few[i + 1 :] & few[i]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(both_rare >= least)
        both_rare, near = both_rare[near], near + i + 1
        both = both_rare + np.bitwise_count(rest[near] & rest[i]).sum(axis=1, dtype=np.int64)
        surplus = _gain(both, both_rare, rare) - np.maximum(gain[terms[near]], gain[terms[i]])
        telling = near[surplus > chance]
        found[telling] = True
        found[i] |= len(telling) > 0
    return terms[found]


def _without_copies(rows: list[np.ndarray], same: int = 8) -> list[int]:
    """Rows whose ``same`` lowest and highest hashed terms are both new; near copies mostly agree in one of them."""
    seen, first = set(), []
    for i, terms in enumerate(rows):
        ends = {(0, terms[:same].tobytes()), (1, terms[-same:].tobytes())}
        if not ends & seen:
            first.append(i)
        seen |= ends
    return first


def _counts(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and toxic documents of every term."""
    flat = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    return np.bincount(flat, minlength=BUCKETS), np.bincount(flat, np.repeat(labels, [len(r) for r in rows]), BUCKETS)


def _gain(met: np.ndarray, marked: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much likelier the labels of ``met`` documents, ``marked`` of them 1, are at their own rate than at that of all."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(marked * np.log(marked / (met * share)))
        return gain + np.nan_to_num((met - marked) * np.log((met - marked) / (met * (1 - share))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
