"""Language identification by cross-parsing: the language that covers a text with the fewest known phrases wins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import session

#: Letters of labelled text per language that the phrases come from, and the part of one text that may be used.
LEARN_LETTERS, LEARN_PART = 60_000, 1_000
#: Texts are parsed in strips of this many letters, all strips of a batch at once.
STRIP = 256
#: Letters parsed together.
CHUNK_LETTERS = 8_000_000


def identify(docs: DataFrame) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, lang).

    Phrases are learned from rows with a language, a text and a doc_id whose
    crc32 modulo 5 is not 0: per language LEARN_LETTERS of them at most.  A text
    is then cut, from left to right, into the longest phrases that occur in a
    language's sample.  The cost is the number of phrases times the logarithm
    of the sample size, per letter.  All of a text is read.  Without any letter,
    or if no language could be learned, the answer is ``und`` with score 0.

    Returns doc_id, held_out, lang_pred, score (1 minus best cost over second best; 1 if there is one language).
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text", "lang")
    model = session(docs).sparkContext.broadcast(learn(rows.where("not held_out")))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum() // CHUNK_LETTERS
            for _, part in batch.groupby(size, sort=False):
                lang, score = model.value.classify(part["text"])
                yield pd.DataFrame({"doc_id": part["doc_id"], "held_out": part["held_out"], "lang_pred": lang, "score": score})

    return rows.select("doc_id", "held_out", "text").mapInPandas(
        predict, "doc_id long, held_out boolean, lang_pred string, score double"
    )


def learn(rows: DataFrame) -> Phrases:
    """Phrase automata of a bounded sample of ``rows`` (doc_id, text, lang), chosen by a hash of the id."""
    rows = rows.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    wanted = 4 * LEARN_LETTERS // LEARN_PART
    chance = F.lit(0.0)
    for lang, n in counts.items():
        chance = F.when(F.col("lang") == lang, F.lit(wanted / n)).otherwise(chance)
    drawn = rows.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0**-53) < chance)
    # From a hashed place on, because many texts open with the same headers.
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - LEARN_PART, F.lit(0)) + 1)
    part = F.substring("text", (place + 1).cast("int"), F.lit(LEARN_PART))
    sample = drawn.select("lang", "doc_id", part.alias("text")).toPandas()
    texts = {lang: " ".join(g.sort_values("doc_id")["text"]) for lang, g in sample.groupby("lang", sort=True)}
    return Phrases(texts)


class Phrases:
    """For each language, an automaton that follows any phrase of its sample letter by letter."""

    def __init__(self, texts: dict[str, str]) -> None:
        self.letters = _letter_table()
        coded = {lang: self._letters(text)[:LEARN_LETTERS] for lang, text in texts.items()}
        alphabet = np.unique(np.concatenate([*coded.values(), np.zeros(1, np.uint32)]))
        self.code = np.full(len(self.letters), len(alphabet), np.uint16)
        self.code[alphabet] = np.arange(len(alphabet))
        self.langs = list(coded)
        self.steps = [suffix_automaton(self.code[text].tolist(), len(alphabet) + 1) for text in coded.values()]
        self.bits = [np.log2(max(2, len(text))) for text in coded.values()]

    def _letters(self, text: str) -> np.ndarray:
        """Lower-case letters of a text; anything between two words becomes one 0."""
        found = self.letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        return found[(found > 0) | (np.append(found[1:], 0) > 0)]

    def classify(self, texts: pd.Series) -> tuple[list[str], np.ndarray]:
        """The cheapest language of each text, and by how much it is cheaper than the second."""
        coded = [self._letters(t or "") if isinstance(t, str) else np.empty(0, np.uint32) for t in texts]
        sizes = np.array([len(c) for c in coded])
        if not self.langs or not sizes.sum():
            return ["und"] * len(coded), np.zeros(len(coded))
        strips = -(-sizes // STRIP)
        owner = np.repeat(np.arange(len(coded)), strips)
        grid = np.full((strips.sum(), STRIP), -1, np.int32)
        inside = np.concatenate([np.arange(s) for s in sizes if s])
        starts = np.repeat(np.cumsum(strips) - strips, sizes)
        grid[starts + inside // STRIP, inside % STRIP] = self.code[np.concatenate(coded)]
        order = np.argsort((grid < 0).sum(axis=1), kind="stable")
        grid, owner = np.ascontiguousarray(grid[order].T), owner[order]
        live = (grid >= 0).sum(axis=1)
        cost = np.empty((len(self.langs), len(coded)))
        for k, (steps, bits) in enumerate(zip(self.steps, self.bits)):
            first = steps[0, np.arange(steps.width)]
            at, phrases = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for letters, n in zip(grid, live):
                to = steps[at[:n], letters[:n]]
                stop = to == 0
                phrases[:n] += stop
                at[:n] = np.where(stop, first[letters[:n]], to)
            cost[k] = np.bincount(owner, phrases, len(coded)) * bits / np.maximum(sizes, 1)
        best = cost.argmin(axis=0)
        ranked = np.sort(cost, axis=0)
        score = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else np.ones(len(coded))
        lettered = np.array([bool(c.any()) for c in coded])
        return [self.langs[b] if x else "und" for b, x in zip(best, lettered)], np.where(lettered, score, 0.0)


class Steps:
    """Transitions of an automaton; ``steps[state, letter]`` is the next state, 0 for none.

    Only transitions that exist take room: all states share one row of slots,
    in which each has an offset such that its letters fall on slots of its own.
    So the size follows the text, not the number of different letters.
    """

    def __init__(self, steps: list[dict[int, int]], width: int) -> None:
        self.width = width
        self.offset = np.zeros(len(steps), np.int32)
        taken = bytearray(4 * width + sum(map(len, steps)))
        at = size = 0
        for state in sorted((i for i, to in enumerate(steps) if len(to) > 1), key=lambda i: -len(steps[i])):
            letters = sorted(steps[state])
            if len(letters) != size:
                at, size = 0, len(letters)
            while True:
                at = taken.find(0, at + letters[0]) - letters[0]
                if at + 2 * width >= len(taken):
                    taken.extend(bytes(len(taken)))
                if at >= 0 and not any(taken[at + x] for x in letters):
                    break
                at += 1
            self.offset[state] = at
            for x in letters:
                taken[at + x] = 1
        single = [i for i, to in enumerate(steps) if len(to) == 1]
        taken.extend(bytes(len(single)))
        free = np.flatnonzero(np.frombuffer(taken, np.uint8)[width:] == 0)[: len(single)] + width
        self.offset[single] = free - np.array([next(iter(steps[i])) for i in single], np.int64)
        self.owner = np.full(self.offset.max() + width, -1, np.int32)
        self.target = np.zeros(len(self.owner), np.int32)
        for state, to in enumerate(steps):
            for letter, target in to.items():
                slot = self.offset[state] + letter
                self.owner[slot], self.target[slot] = state, target

    def __getitem__(self, key: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        state, letter = key
        slot = self.offset[state] + letter
        return np.where(self.owner[slot] == state, self.target[slot], 0)


def suffix_automaton(text: list[int], width: int) -> Steps:
    """The automaton that accepts every substring of ``text``.

    Letters are below ``width``; state 0 is the start, to which no transition leads.
    """
    link, length, step = [-1], [0], [{}]
    last = 0
    for letter in text:
        new = len(link)
        length.append(length[last] + 1)
        link.append(0)
        step.append({})
        p = last
        while p >= 0 and letter not in step[p]:
            step[p][letter] = new
            p = link[p]
        if p >= 0:
            q = step[p][letter]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(link)
                length.append(length[p] + 1)
                link.append(link[q])
                step.append(step[q].copy())
                while p >= 0 and step[p].get(letter) == q:
                    step[p][letter] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return Steps(step, width)


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table
