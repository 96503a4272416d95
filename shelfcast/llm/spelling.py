"""Spelling variants: frequent words one edit away from a far more frequent one.

One edit changes the counts of at most two letters, so the count vectors of two
near words have a squared distance of at most two.  The letters are dealt into
four classes, of which an edit leaves two untouched: near words share the counts
of at least one pair of classes.  Words are brought together by those, in tiles
of bounded size, and in a tile NumPy products of the count vectors of words of
equal or adjacent length give all distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import mix, stored

#: Letters of a word: ASCII ones and the range U+00C0 to U+00FF.
NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
#: Letters from frequent to rare, dealt in turn to the four classes so that each holds about as much of a word.
BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
#: Words compared with each other in one product; fuller tiles are split into blocks of this size.
TILE_WORDS = 2048

_COLUMNS = 32
_PAIRS = list(combinations(range(4), 2))


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The frequent words of ``docs`` (text), each with the word that it is probably a misspelling of.

    Words are runs of letters, with A-Z in lower case, of at least ``min_letters``
    letters and ``min_count`` occurrences in all texts.  Two words are near if one
    inserted, deleted or replaced letter turns one into the other.  A word's form
    is the most frequent word near it (of equals the first in code-point order),
    if that occurs at least ``ratio`` times as often.  A null text has no words;
    repeated rows count each time; other columns are not read.  No rows give no words.

    Returns word, form, root (the end of the chain of forms), n, n_near, form_n.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    words = stored(word_counts(docs, min_letters).where(F.col("n") >= min_count), "words")
    pairs = near_words(words.select("word"))
    ends = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).union(pairs.select("b", "a"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = (
        ends.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word").agg(best.alias("best"), F.count("*").alias("n_near"))
    )
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def word_counts(docs: DataFrame, min_letters: int) -> DataFrame:
    """How often each word of at least ``min_letters`` letters occurs: word, n."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.split(lower, NOT_LETTERS)).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))


def _roots(links: DataFrame) -> DataFrame:
    """The last word that forms lead to.  Each pass doubles the steps taken, and each step multiplies the count."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(links.join(further, "root", "left").select("word", "root", "next"), "roots")
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return links


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """All pairs of distinct ``words`` (word) that are one edit apart, once each: a, b.

    ``tile_words`` bounds the memory of a task and changes no result.
    """
    keyed = stored(words.mapInArrow(_keys, "word string, key long"), "letters")
    tiles = max(1, 2 * keyed.count() // tile_words)
    keyed = keyed.withColumn("tile", F.pmod("key", F.lit(tiles)))
    sizes = keyed.groupBy("tile").agg(F.ceil(F.count("*") / tile_words).cast("int").alias("blocks"))
    # A tile of several blocks compares each two of them, so a word goes once to every other block.
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    spread = keyed.join(sizes, "tile").withColumn("own", own).withColumn("other", F.explode(_upto("blocks")))
    groups = spread.select(
        "tile", "word", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own"
    )
    return groups.groupBy("tile", "low", "high").applyInArrow(_near, "a string, b string").distinct()


def _upto(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


# ---------------------------------------------------------------- inside a task


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Letters per word, from code points (words x length): one column for each of a-z, six shared by the others.

    Letters that share a column can only make a distance smaller.
    """
    columns = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % 6)
    at = np.arange(len(codes))[:, None] * _COLUMNS + columns
    return np.bincount(at.ravel(), minlength=len(codes) * _COLUMNS).reshape(-1, _COLUMNS)


def _code_points(words: list[str], length: int) -> np.ndarray:
    """Words of one length as a table of code points."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length).astype(np.int64)


def _by_length(words: list[str]) -> dict[int, list[str]]:
    out: dict[int, list[str]] = {}
    for word in words:
        out.setdefault(len(word), []).append(word)
    return out


def _class_weights() -> np.ndarray:
    """For each pair of letter classes, random odd weights of its letters; other letters weigh nothing."""
    order = {ord(c) - 97: k for k, c in enumerate(BY_FREQUENCY)}
    of_class = np.array([order.get(c, c) % 4 for c in range(_COLUMNS)])
    weights = mix(np.arange(1, _COLUMNS + 1, dtype=np.uint64)) | np.uint64(1)
    return np.array([np.where(np.isin(of_class, pair), weights, np.uint64(0)) for pair in _PAIRS]).T


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Six keys per word, one for the letters of each pair of classes."""
    weights, salts = _class_weights(), mix(np.arange(101, 101 + len(_PAIRS), dtype=np.uint64))
    for batch in batches:
        for length, words in _by_length(batch.column(0).to_pylist()).items():
            sums = letter_counts(_code_points(words, length)).astype(np.uint64) @ weights
            keys = mix(sums + salts).view(np.int64)
            repeated = pa.array(words, pa.string()).take(pa.array(np.repeat(np.arange(len(words)), len(_PAIRS))))
            yield pa.record_batch([repeated, pa.array(keys.ravel())], ["word", "key"])


def _near(rows: pa.Table) -> pa.Table:
    """The near words of a tile or of two of its blocks, by the distances of their letter counts."""
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    words, own = rows["word"].to_pylist(), rows["own"].to_pylist()
    left = _by_length(sorted({w for w, o in zip(words, own) if o == low}))
    right = left if low == high else _by_length(sorted({w for w, o in zip(words, own) if o == high}))
    codes: dict[tuple[int, int], np.ndarray] = {}
    found: list[tuple[str, str]] = []
    for side, table in ((0, left), (1, right)):
        codes |= {(side, n): _code_points(w, n) for n, w in table.items()}
    for n in left:
        for m in (n, n + 1) if low == high else (n - 1, n, n + 1):
            if m in right:
                for i, j in zip(*_one_edit(codes[0, n], codes[1, m])):
                    if low != high or n != m or i < j:
                        found.append((left[n][i], right[m][j]))
    pairs = [(min(p), max(p)) for p in found]
    return pa.table([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], ["a", "b"])


def _one_edit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``x`` and ``y`` (code points, words of one length each) of words one edit apart."""
    a, b = letter_counts(x).astype(np.float32), letter_counts(y).astype(np.float32)
    squared = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    i, j = np.nonzero(squared <= 2)
    short, long = (x[i], y[j]) if x.shape[1] <= y.shape[1] else (y[j], x[i])
    n = short.shape[1]
    if long.shape[1] == n:
        fits = (short != long).sum(1) == 1
    else:
        before = np.logical_and.accumulate(short == long[:, :n], axis=1).sum(1)
        after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
        fits = before + after >= n
    return i[fits], j[fits]
