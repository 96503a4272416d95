"""Passages that repeat across documents, found by MinHash banding of content-defined paragraphs.

A repeated passage may start and end anywhere in a line.  So texts are not cut
at line breaks but at words whose hash is the smallest around: inside a repeated
passage the cuts, and with them the paragraphs, are the same everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import mix, session, stored, with_keys
from shelfcast.llm.near_dedup import bucket_components

#: A cut is made where a word's hash is the smallest of this many words on either side; paragraphs have twice as many on average.
REACH = 6
#: Words per shingle, similarity in percent that paragraphs need, and the chance to miss such a pair.
SHINGLE, PERCENT, MISS = 5, 80, 0.01

_UNITS = "doc_id long, doc long, start int, n_words int, before int, after int, key long"


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Where in ``docs`` (doc_id, text) passages stand that other places repeat.

    Paragraphs are linked if their sets of five-word shingles (A-Z lower-cased)
    have a similarity of at least 0.8, and linked ones form components.  The
    first occurrence of a component, by doc_id and place, stays; the others are
    to be removed.  Both grow word by word as far as their texts agree, up to
    the next repeated paragraph.  Neighbouring paragraphs with the same fate are one passage.
    A passage is found if it contains a whole paragraph: those of over 50 words
    nearly always do, those under REACH words never.  What repeats only within
    one document doesn't count, nor do rows that share their doc_id.  Null and
    empty texts have no passages, and a null doc_id ranks last.

    Returns doc_id, start (words before it), n_words, component (of its first paragraph) and removed.
    """
    session(docs)
    bands = tune_bands(PERCENT / 100, MISS)
    units = stored(paragraphs(docs, bands), "paragraphs")
    labels = stored(_near_classes(docs, units), "paragraph-links")
    repeated = units.groupBy("key").count().where("count > 1").select("key")
    classes = labels.unionByName(repeated.join(labels, "key", "left_anti").withColumn("component", F.col("key")))
    found = stored(units.drop("marks").withColumn("row", F.monotonically_increasing_id()).join(classes, "key").drop("key"), "repeats")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "start", "row")
    ends = found.groupBy("component").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    heads = ends.where("not first.doc_id <=> last.doc_id").select("component", F.col("first.row").alias("head"))
    marked = found.join(heads, "component").withColumn("removed", F.col("row") != F.col("head"))
    order = Window.partitionBy("doc").orderBy("start", "removed", "row")
    # Equal rows are one document, whose paragraphs count once.
    marked = marked.withColumn("again", F.coalesce(F.lag("start").over(order) == F.col("start"), F.lit(False))).where("not again")
    marked = marked.withColumn("end", F.col("start") + F.col("n_words"))
    marked = stored(
        marked.withColumn("floor", F.lag("end").over(order)).withColumn("ceiling", F.lead("start").over(order)).drop("again"),
        "marked",
    )
    grown = marked.join(_growth(docs, marked), "row", "left")
    grown = grown.withColumn("low", F.greatest(F.expr("start - coalesce(left, 0)"), "floor"))
    grown = grown.withColumn("high", F.least(F.expr("end + coalesce(right, 0)"), "ceiling"))
    # Where both neighbours grow over the same words, the first has them.
    grown = grown.withColumn("low", F.greatest("low", F.lag("high").over(order)))
    new = F.coalesce((F.lag("high").over(order) != F.col("low")) | (F.lag("removed").over(order) != F.col("removed")), F.lit(True))
    runs = grown.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order))
    return runs.groupBy("doc", "run").agg(
        F.first("doc_id").alias("doc_id"),
        F.min("low").alias("start"),
        (F.max("high") - F.min("low")).alias("n_words"),
        F.min_by("component", "start").alias("component"),
        F.first("removed").alias("removed"),
    ).drop("doc", "run")


def _growth(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """row, left, right: by how many words repeated paragraphs grow until they differ from the first occurrence.

    The first occurrence grows as far as any other does.  Components whose
    paragraphs all have repeated neighbours on both sides have nowhere to grow.
    """
    edge = marked.where("floor is null or floor < start or ceiling is null or ceiling > end")
    edge = stored(edge.select("component").distinct(), "open-components")
    spot = F.struct("row", "head", "component", "start", "end", "before", "after")
    spots = stored(with_keys(marked, edge, "component").groupBy("doc").agg(F.collect_list(spot).alias("spots")), "spots")
    around = stored(surroundings(_texts(docs).join(spots, "doc")), "surroundings")
    first = around.where("row = head").select("component", F.col("left").alias("x"), F.col("right").alias("y"), F.col("n").alias("m"))
    both = around.where("row != head").join(first, "component").select(
        "row", "head", "n", "m",
        _agree("left", "x").alias("left"), _agree("right", "y").alias("right"),
        _agree("slice(left, n + 1, size(left))", "slice(x, m + 1, size(x))").alias("near_left"),
        _agree("slice(right, n + 1, size(right))", "slice(y, m + 1, size(y))").alias("near_right"),
    )
    both = stored(both, "growth")
    # Similar paragraphs may begin alike and end at different words.  So they are compared from their far
    # ends on, and only if they differ inside from their near ends.
    sides = [f"if({side} >= least(n, m), greatest({side} - {{0}}, 0), near_{side}) as {side}" for side in ("left", "right")]
    grown = [both.selectExpr(f"{row} as row", *(side.format(size) for side in sides)) for row, size in (("row", "n"), ("head", "m"))]
    return grown[0].union(grown[1]).groupBy("row").agg(F.max("left").alias("left"), F.max("right").alias("right"))


def _agree(a: str, b: str) -> Column:
    """How many elements two arrays have in common from their beginning on."""
    return F.expr(f"cast(array_position(array_append(zip_with({a}, {b}, (x, y) -> x <=> y), false), false) - 1 as int)")


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, doc (equal for equal rows) and the text as bytes."""
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("binary")
    return docs.select(doc_id.alias("doc_id"), F.xxhash64(doc_id, text).alias("doc"), text.alias("text"))


def surroundings(texts: DataFrame) -> DataFrame:
    """Hashes of the words of each of the ``spots`` of ``texts`` and those before it (backwards) or after it."""

    def hashes(words: list[bytes]) -> list[int]:
        return [xxhash.xxh3_64_intdigest(w) >> 33 for w in words]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spots in zip(batch.column("text"), batch.column("spots")):
                words, spots = text.as_py().lower().split(), spots.as_py()
                yield pa.record_batch({
                    "row": pa.array([s["row"] for s in spots], pa.int64()),
                    "head": pa.array([s["head"] for s in spots], pa.int64()),
                    "component": pa.array([s["component"] for s in spots], pa.int64()),
                    "n": pa.array([s["end"] - s["start"] for s in spots], pa.int32()),
                    "left": pa.array([hashes(words[s["start"] - s["before"] : s["end"]][::-1]) for s in spots], pa.list_(pa.int32())),
                    "right": pa.array([hashes(words[s["start"] : s["end"] + s["after"]]) for s in spots], pa.list_(pa.int32())),
                })

    schema = "row long, head long, component long, n int, left array<int>, right array<int>"
    return texts.select("text", "spots").mapInArrow(look, schema)


def tune_bands(similarity: float, miss: float) -> int:
    """Bands of one coordinate each that let two paragraphs of that similarity miss each other this rarely."""
    return ceil(log(miss) / log(1 - similarity))


def _near_classes(docs: DataFrame, units: DataFrame) -> DataFrame:
    """key, component of paragraphs that are linked with a different one, compared like whole documents."""
    meets = units.select(F.col("key").alias("rep"), F.explode("marks").alias("bucket"))
    sizes = meets.groupBy("bucket").agg(F.min("rep").alias("low"), F.max("rep").alias("high"), F.count("*").alias("n"))
    sizes = stored(sizes.where("low < high").select("bucket", "n"), "paragraph-buckets")
    members = stored(with_keys(meets, sizes.select("bucket"), "bucket").distinct().join(sizes, "bucket"), "paragraph-members")
    keys = stored(members.select(F.col("rep").alias("key")).distinct(), "paragraph-keys")
    sets = with_keys(paragraphs(docs, 0), keys, "key").groupBy(F.col("key").alias("rep")).agg(F.array_distinct(F.max("marks")).alias("shingles"))
    linked = bucket_components(members, stored(sets, "paragraph-sets"), PERCENT)
    return linked.select(F.col("rep").alias("key"), F.col("component_id").alias("component"))


def paragraphs(docs: DataFrame, bands: int) -> DataFrame:
    """The paragraphs of each text: their place, a key of their words, and as marks a MinHash per band.

    Without bands, the marks are the hashes of the paragraph's shingles.  A repeated passage whose last whole
    paragraph this is ends at most ``after`` words behind it, and likewise ``before``: up to the next cut, which
    is one in every copy unless it stands within REACH words of the passage's end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, doc, text in zip(*batch.columns):
                text = text.as_py() or b""
                starts, sizes, shingles, counts = cut_text(text)
                if not len(starts):
                    continue
                firsts = np.cumsum(counts) - counts
                if bands:
                    seeds = (np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
                    marks = np.minimum.reduceat(mix(shingles + seeds), firsts, axis=1).T ^ seeds.T
                    offsets = np.arange(len(starts) + 1) * bands
                else:
                    marks, offsets = shingles, np.append(firsts, len(shingles))
                before = np.append(starts[0], np.minimum(sizes[:-1] + REACH, starts[1:]))
                after = np.append(sizes[1:] + REACH + 2, len(text))
                yield pa.record_batch({
                    "doc_id": pa.array([doc_id.as_py()] * len(starts), pa.int64()),
                    "doc": pa.array([doc.as_py()] * len(starts), pa.int64()),
                    "start": pa.array(starts, pa.int32()),
                    "n_words": pa.array(sizes, pa.int32()),
                    "before": pa.array(before, pa.int32()),
                    "after": pa.array(after, pa.int32()),
                    "key": np.add.reduceat(mix(shingles), firsts).view(np.int64),
                    "marks": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.ascontiguousarray(marks).ravel().view(np.int64)),
                })

    return _texts(docs).mapInArrow(cut, _UNITS + ", marks array<long>")


def cut_text(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and size in words of each paragraph, the hashes of all their shingles, and how many each has.

    What stands before the first and after the last cut is no paragraph: its other end lies outside the text.
    A text that is shorter than a shingle between two cuts is none either.
    """
    words = text.lower().split()
    none = np.empty(0, np.int64)
    if len(words) < 2 * REACH + 2:
        return none, none, none.view(np.uint64), none
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    # The hash of a word and its successor: frequent words alone would set the cuts.
    pair = mix(h[:-1] * np.uint64(3) + h[1:])
    around = np.lib.stride_tricks.sliding_window_view(pair, 2 * REACH + 1)
    cuts = np.flatnonzero(around.argmin(axis=1) == REACH) + REACH
    starts, sizes = cuts[:-1], np.diff(cuts)
    if not len(starts):
        return none, none, none.view(np.uint64), none
    shingles = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + h[k : k + len(shingles)]
    counts = sizes - SHINGLE + 1
    inside = np.concatenate([np.arange(s, s + n) for s, n in zip(starts, counts)])
    return starts, sizes, mix(shingles[inside]), counts
