"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

1. A map over the texts turns each into the set of its word shingles and a
   sketch.  Texts with the same set form a class; one row stands for it.
2. Classes that agree on all coordinates of a band meet in a bucket.  In each
   bucket everyone is compared with the member that meets most others, on full
   shingle sets.  Links give components.
3. Buckets that still hold several components are compared completely, in
   blocks of bounded size, again on full sets.  So every link between colliding
   classes is either confirmed, refuted, or inside a component already.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import mix, session, shingle_hashes, stored, with_keys
from shelfcast.llm.components import components

#: Coordinates per band, and the chance that two sets of just the asked similarity miss each other in all bands.
ROWS, MISS = 7, 1e-6
#: Shingles (8 bytes each) that one block of a bucket may hold, and that a task gathers.
BLOCK_SHINGLES, TASK_SHINGLES = 500_000, 1_000_000
#: Text bytes sketched together.
CHUNK_BYTES = 2_000_000
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its component of near-duplicates.

    Two documents are linked if their sets of ``width``-word shingles (A-Z
    lower-cased; a shorter text is one shingle) have a Jaccard similarity of at
    least ``percent``.  Texts without a word have an empty set and no links.
    Rows that share a doc_id count as one document, compared by one of their
    texts.  A row without doc_id takes
    the component of the documents with its very set, or null.  Other columns
    are not read.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable), kept (doc_id = component_id).
    """
    session(docs)
    rows = stored(sketches(docs, width, bands_for(percent)), "sketches")
    full = rows.where("n_shingles > 0")
    classes = stored(full.groupBy("set_key").agg(F.min("doc_id").alias("rep")).where("rep is not null"), "classes")
    heads = full.join(classes.withColumnRenamed("rep", "doc_id"), ["set_key", "doc_id"])
    labels = class_components(heads.select(F.col("doc_id").alias("rep"), "bands"), docs, percent, width)
    out = rows.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").join(labels, "rep", "left")
    component = F.coalesce("component_id", "rep", "doc_id")
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def bands_for(percent: int) -> int:
    """Bands that sets of this similarity need: 36 for 85 percent, 59 for 80."""
    return ceil(log(MISS) / log(1 - (min(percent, 99) / 100) ** ROWS))


def class_components(heads: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Components (rep, component_id) of ``heads`` (rep, bands); classes without a link may be missing."""
    meets = heads.select("rep", F.explode("bands").alias("bucket"))
    sizes = stored(meets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = stored(meets.join(sizes, "bucket"), "members")
    ids = stored(members.select(F.col("rep").alias("doc_id")).distinct(), "candidates")
    sets = stored(shingle_sets(with_keys(docs.select("doc_id", "text"), ids, "doc_id"), width), "sets")
    return bucket_components(members, sets, percent)


def bucket_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (rep, component_id) of sets (rep, shingles) that reach the similarity and share a bucket.

    ``members`` (stored) has bucket, rep and n, the size of the bucket.  Sets without a link may be missing.
    """
    known = members.groupBy("rep").agg(F.sum("n").alias("met"))
    ranked = members.join(known, "rep")
    hubs = ranked.groupBy("bucket").agg((-F.max(F.struct("met", (-F.col("rep")).alias("minus_rep")))["minus_rep"]).alias("hub"))
    ranked = stored(members.join(hubs, "bucket"), "hubs")
    pairs = ranked.where("rep != hub").select(F.greatest("rep", "hub").alias("a"), F.least("rep", "hub").alias("b"))
    first = stored(components(_similar(pairs.distinct(), sets, percent)), "components")

    rest = ranked.where("rep != hub").join(first.withColumnRenamed("node", "rep"), "rep", "left")
    rest = rest.select("bucket", "rep", F.coalesce("component", "rep").alias("component"))
    links = stored(_blocks(rest, sets, percent), "late-links")
    if links.isEmpty():
        return first.select(F.col("node").alias("rep"), F.col("component").alias("component_id"))
    second = components(links)
    late = second.join(first, "node", "left_anti").select("node", F.col("node").alias("component"))
    return (
        first.unionByName(late)
        .join(second.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left")
        .select(F.col("node").alias("rep"), F.coalesce("joined", "component").alias("component_id"))
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    both = pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("y")), "b")
    both = both.select("a", "b", (F.size("x") + F.size("y")).alias("n"), F.size(F.array_intersect("x", "y")).alias("s"))
    return both.where(F.expr(f"100L * s >= {percent}L * (n - s)")).select("a", "b")


def _blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components inside each bucket, by comparing all of its members.

    A bucket of more than BLOCK_SHINGLES is cut into blocks, and each pair of blocks is a piece of work of its own.
    """
    sizes = sets.select("rep", F.size("shingles").alias("weight"))
    open_ = (
        members.join(sizes, "rep").groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("weight").alias("weight"))
        .where("low < high").select("bucket", F.expr(f"cast(ceil(weight / {BLOCK_SHINGLES}) as int)").alias("blocks"), "weight")
    )
    open_ = stored(open_, "open-buckets")
    total = open_.agg(F.sum(F.col("weight") * F.col("blocks"))).first()[0] or 0
    tasks = max(1, total // TASK_SHINGLES)
    work = (
        members.join(open_, "bucket")
        .withColumn("own", F.expr("pmod(xxhash64(rep), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("rep", "component", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("work"))
        .join(sets, "rep")
        .withColumn("task", F.expr(f"pmod(work, {tasks})"))
    )

    def compare(rows: pa.Table) -> pa.Table:
        frame = rows.to_pandas().sort_values(["work", "rep"], kind="stable")
        found = [linked(g["rep"].to_numpy(), g["component"].to_numpy(), g["shingles"], percent)
                 for _, g in frame.groupby("work", sort=False) if len(g) > 1]
        pairs = [p for f in found for p in f]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    return work.groupBy("task").applyInArrow(compare, "a long, b long").distinct()


def linked(reps: np.ndarray, component: np.ndarray, sets: pd.Series, percent: int) -> list[tuple[int, int]]:
    """Links that join different components of one block, as pairs of component labels.

    Shared shingles are counted with an inverted list.  Pairs inside a component, also one that a link
    has just made, need no further link.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(list(sets)), return_inverse=True)
    order = np.argsort(tokens, kind="stable")
    holder = np.repeat(np.arange(len(reps)), sizes)[order]
    starts = np.searchsorted(tokens[order], np.arange(tokens.max() + 2))
    ends = np.cumsum(sizes)
    component, found = component.copy(), []
    for i in range(len(reps) - 1):
        if (component == component[i]).all():
            continue
        own = tokens[ends[i] - sizes[i] : ends[i]]
        shared = np.bincount(np.concatenate([holder[starts[t] : starts[t + 1]] for t in own]), minlength=len(reps))
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        for other in np.unique(component[near]):
            if other != component[i]:
                low, high = sorted((int(other), int(component[i])))
                found.append((high, low))
                component[(component == high)] = low
    return found


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """rep, shingles: the distinct shingle hashes of each document; repeated ids once."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _chunks(batch):
                yield pa.record_batch({
                    "rep": ids,
                    "shingles": pa.array([shingle_hashes(t, width).view(np.int64) for t in texts], pa.list_(pa.int64())),
                })

    binary = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return binary.mapInArrow(sets, "rep long, shingles array<long>").groupBy("rep").agg(F.max("shingles").alias("shingles"))


def sketches(docs: DataFrame, width: int, bands: int, rows: int = ROWS) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets, null for empty ones) and bands of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _chunks(batch):
                sets = [shingle_hashes(t, width) for t in texts]
                keys = band_keys(fast_similarity_sketch(sets, bands * rows), bands).view(np.int64)
                yield pa.record_batch({
                    "doc_id": ids,
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array([k if len(s) else None for k, s in zip(keys, sets)], pa.list_(pa.int64())),
                })

    binary = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return binary.mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list]]:
    """Ids and texts of a batch, cut so that a chunk has about CHUNK_BYTES of text."""
    ids, texts = batch.column(0), batch.column(1)
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    if not len(total):
        return
    cuts = [0, *np.flatnonzero(np.diff(total // CHUNK_BYTES) > 0) + 1, len(total)]
    for a, b in zip(cuts, cuts[1:]):
        yield ids.slice(a, b - a), texts.slice(a, b - a).to_pylist()


def fast_similarity_sketch(sets: list[np.ndarray], t: int) -> np.ndarray:
    """``t`` coordinates per set; two sets agree on one with their Jaccard similarity as the chance.

    In round i every element falls into a hashed bin with the value i plus a
    hashed fraction, and each bin keeps its smallest value.  Rounds t to 2t-1
    put all elements into bin i - t, so every bin gets filled.  A set is done
    after the first round that leaves no bin empty.  Empty sets stay empty.
    """
    sketch = np.full((len(sets), t), EMPTY, np.uint64)
    active = np.flatnonzero([len(s) for s in sets])
    for i in range(2 * t):
        if not len(active):
            break
        h = mix(np.concatenate([sets[k] for k in active]) + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64))
        row = np.repeat(active, [len(sets[k]) for k in active])
        if i < t:
            bins = ((h >> np.uint64(40)) * np.uint64(t) >> np.uint64(24)).astype(np.int64)
        else:
            bins = np.int64(i - t)
        np.minimum.at(sketch.reshape(-1), row * t + bins, (np.uint64(i) << np.uint64(40)) | (h & np.uint64(0xFFFFFFFFFF)))
        active = active[(sketch[active] == EMPTY).any(axis=1)]
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of coordinates; keys of different bands differ."""
    parts = sketch.reshape(len(sketch), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys
