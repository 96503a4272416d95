"""A hash tree over the rows of a dataset, and a proof for every row.

Rows are leaves of one binary tree per group (a language, say), and the roots of
the groups are leaves of a tree on top.  Leaves are handled in chunks.  A chunk
works out which tree nodes its rows need but can't derive from each other,
fetches those once, derives the nodes in between, and writes each row's proof.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import stored

#: A chunk holds up to 2 ** CHUNK_LEVELS leaves, so its tree is that many levels high.
CHUNK_LEVELS = 12

_BELOW_ROOT = "shiftleft(1L, level) < width"
_NODES = "tree long, width long, level int, place long, digest string"
_PROOFS = ("doc_id long, leaf string, subroot string, root string, proof array<string>, "
           "folded_root string, verified boolean")


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over fields, each as its UTF-8 length, a colon and its value, or as ``-`` if null."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def audit(
    docs: DataFrame, leaf: Column, received: Column | None = None, group: str = "lang", chunk_levels: int = CHUNK_LEVELS
) -> DataFrame:
    """A proof for every row of ``docs`` (doc_id and the ``group`` column), and whether the row received passes it.

    ``leaf`` is the digest that enters the tree, ``received`` that of the row as
    it arrived (by default the same).  Leaves of a group stand by doc_id, null
    first, then by digest, so repeated rows are leaves of their own and the order
    of input rows doesn't matter.  Groups stand bytewise, null first.  Of each two
    neighbours the joined digests are hashed to a parent; a last one alone is
    hashed by itself.  ``chunk_levels`` changes no result.  No rows give no rows.

    Returns doc_id, leaf, subroot (of the group), root, proof (the siblings from
    the leaf up), folded_root (from ``received`` and the proof), verified.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(group).alias("member"), leaf.alias("leaf"),
        (leaf if received is None else received).alias("received"),
    )
    rows = _numbered(rows, ["member", "doc_id", "leaf"])
    groups = _numbered(rows.groupBy("member").agg(F.min("row").alias("start"), F.count("*").alias("width")), ["member"])
    groups = groups.select(F.col("member").alias("group"), "start", "width", (F.col("row") + 1).alias("tree"))
    n_groups, widest = groups.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    leaves = rows.join(groups, F.col("member").eqNullSafe(F.col("group"))).select(
        "tree", "width", (F.col("row") - F.col("start")).alias("place"), "doc_id", "leaf", "received"
    ).withColumn("chunk", F.shiftright("place", chunk_levels))
    chunks = leaves.groupBy("tree", "chunk")

    summary = stored(chunks.applyInArrow(lambda t: _summary(t, n_groups, chunk_levels), "chunk long, owner long, " + _NODES), "chunks")
    tops = summary.where("digest is not null").select("tree", "width", "level", "place", "digest")
    nodes = _grown(tops, chunk_levels, height(widest), chunk_levels)
    subroots = nodes.where(~F.expr(_BELOW_ROOT)).select(
        F.lit(0).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("width"),
        F.lit(0).alias("level"), (F.col("tree") - 1).alias("place"), "digest",
    )
    nodes = nodes.unionByName(_grown(subroots, 0, height(n_groups), chunk_levels))
    needed = summary.where("digest is null").select("owner", "chunk", "tree", "level", "place")
    fetched = needed.join(nodes.drop("width"), ["tree", "level", "place"])

    def prove(own: pa.Table, found: pa.Table) -> pa.Table:
        return _proofs(own, found, n_groups)

    return chunks.cogroup(fetched.groupBy("owner", "chunk")).applyInArrow(prove, _PROOFS)


def _numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` stored in this order, with its row number (from 0) as ``row``; no task holds more than its part."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed, "ordered").withColumn("part", F.shiftright("at", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    row = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), "part").withColumn("row", row).drop("part", "at", "before")


def _grown(nodes: DataFrame, lowest: int, highest: int, step: int) -> DataFrame:
    """``nodes`` with all nodes above them, up to level ``highest``; those at ``lowest`` are complete."""
    levels = [nodes]
    for level in range(lowest, highest, step):
        unfinished = levels[-1].where((F.col("level") == level) & F.expr(_BELOW_ROOT))
        neighbours = unfinished.groupBy("tree", F.shiftright("place", step))
        levels.append(stored(neighbours.applyInArrow(lambda t: _above(t, step), _NODES), "nodes"))
    return reduce(DataFrame.unionByName, levels)


# ---------------------------------------------------------------- inside a task


def digest_of(children: Iterable[str]) -> str:
    """The digest of a node: that of its children's digests, joined as hexadecimal text."""
    return sha256("".join(children).encode()).hexdigest()


def height(width: int) -> int:
    """Levels above the leaves of a tree of ``width`` leaves."""
    return max(0, width - 1).bit_length()


def missing(places: Iterable[int], width: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, place) that give the root together with the leaves at ``places``."""
    known, out = set(places), []
    for level in range(height(width)):
        last = (width - 1) >> level
        out += [(level, p ^ 1) for p in sorted(known) if p ^ 1 not in known and p ^ 1 <= last]
        known = {p >> 1 for p in known}
    return out


def derived(leaves: dict[int, str], fetched: dict[tuple[int, int], str], width: int) -> list[dict[int, str]]:
    """All nodes on and beside the paths from ``leaves`` to the root, by level and place."""
    levels = [dict(leaves)]
    for level in range(height(width) + 1):
        nodes = levels[level]
        nodes.update({p: d for (at, p), d in fetched.items() if at == level})
        if level < height(width):
            above = {}
            for p in nodes:
                if p >> 1 not in above:
                    left = p & ~1
                    above[p >> 1] = digest_of([nodes[left], nodes[left + 1]] if left + 1 in nodes else [nodes[left]])
            levels.append(above)
    return levels


def siblings(levels: list[dict[int, str]], place: int) -> list[tuple[str | None, bool]]:
    """What stands beside the path from a leaf to the root, if anything, and whether it stands on the left."""
    return [(nodes.get((place >> level) ^ 1), bool(place >> level & 1)) for level, nodes in enumerate(levels[:-1])]


def folded(digest: str, path: list[tuple[str | None, bool]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for other, left in path:
        digest = digest_of([digest] if other is None else [other, digest] if left else [digest, other])
    return digest


def _summary(rows: pa.Table, n_groups: int, step: int) -> pa.Table:
    """The top node of a chunk of leaves, and the nodes that the chunk has to fetch (without a digest)."""
    tree, width, chunk = (rows[c][0].as_py() for c in ("tree", "width", "chunk"))
    leaves = dict(zip(rows["place"].to_pylist(), rows["leaf"].to_pylist()))
    nodes = [leaves[p] for p in sorted(leaves)]
    top = min(step, height(width))
    for _ in range(top):
        nodes = [digest_of(nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    out = [(chunk, tree, tree, width, top, chunk, nodes[0])]
    out += [(chunk, tree, tree, width, level, place, None) for level, place in missing(leaves, width)]
    out += [(chunk, tree, 0, n_groups, level, place, None) for level, place in missing([tree - 1], n_groups)]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
    names = ["chunk", "owner", "tree", "width", "level", "place", "digest"]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _above(nodes: pa.Table, step: int) -> pa.Table:
    """The nodes up to ``step`` levels above neighbours of one level."""
    tree, width, level = (nodes[c][0].as_py() for c in ("tree", "width", "level"))
    own = dict(zip(nodes["place"].to_pylist(), nodes["digest"].to_pylist()))
    first, row = min(own), [own[p] for p in sorted(own)]
    out = []
    for up in range(level + 1, min(level + step, height(width)) + 1):
        row, first = [digest_of(row[k : k + 2]) for k in range(0, len(row), 2)], first >> 1
        out += [(tree, width, up, first + k, digest) for k, digest in enumerate(row)]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], ["tree", "width", "level", "place", "digest"])


def _proofs(rows: pa.Table, found: pa.Table, n_groups: int) -> pa.Table:
    """The proofs of a chunk of leaves, from its own digests and the nodes that it fetched."""
    tree, width = rows["tree"][0].as_py(), rows["width"][0].as_py()
    fetched: dict[bool, dict] = {True: {}, False: {}}
    for of, level, place, digest in zip(*(found[c].to_pylist() for c in ("tree", "level", "place", "digest"))):
        fetched[of == 0][level, place] = digest
    places, leaves = rows["place"].to_pylist(), rows["leaf"].to_pylist()
    levels = derived(dict(zip(places, leaves)), fetched[False], width)
    subroot = levels[-1][0]
    top = derived({tree - 1: subroot}, fetched[True], n_groups)
    root, beyond = top[-1][0], siblings(top, tree - 1)
    proofs, roots = [], []
    for place, received in zip(places, rows["received"].to_pylist()):
        path = siblings(levels, place) + beyond
        proofs.append([other for other, _ in path if other is not None])
        roots.append(folded(received, path))
    n = len(places)
    columns = [rows["doc_id"].combine_chunks(), pa.array(leaves, pa.string()), pa.array([subroot] * n), pa.array([root] * n),
               pa.array(proofs, pa.list_(pa.string())), pa.array(roots, pa.string()), pa.array([r == root for r in roots])]
    names = ["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
    return pa.table(columns, names)
