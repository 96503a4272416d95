"""Growing boosted trees on packed rows.

A fit reads its rows some hundred times.  So each input is turned into a bin
number once, and a row of the packed table holds thousands of rows of the fit
as bytes, input by input.  In a pass each task adds up its rows by tree node,
input and bin; only these sums leave it, and they decide the next splits of all
nodes.  Inputs with few bins are counted together, as digits of one number.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.trees import Trees
from shelfcast.sources.sinks import scratch_table

#: The fewest rows worth a task of their own, those from which a core gets a further task, and those packed together.
ROWS_PER_TASK = 250_000
ROWS_PER_CORE = 2_000_000
ROWS_AT_ONCE = 50_000
#: Bin edges are found from every n-th value in order.
EDGE_STEP = 20
#: The most values that inputs counted together may form.
JOINT_BINS = 4096
#: The cut of a node that isn't split: all its rows go left.
NO_SPLIT = 255
#: Leaf quantiles are read from counts over a grid that is even near zero and logarithmic further out.
GRID_UNIT, GRID_STEP, GRID_HALF = 0.01, 0.02, 1600


class Level(NamedTuple):
    """The splits of one level of a tree: rows with a bin above ``cut`` go right."""

    feature: np.ndarray
    cut: np.ndarray


class GrownTree(NamedTuple):
    levels: list[Level]
    means: np.ndarray
    gains: np.ndarray


def node_of(codes: np.ndarray, levels: Sequence[Level]) -> np.ndarray:
    """The node below ``levels`` that each row reaches, counted from the left."""
    node = np.zeros(len(codes), np.uint8 if len(levels) < 8 else np.intp)
    for feature, cut in levels:
        right = np.zeros(len(codes), bool)
        for k, (f, c) in enumerate(zip(feature.tolist(), cut.tolist())):  # plain numbers keep the comparisons in bytes
            if c != NO_SPLIT:
                right |= (node == k) & (codes[:, f] > c)
        node = 2 * node + right
    return node


class PackedRows:
    """Rows of a fit with what the trees so far leave unexplained, one value per output in ``left``.

    ``rows`` is read twice, so it should be a stored table.
    """

    def __init__(self, rows: DataFrame, inputs: Sequence[Column], left: Sequence[Column], held: Column, max_bins: int, stored_every: int = 10):
        self.inputs, self.outputs, self.bins, self.stored_every, self.steps = len(inputs), len(left), max_bins, stored_every, 0
        values = [c.cast("double").alias(f"x{i}") for i, c in enumerate(inputs)]
        self._before: list[DataFrame] = []
        self._left = [f"left{k}" for k in range(len(left))]
        self._schema = ", ".join(["codes binary", *(f"{name} binary" for name in self._left), "held boolean"])
        self.edges, count = self._bin_edges(rows.where(~held).select(*values))
        self.groups = _digit_groups([len(e) + 1 for e in self.edges])
        # All cores end a pass together, and the sums sent to the driver don't grow with the rows.
        cores = rows.sparkSession.sparkContext.defaultParallelism
        tasks = max(1, min(math.ceil(count / ROWS_PER_TASK), cores * min(4, math.ceil(count / ROWS_PER_CORE / cores))))
        wide = rows.select(*values, *[c.cast("double").alias(n) for c, n in zip(left, self._left)], held.alias("held"))
        packed = scratch_table(wide.mapInArrow(self._packer(), self._schema).repartition(tasks), "boosting")
        # A packed row is large, so a few make a batch; the settings are those of a session of its own.
        session = rows.sparkSession.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
        session.conf.set("spark.sql.inMemoryColumnarStorage.batchSize", 4)
        session.conf.set("spark.sql.files.openCostInBytes", session.conf.get("spark.sql.files.maxPartitionBytes"))  # a task for each file
        self.state = session.read.schema(packed.schema).parquet(*packed.inputFiles()).coalesce(tasks).persist()

    def _bin_edges(self, fitted: DataFrame) -> tuple[list[np.ndarray], int]:
        """The highest value of each bin but the last, for each input, and about the number of rows."""

        def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _gathered(batches):
                for i, column in enumerate(table.columns):
                    x = np.sort(column.to_numpy())
                    found = np.concatenate([x[:1], x[EDGE_STEP // 2 :: EDGE_STEP], x[-1:]])
                    yield pa.record_batch([pa.array(np.full(len(found), i, np.int32)), pa.array(found)], ["input", "value"])

        shares = [i / (self.bins - 1) for i in range(1, self.bins - 1)]
        points = fitted.mapInArrow(thin, "input int, value double").groupBy("input")
        found = points.agg(F.min("value"), F.max("value"), F.percentile_approx("value", shares, 1000), F.count("*")).collect()
        edges = [np.empty(0)] * self.inputs
        for i, low, top, inner, _ in found:
            edges[i] = np.unique([v for v in (low, *inner) if v < top])
        return edges, EDGE_STEP * max((r[-1] for r in found), default=0)

    def _packer(self):
        edges, inputs = self.edges, self.inputs

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _gathered(batches):
                *columns, held = (c.to_numpy() for c in table.columns)
                codes = np.stack([np.searchsorted(e, x).astype(np.uint8) for e, x in zip(edges, columns)])
                left = np.stack(columns[inputs:])
                yield _packed([(codes[:, held == side], left[:, held == side], side) for side in (False, True)])

        return pack

    def sums(
        self, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, held: bool = False, outputs: Sequence[int] | None = None
    ) -> np.ndarray:
        """``measure`` (of bins and left) added up over the rows fitted, or those held out; it returns ``size`` numbers.

        ``outputs`` names the columns of left that it gets, by default all.
        """
        inputs, names = self.inputs, self._left if outputs is None else [self._left[k] for k in outputs]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for codes, *left in zip(*batch.columns):
                    total += measure(*_unpacked(codes, left, inputs))
            # One row a task: Spark would take longer over a row for each number than over the pass itself.
            places = np.flatnonzero(total).astype(np.int32)
            yield pa.record_batch([pa.array([places.tobytes()]), pa.array([total[places].tobytes()])], ["places", "numbers"])

        chosen = self.state.where(F.col("held") == held).select("codes", *names)
        found, total = chosen.mapInArrow(run, "places binary, numbers binary").toArrow(), np.zeros(size)
        for places, numbers in zip(found["places"], found["numbers"]):
            total[np.frombuffer(places.as_buffer(), np.int32)] += np.frombuffer(numbers.as_buffer())
        return total

    def grow(
        self, target: Callable[[np.ndarray], np.ndarray], depth: int, min_leaf_rows: int, outputs: Sequence[int] | None = None,
        share: float = 1.0, seed: int = 0,
    ) -> GrownTree:
        """Fit one tree to ``target`` (of left, or of its columns ``outputs``) by least squares.

        It takes the rows not held out, or a random ``share`` of them.
        """
        inputs, bins, groups, levels = self.inputs, self.bins, self.groups, []
        gains = np.zeros(inputs)
        for _ in range(depth):
            nodes = 2 ** len(levels)

            def histogram(codes, left, levels=tuple(levels), nodes=nodes):
                y = np.asarray(target(left), float)
                if share < 1:
                    chosen = np.random.default_rng([seed, zlib.crc32(codes.T)]).random(len(codes)) < share
                    codes, y = codes[chosen], y[chosen]
                node, found = node_of(codes, levels).astype(np.intp), np.zeros((inputs, 2, nodes, bins))
                for members, sizes in groups:
                    joint = np.zeros(len(codes), np.uint16)
                    for i, n in zip(members, sizes):
                        joint = joint * np.uint16(n) + codes[:, i]
                    width = math.prod(sizes)
                    cell = node * width + joint
                    for k, weights in enumerate((None, y)):
                        counted = np.bincount(cell, weights, nodes * width).reshape(nodes, *sizes)
                        for at, (i, n) in enumerate(zip(members, sizes), 1):
                            found[i, k, :, :n] = counted.sum(axis=tuple(a for a in range(1, counted.ndim) if a != at))
                return found.ravel()

            found = self.sums(histogram, 2 * inputs * nodes * bins, outputs=outputs).reshape(inputs, 2, nodes, bins)
            n, total = found.transpose(1, 2, 0, 3).cumsum(axis=3)
            all_n, all_total = n[..., -1:], total[..., -1:]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = total**2 / n + (all_total - total) ** 2 / (all_n - n) - all_total**2 / all_n
            gain = np.where((n >= min_leaf_rows) & (all_n - n >= min_leaf_rows), gain, 0.0).reshape(nodes, -1)
            best, node = gain.argmax(axis=1), np.arange(nodes)
            split = gain[node, best] > 1e-9
            feature, cut = np.where(split, best // bins, 0), np.where(split, best % bins, bins - 1)
            np.add.at(gains, feature, np.where(split, gain[node, best], 0.0))
            below = [a[node, feature, cut] for a in (n, total)]
            n, total = (np.column_stack([b, a[node, 0, -1] - b]).ravel() for a, b in zip((n, total), below))
            levels.append(Level(feature, np.where(split, cut, NO_SPLIT)))
        return GrownTree(levels, total / np.maximum(n, 1), gains)

    def leaf_quantiles(self, levels: Sequence[Level], shares: Sequence[float]) -> np.ndarray:
        """For each leaf and output, the quantile of what is left: leaves x outputs."""
        leaves, outputs, width = 2 ** len(levels), self.outputs, 2 * GRID_HALF

        def counts(codes, left):
            first = node_of(codes, levels).astype(np.int32) * width + GRID_HALF
            found = np.empty((leaves, outputs, width))
            for k in range(outputs):
                x = left[:, k].astype(np.float32)
                place = np.floor(np.copysign(np.log(1 + np.abs(x) / GRID_UNIT), x) / GRID_STEP)
                cell = first + np.clip(place, -GRID_HALF, GRID_HALF - 1).astype(np.int32)
                found[:, k] = np.bincount(cell, minlength=leaves * width).reshape(leaves, width)
            return found.ravel()

        count = self.sums(counts, leaves * outputs * width).reshape(leaves, outputs, width)
        upto = count.cumsum(axis=2)
        rank = upto[..., -1] * np.array(shares)
        at = (upto < rank[..., None]).sum(axis=2)[..., None]
        inside = (rank[..., None] - np.take_along_axis(upto - count, at, 2)) / np.maximum(np.take_along_axis(count, at, 2), 1)
        place = (at + inside - GRID_HALF)[..., 0] * GRID_STEP
        return np.where(upto[..., -1] > 0, np.sign(place) * GRID_UNIT * np.expm1(np.abs(place)), 0.0)

    def explain(self, levels: Sequence[Level], values: np.ndarray) -> None:
        """Take a tree's leaf ``values`` (leaves x outputs) off what is left."""
        inputs, before = self.inputs, self.state

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for codes, *left, held in zip(*batch.columns):
                    bins, left = _unpacked(codes, left, inputs)
                    node = node_of(bins, levels)
                    yield _packed([(bins.T, [x - v[node] for x, v in zip(left.T, values.T)], held.as_py())])

        after = before.mapInArrow(run, self._schema)
        self.steps += 1
        # A stored table ends the chain of steps that a lost part would have to repeat.
        self.state = (after if self.steps % self.stored_every else scratch_table(after, "boosting")).persist()
        self._before.append(before)

    def loss(self, loss: Callable[[np.ndarray], np.ndarray], held: bool) -> float:
        """The mean ``loss`` of what is left, over the rows fitted or those held out."""
        n, total = self.sums(lambda codes, left: np.array([len(left), loss(left).sum()]), 2, held)
        while self._before:  # this pass has filled the cache of the current state
            self._before.pop().unpersist()
        return total / n if n else math.nan

    def trees(self, levels: Sequence[Level], values: np.ndarray) -> Trees:
        """The tree with its cuts as input values."""
        inner, node = 2 ** len(levels) - 1, np.arange(2 ** (len(levels) + 1) - 1)
        feature, cut = (np.concatenate([*parts, np.zeros(inner + 1, np.int64)]) for parts in zip(*levels))
        split = (node < inner) & (cut != NO_SPLIT)
        threshold = np.array([self.edges[f][c] if s else 0.0 for f, c, s in zip(feature, cut, split)])
        left = np.where(node < inner, 2 * node + 1, node)
        return Trees(np.array([0]), feature, threshold, left, np.where(split, left + 1, left), np.concatenate([np.zeros((inner, values.shape[1])), values]))

    def release(self) -> None:
        self.state.unpersist()


def _digit_groups(sizes: Sequence[int]) -> list[tuple[list[int], list[int]]]:
    """Inputs to count together, with their numbers of bins, so that no group forms more than ``JOINT_BINS`` values."""
    groups: list[tuple[list[int], list[int]]] = []
    for i in np.argsort(sizes, kind="stable").tolist():
        if not groups or math.prod(groups[-1][1]) * sizes[i] > JOINT_BINS:
            groups.append(([], []))
        groups[-1][0].append(i)
        groups[-1][1].append(sizes[i])
    return groups


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task as tables of about ``ROWS_AT_ONCE`` rows."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def _packed(parts: Sequence[tuple[np.ndarray, np.ndarray, bool]]) -> pa.RecordBatch:
    """Each part, with its bins and what is left (one line per input or output) and whether it is held out, as one packed row."""
    codes, left, held = zip(*parts)
    columns = [[c.tobytes() for c in codes], *([row.tobytes() for row in rows] for rows in zip(*left))]
    names = ["codes", *(f"left{k}" for k in range(len(columns) - 1)), "held"]
    return pa.record_batch([*(pa.array(c, pa.binary()) for c in columns), pa.array(held, pa.bool_())], names)


def _unpacked(codes: pa.Scalar, left: Sequence[pa.Scalar], inputs: int) -> tuple[np.ndarray, np.ndarray]:
    """The bins and what is left of a packed row, one line per row of the fit."""
    bins = np.frombuffer(codes.as_buffer(), np.uint8).reshape(inputs, -1)
    return bins.T, np.stack([np.frombuffer(x.as_buffer()) for x in left]).T
