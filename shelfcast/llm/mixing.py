"""Sources mixed to target weights by repeating documents, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import session, stored, words_of

#: Draws tried per source; the one whose total comes nearest to the target is used.
SEEDS = 32


def mix_report(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source).

    The size of a document is its number of words; a null text has none.  A
    document is taken ``copies`` times, so a row without words is worth nothing
    however often.  Repeated rows with one doc_id share their draw.

    Returns doc_id, size, source_size, target (both of the source) and taken (words, repeats counted).
    """
    rows = stored(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")), "sizes")
    rates = repetition_rates(rows, weights, most)
    taken = (_copies(most) * F.col("size")).cast("long").alias("taken")
    return _with_rates(rows, rates).select("doc_id", "size", "source_size", "target", taken)


def mixed(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    rows = stored(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")), "sizes")
    copies = F.explode(F.array_repeat(F.lit(True), _copies(most)))
    marked = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source")
    return _with_rates(marked, repetition_rates(rows, weights, most)).select("row", copies).select("row.*")


def repetition_rates(rows: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """How often to take each source of ``rows`` (doc_id, source, size): one small stored row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn.  Targets
    share the total size by weight, but none exceeds ``most`` times its source;
    the others share the excess by weight.  The ordered passes read one row per source.
    """
    session(rows)
    totals = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    # By rising limit per weight: a source is at its limit if sharing the rest by weight would go beyond it.
    rising = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    targets = (
        totals.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most"))
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .select("source", "source_size", "target", "rate")
    )
    targets = stored(targets, "targets")
    part = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(_draw(F.lit(k)) < part, F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)]
    drawn = _with_rates(rows, targets).groupBy("source").agg(F.any_value("source_size").alias("n"), F.any_value(part).alias("part"), *extra)
    errors = F.array(*[F.struct(F.abs(F.col(f"s{k}") - F.col("part") * F.col("n")).alias("error"), F.lit(k).alias("seed")) for k in range(SEEDS)])
    seeds = drawn.select(F.col("source").alias("drawn"), F.array_min(errors)["seed"].alias("seed"))
    return stored(targets.join(seeds, F.col("source").eqNullSafe(F.col("drawn"))).drop("drawn"), "rates")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; the stored table tells Spark whether it can be broadcast."""
    rates = rates.withColumnRenamed("source", "rated")
    return rows.join(rates, F.col("source").eqNullSafe(F.col("rated"))).drop("rated")


def _draw(seed: Column) -> Column:
    """A number in [0, 1) that depends only on the document and the seed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) * F.lit(2.0**-53)


def _copies(most: int) -> Column:
    """floor(rate) copies, and one more with the fraction as its chance."""
    extra = _draw(F.col("seed")) < F.col("rate") - F.floor("rate")
    return F.least(F.floor("rate").cast("int") + extra.cast("int"), F.lit(most))
