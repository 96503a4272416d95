"""Quality rules whose thresholds follow each language and source, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import WHITE_SPACE, session, stored, words_of

#: Measures that a document is judged by, each with the smallest distance from the quartiles that may be an outlier.
MEASURES = {
    "mean_word_chars": ("try_divide(word_chars, n_words)", 3.0),
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.1),
    "dup_line_rate": ("try_divide(10 * n_dup_lines, n_words)", 0.2),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.1),
}
#: Words in a window; a window found twice counts all its words as repeated.
WINDOW = 8


def judge(docs: DataFrame, spread: float = 3.0) -> DataFrame:
    """Measure every row of ``docs`` (doc_id, text, lang, source) and keep what is usual for its kind.

    A document fails the base rules with fewer than 20 words, or if over 30% of
    its words are in repeated windows.  Of the others, each partition sketches
    the quantiles per language and source, and the sketches are merged.  A
    document is kept if each measure is within ``spread`` times the quartile
    range (and a least distance) of the quartiles of its group.  Null languages
    and sources are groups of their own; a null text has no words.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.
    """
    session(docs)
    rows = stored(measures(docs), "measures")
    rows = rows.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    limits = stored(thresholds(rows.where("not base_failed"), spread), "thresholds")
    usual = F.lit(True)
    for name, (value, _) in MEASURES.items():
        usual = usual & F.coalesce(F.expr(value).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    limits = limits.withColumnsRenamed({"lang": "l", "source": "s"})
    joined = rows.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & usual).alias("kept"),
    )


def thresholds(rows: DataFrame, spread: float) -> DataFrame:
    """One row per language and source with the lowest and highest usual value of each measure."""
    sketches = rows.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(F.expr(v).cast("double")).alias(n) for n, (v, _) in MEASURES.items()]
    )
    limits = []
    for n, (_, least) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(n, F.lit(q)) for q in (0.25, 0.75))
        distance = F.greatest((high - low) * spread, F.lit(least))
        limits += [(low - distance).alias(f"{n}_low"), (high + distance).alias(f"{n}_high")]
    return sketches.select("lang", "source", *limits)


def measures(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, over whole texts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    some = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = F.filter("placed", lambda x, i: (x["h"] == F.get("placed", i - 1)["h"]) | (x["h"] == F.get("placed", i + 1)["h"]))
    gaps = F.transform("places", lambda p, i: F.least(F.lit(WINDOW), p - F.coalesce(F.get("places", i - 1), F.lit(-WINDOW))))
    return (
        docs.select("doc_id", "lang", "source", text.alias("text"), words_of(F.col("text")).alias("words"))
        .select(
            "doc_id", "lang", "source", "words",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            lines.alias("lines"),
        )
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("windows", F.when(F.size("words") > WINDOW, windows))
        .withColumn("placed", F.when(some, placed))
        .withColumn("places", F.sort_array(F.transform(same, lambda x: x["i"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(gaps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
        .select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    )
