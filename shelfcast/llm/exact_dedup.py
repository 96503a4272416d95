"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Each partition sorts the 64-bit fingerprints of its texts, Golomb-codes the gaps
and sends every owner the part that falls into the owner's range.  Owners answer
with a bitmap that marks the fingerprints seen elsewhere.  Only texts with a
marked fingerprint are shuffled, and grouped by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import WHITE_SPACE, stored, with_keys

#: Fingerprints an owner decodes at once (8 bytes each, a few copies).
OWNER_ROWS = 2_000_000


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its group of equal texts.

    Texts are equal if they are identical without white space; a null text is
    empty.  Of equal texts the row with the longest original text stays, then the
    one with the smallest doc_id; a null doc_id ranks last, and of repeated rows
    one stays.  Columns other than doc_id and text are not read.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the text without white space).
    """
    rows = stored(
        docs.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.xxhash64(_bare()).alias("fingerprint"),
            F.sha2(_bare(), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "texts",
    )
    suspects = stored(_suspects(rows.select("fingerprint")), "suspects")
    texts = docs.select(_bare().alias("bare")).withColumn("fingerprint", F.xxhash64("bare"))
    same = (
        with_keys(texts, suspects, "fingerprint").groupBy("bare").count().where("count > 1")
        .select(F.sha2("bare", 256).alias("text_sha256"))
    )
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), (-F.col("row")).alias("minus_row")))
    groups = rows.join(same, "text_sha256", "left_semi").groupBy("text_sha256").agg(
        best.alias("best"), F.count("*").alias("group_size")
    )
    out = rows.join(groups, "text_sha256", "left")
    single = F.col("group_size").isNull()
    return out.select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(-F.col("best.minus_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == -F.col("best.minus_row"))).alias("kept"),
        "text_sha256",
    )


def _bare() -> Column:
    return F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "")


def _suspects(fingerprints: DataFrame) -> DataFrame:
    """Distinct fingerprints that more than one row has."""
    owners = max(1, -(-fingerprints.count() // OWNER_ROWS))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b["fingerprint"].to_numpy().view(np.uint64) for b in batches]
        if not parts:
            return
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        edges = [(o << 64) // owners for o in range(1, owners)]
        cuts = [0, *np.searchsorted(values, np.array(edges, np.uint64)), len(values)]
        sender = TaskContext.get().partitionId()
        for owner in range(owners):
            own = slice(cuts[owner], cuts[owner + 1])
            if len(values[own]):
                yield pd.DataFrame(
                    [(sender, owner, *golomb_encode(values[own]), _bitmap(counts[own] > 1))],
                    columns=["sender", "owner", "n", "width", "quotients", "remainders", "repeated"],
                )

    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(*r) for r in zip(sent["n"], sent["width"], sent["quotients"], sent["remainders"])]
        flags = [_bits(b, len(v)) for b, v in zip(sent["repeated"], lists)]
        values, place, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        twice = counts > 1
        twice[place[np.concatenate(flags)]] = True
        marks = np.split(twice[place], np.cumsum([len(v) for v in lists])[:-1])
        return pd.DataFrame({"sender": sent["sender"], "owner": sent["owner"], "marked": [_bitmap(m) for m in marks]})

    def receive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for n, width, quotients, remainders, marked in zip(
                b["n"], b["width"], b["quotients"], b["remainders"], b["marked"]
            ):
                values = golomb_decode(n, width, quotients, remainders)
                yield pd.DataFrame({"fingerprint": values[_bits(marked, n)].view(np.int64)})

    sent = stored(
        fingerprints.mapInPandas(
            send,
            "sender int, owner int, n int, width int, quotients binary, remainders binary, repeated binary",
        ),
        "fingerprints",
    )
    answers = sent.groupBy("owner").applyInPandas(answer, "sender int, owner int, marked binary")
    return sent.join(answers, ["sender", "owner"]).mapInPandas(receive, "fingerprint long").distinct()


def golomb_encode(values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Code sorted distinct 64-bit values by their gaps: unary quotients and ``width``-bit remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(values[-1]) // len(values)).bit_length() - 1
    width = max(width, 0)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    ends = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, bool)
    unary[ends] = True
    shifts = np.arange(width, dtype=np.uint64)
    low = (gaps[:, None] >> shifts) & np.uint64(1)
    return len(values), width, _bitmap(unary), _bitmap(low.astype(bool).ravel())


def golomb_decode(n: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    low = _bits(remainders, n * width).reshape(n, width)
    for k in range(width):
        gaps |= low[:, k].astype(np.uint64) << np.uint64(k)
    return np.cumsum(gaps, dtype=np.uint64)


def _bitmap(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _bits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)
