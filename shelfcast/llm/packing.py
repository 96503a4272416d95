"""Documents tokenised whole and packed into training sequences by vector best fit."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from shelfcast.llm.common import session, stored

#: Pieces packed together.  Each group of this size can leave a sequence or two less full than one large group would.
BLOCK_PIECES = 10_000
#: Words whose token ids a worker remembers, some 200 bytes each.
KNOWN_WORDS = 350_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_WORKER: dict = {}


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    tokens: int = 2048,
    documents: int | None = None,
    attention: int | None = None,
    weights: Sequence[float] = (1.0, 1e-6, 1e-6),
    rule: str = "norm",
) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in a sequence of at most ``tokens``.

    A document is its token ids and a final id 0; a null or empty text is that
    one id.  Only documents of more than ``tokens`` are cut, into full pieces
    and a rest.  A sequence holds at most ``documents`` pieces and an attention
    cost (sum of squared lengths) of at most ``attention``; both default to no
    limit beyond ``tokens``.  Repeated rows are packed once each, and other
    columns are not read.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    capacity = np.array([tokens, documents or tokens, attention or tokens * tokens], float)
    if capacity.min() < 1:
        raise ValueError("capacities must be positive")
    pieces = stored(token_pieces(docs, tokenizer_file, _longest(capacity)), "pieces")
    blocks = max(1, round(pieces.count() / BLOCK_PIECES))

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity, np.array(weights), rule)
        return rows.assign(sequence_id=(key[0] << 32) + bins, offset=offsets).drop(columns="block")

    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
    return pieces.withColumn("block", block).groupBy("block").applyInPandas(
        fill, _PIECES + ", sequence_id long, offset long"
    )


def _longest(capacity: np.ndarray) -> int:
    """The longest piece that an empty sequence can take."""
    return int(min(capacity[0], np.floor(np.sqrt(capacity[2]))))


def best_fit(
    lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece, taken in the given order (longest first packs best).

    A piece demands its tokens, one document and its squared length.  Of the
    bins with room for all three it takes the one that leaves the smallest
    weighted norm of what remains ("norm"), or whose room has the largest
    weighted dot-product with the demand ("dot"); else it opens a bin.
    """
    scale = weights / capacity**2
    left = np.empty((3, len(lengths)))
    names = np.empty(len(lengths), np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = live = 0
    least = lengths.min() if len(lengths) else 0
    for i, n in enumerate(lengths):
        demand = np.array([n, 1.0, float(n) * n])
        place = -1
        if live:
            room = left[:, :live] - demand[:, None]
            score = scale @ (room * room) if rule == "norm" else -(scale * demand) @ left[:, :live]
            score[(room < 0).any(axis=0)] = np.inf
            place = int(score.argmin())
            if score[place] == np.inf:
                place = -1
        if place < 0:
            place, live = live, live + 1
            left[:, place], names[place], opened = capacity, opened, opened + 1
        bins[i], offsets[i] = names[place], capacity[0] - left[0, place]
        left[:, place] -= demand
        if left[0, place] < least or left[1, place] < 1 or left[2, place] < float(least) ** 2:
            live -= 1  # no piece fits any more: the last open bin takes its place
            left[:, place], names[place] = left[:, live], names[live]
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int) -> DataFrame:
    """The pieces of each document: where they start, how long they are, and a checksum of their ids."""
    spark = session(docs)
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(model)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of(text.as_py() or b"") + b"\0\0\0\0"
                for k, at in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[at : at + 4 * longest]
                    rows.append((doc_id, k, at // 4, len(part) // 4, crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    text = F.col("text").cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(pieces, _PIECES)


def _word_ids(model):
    """A function from UTF-8 text to its token ids, as little-endian 32-bit numbers.

    The tokenizer never joins characters across white space, so the ids of a
    text are those of its words in order.  Each worker remembers the words it has met.
    """
    if _WORKER.get("model") != model.value:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _WORKER.update(model=model.value, words=WordIds(Tokenizer.from_str(model.value)))
    return _WORKER["words"].of


class WordIds(dict):
    """Token ids by word, for a tokenizer that splits words into runs of letters and of punctuation."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = self.letters = tokenizer
        self.comma = self._encode(",")
        self.lower = bytes.lower if (self._encode("A") == self._encode("a")).all() else bytes
        self.ends = {b".": self._encode(".").tobytes(), b",": self.comma.tobytes()}
        # Words of letters need none of the patterns that the file splits texts by; without them the same model is faster.
        fast = Tokenizer.from_str(tokenizer.to_str())
        fast.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        split = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        fast.pre_tokenizer = pre_tokenizers.Sequence(split)
        probe = "Words , Straße , e\u0301te\u0301 , слово , 漢字"
        if self._encode(probe).tolist() == self._encode(probe, fast).tolist():
            self.letters = fast

    def of(self, text: bytes) -> bytes:
        """The ids of a text."""
        words = text.split()
        new = {w for w in set(words) if w not in self}
        if new:
            if len(self) > KNOWN_WORDS:
                for word in list(self)[KNOWN_WORDS // 2 :]:  # the first words met are the frequent ones
                    del self[word]
                new = {w for w in set(words) if w not in self}
            self._learn(new)
        return b"".join(map(self.__getitem__, words))

    def _encode(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        return np.array((tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: set[bytes]) -> None:
        """Words of letters only, with or without a full stop or comma, are encoded together, between commas."""
        plain, stems = {}, []
        for word in new:
            end = word[-1:] if word[-1:] in self.ends and word[-2:-1].isalpha() else b""
            stem = word[: len(word) - len(end)]
            stem = self.lower(stem) if stem.isascii() else stem
            text = stem.decode()
            if len(self.comma) == 1 and text.isalpha() and text.lower().isalpha():
                plain[word] = (stem, end)
                if stem not in self:
                    self[stem] = b""
                    stems.append((stem, text))
            else:
                self[word] = self._encode(word.decode()).tobytes()
        if stems:
            ids = self._encode(" , ".join(t for _, t in stems), self.letters)
            cuts = np.flatnonzero(ids == self.comma[0])
            data, at = ids.tobytes(), 0
            for (stem, _), cut in zip(stems, [*(4 * cuts).tolist(), len(data)]):
                self[stem] = data[at:cut]
                at = cut + 4
        for word, (stem, end) in plain.items():
            self[word] = self[stem] + self.ends[end] if end else self[stem]
