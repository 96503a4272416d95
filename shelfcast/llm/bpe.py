"""Byte-level BPE: documents to token ids and back, in Arrow batches.

A text is split into words by the tokenizer's pattern, and each word is merged
in a contiguous array of parts, with the rank of every adjacent pair beside it.
Workers remember the ids of the words they have met.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How byte-level tokenizers split a text into words.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose token ids a worker remembers, some 250 bytes each.
KNOWN_WORDS = 350_000
#: Words of more bytes are merged with a heap, as each scan of the array takes time in line with its length.
SHORT_WORD = 200
#: Tokens in a batch that a worker hands back (4 bytes each), unless one text alone has more.
BATCH_TOKENS = 1_000_000

_NEVER = 1 << 62
_WORKER: dict = {}


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of each row of ``docs`` (doc_id, text): doc_id, ids.

    A null or empty text has no ids.  Special tokens of the file that stand in a
    text become their ids.  Repeated rows and null doc_ids are passed on; other
    columns are not read.  No rows give no rows.
    """
    model = _shared(docs, tokenizer_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            start, parts, size = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                parts.append(tokenizer.encode(text.as_py() or ""))
                size += len(parts[-1]) // 4
                if size >= BATCH_TOKENS or row == batch.num_rows:
                    yield pa.record_batch([batch.column(0).slice(start, row - start), _lists(parts)], ["doc_id", "ids"])
                    start, parts, size = row, [], 0

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(work, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with its column ``ids`` replaced by the ``text`` that the ids stand for.

    All other columns are passed on, but an earlier ``text`` is replaced.  Null
    ids give an empty text.  Ids that don't join to valid UTF-8 give replacement
    characters.
    """
    model = _shared(tokens, tokenizer_file)
    tokens = tokens.select(*[c for c in tokens.columns if c not in ("ids", "text")], "ids")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            names = [*batch.schema.names[:-1], "text"]
            start, texts, size = 0, [], 0
            for row, ids in enumerate(batch.column(batch.num_columns - 1), 1):
                texts.append(tokenizer.decode(ids.values.to_numpy().tolist() if ids.is_valid else []))
                size += len(texts[-1])
                if size >= 4 * BATCH_TOKENS or row == batch.num_rows:
                    rows = batch.slice(start, row - start)
                    yield pa.record_batch([*rows.columns[:-1], pa.array(texts, pa.string())], names)
                    start, texts, size = row, [], 0

    return tokens.mapInArrow(work, T.StructType([*tokens.schema.fields[:-1], T.StructField("text", T.StringType())]))


def _shared(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _tokenizer(model) -> ByteBpe:
    """The tokenizer of a broadcast file; a worker builds it once."""
    if _WORKER.get("model") != model.value:
        _WORKER.update(model=model.value, tokenizer=ByteBpe(model.value))
    return _WORKER["tokenizer"]


def _lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a vocabulary: printable bytes are themselves, the rest follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for the text of a tokenizer file."""

    def __init__(self, file: str) -> None:
        spec = json.loads(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
        byte_level = split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if not (byte_level and plain and spec["normalizer"] is None and not model.get("ignore_merges")):
            raise ValueError("not a plain byte-level BPE file")
        letters = byte_letters()
        vocab = model["vocab"]
        self.of_byte = [vocab[letters[b]] for b in range(256)]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = [vocab[a + b] for a, b in pairs]
        self.rank = {vocab[a] << 32 | vocab[b]: r for r, (a, b) in reversed(list(enumerate(pairs)))}
        byte_of = {c: b for b, c in letters.items()}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocab.items()}
        self.bytes_of |= {i: t.encode() for t, i in special.items()}
        self.special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if special else None
        self.words = regex.compile(WORD)
        self.known = _Known(self)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            for word in list(self.known)[KNOWN_WORDS // 2 :]:  # the first words met are the frequent ones
                del self.known[word]
        if self.cut is None or not self.cut.search(text):
            return b"".join(map(self.known.__getitem__, self.words.findall(text)))
        parts = self.cut.split(text)
        return b"".join(self.special[p] if k % 2 else b"".join(map(self.known.__getitem__, self.words.findall(p)))
                        for k, p in enumerate(parts))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def merge(self, word: bytes) -> list[int]:
        """The ids of a word: its bytes, joined pair by pair in order of rank."""
        parts = [self.of_byte[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank = self.rank.get
        ranks = [rank(a << 32 | b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != _NEVER:
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | parts[i], _NEVER)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << 32 | parts[i + 1], _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, with pairs in a heap and parts linked to their neighbours."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.rank.get
        heap = [(r, i) for i in range(n - 1) if (r := rank(parts[i] << 32 | parts[i + 1])) is not None]
        heapify(heap)
        while heap:
            least, i = heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or rank(parts[i] << 32 | parts[j]) != least:
                continue  # one of the two parts has been merged since
            parts[i], parts[j] = self.merged[least], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (r := rank(parts[a] << 32 | parts[b])) is not None:
                    heappush(heap, (r, a))
        return [p for p in parts if p >= 0]


class _Known(dict):
    """Token ids by word, found when a word is first asked for."""

    def __init__(self, tokenizer: ByteBpe) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.merge(word.encode()), "<u4").tobytes()
        if len(word) <= SHORT_WORD:
            self[word] = ids
        return ids
