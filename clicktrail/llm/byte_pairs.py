"""Byte-level BPE ids of whole texts, and the bytes that ids stand for.

A text is cut into pre-tokens by a pattern, and each distinct pre-token is encoded once.
Pre-tokens of like length lie in one padded matrix of token ids.  In every round each row
merges its leftmost pair of the lowest rank, so that all rows shrink by one column;
rows without a pair to merge are finished and leave the matrix.  The ranks of pairs are
looked up in a hash table, for all rows at once.  The ids equal those of the tiktoken
library for the whole text.

Nulls are taken as empty texts, which have no ids.  Other columns are never touched.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from clicktrail.llm.token_counts import PATTERN

NO_PAIR = np.iinfo(np.int32).max
# Distinct pre-tokens a task keeps before it starts its table anew, and the longest one kept.
TABLE_SIZE = 200_000
LONGEST_KEPT = 64
# Cells of a matrix, and the bytes from which on a pre-token is merged by itself.
CELLS = 1 << 18
LONG = 1024
# Characters that are cut into pre-tokens at a time.
CHUNK = 1 << 20
_CUT = regex.compile(r"(?<=\S) (?=\S)")  # no pre-token goes on past a single blank


def _ranges(kind: str) -> str:
    """The characters of a kind up to U+FFFF, as ranges for a character class."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return "".join(f"\\u{ord(m[0]):04x}-\\u{ord(m[-1]):04x}" for m in regex.findall(f"{kind}+", points))


@cache
def _splitters() -> tuple[Callable, Callable]:
    """PATTERN for all texts, and twice as fast for those without characters above U+FFFF."""
    letters, numbers, blanks = map(_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    plain = PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{blanks}{letters}{numbers}]")
    for kind, ranges in ((r"\p{L}", letters), (r"\p{N}", numbers), (r"\s", blanks)):
        plain = plain.replace(kind, f"[{ranges}]")
    return regex.compile(PATTERN).findall, re.compile(plain.replace(r"\S", f"[^{blanks}]")).findall


def pre_tokens(text: str) -> list[str]:
    """The text cut by PATTERN, as regex does it."""
    return _splitters()[text.isascii() or max(text) <= "\uffff"](text)


class PairTable:
    """Which token two neighbouring tokens merge to: a hash table with linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, (4 * len(merged)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.merged = np.full(1 << bits, NO_PAIR, np.int32)
        keys = self._keys(left, right)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & self.mask

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right.astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, which is also its rank, or NO_PAIR."""
        keys = self._keys(left, right).ravel()
        slots = self._slots(keys)
        seen = self.keys[slots]
        found = np.where(seen == keys, self.merged[slots], NO_PAIR)
        open_ = np.flatnonzero((seen != keys) & (seen != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            seen = self.keys[slots[open_]]
            hit = seen == keys[open_]
            found[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (seen != -1)]
        return found.reshape(left.shape)


@cache
def token_bytes(ranks: bytes) -> list[bytes]:
    """What each id of a vocabulary stands for."""
    lines = [line.split() for line in ranks.splitlines() if line]
    tokens = [b""] * (1 + max(int(rank) for _, rank in lines))
    for token, rank in lines:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def decode(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


class PairCodec:
    """Encodes texts with a vocabulary of tokens and their ranks."""

    def __init__(self, ranks: bytes, table_size: int = TABLE_SIZE):
        self.tokens = token_bytes(ranks)
        self.ids = {token: i for i, token in enumerate(self.tokens) if token}
        self.padding = len(self.tokens)
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = (
            i
            for token, merged in self.ids.items()
            for cut in range(1, len(token))
            if (left := self.ids.get(token[:cut])) is not None and (right := self.ids.get(token[cut:])) is not None
            for i in (left, right, merged)
        )
        self.pairs = PairTable(*np.fromiter(pairs, np.int32).reshape(-1, 3).T)
        self.table_size = table_size
        self.table: dict[str, bytes] = {}

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """The ids that each row of padded byte ids merges to, padded as well."""
        done = np.full(rows.shape, self.padding, np.int32)
        names = np.arange(len(rows))
        ranks = self.pairs.find(rows[:, :-1], rows[:, 1:])
        while ranks.size:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            if (ended := lowest == NO_PAIR).any():
                done[names[ended], : rows.shape[1]] = rows[ended]
                rows, ranks, names, at, lowest = (x[~ended] for x in (rows, ranks, names, at, lowest))
            rows[np.arange(len(rows)), at] = lowest
            rows, ranks = _without(rows, at + 1), _without(ranks, at)
            for place in (at - 1, at):
                i = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                ranks[i, place[i]] = self.pairs.find(rows[i, place[i]], rows[i, place[i] + 1])
        done[names, : rows.shape[1]] = rows
        return done

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for one long pre-token, in an order kept by a heap."""
        ids = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def pair(i: int) -> tuple[int, int, int, int] | None:
            if i < 0 or after[i] >= len(ids):
                return None
            left, right = ids[i], ids[after[i]]
            merged = self.ids.get(self.tokens[left] + self.tokens[right])
            return None if merged is None else (merged, i, left, right)

        heap = [p for i in range(len(ids)) if (p := pair(i))]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            if ids[i] != left or after[i] >= len(ids) or ids[after[i]] != right:
                continue  # one of the two was merged before
            gone = after[i]
            ids[i], ids[gone], after[i] = merged, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for p in (pair(before[i]), pair(i)):
                if p:
                    heapq.heappush(heap, p)
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def _merged(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct pre-tokens as 32-bit integers."""
        raws = [word.encode() for word in words]
        known = list(map(self.ids.get, raws))
        found = {word: i.to_bytes(4, "little") for word, i in zip(words, known) if i is not None}
        rest = np.flatnonzero([i is None for i in known])
        sizes = np.array([len(raws[i]) for i in rest.tolist()], np.int64)
        for i in rest[sizes >= LONG].tolist():
            found[words[i]] = self._merge_long(raws[i])
        # Widths of all multiples of 4 at first, and then ever further apart.
        widths = np.maximum(4, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) - 2)
        buckets = -(-sizes // widths) * widths
        for width in np.unique(buckets[sizes < LONG]).tolist():
            bucket = rest[(buckets == width) & (sizes < LONG)]
            for start in range(0, len(bucket), CELLS // width):
                part = bucket[start : start + CELLS // width].tolist()
                lengths = np.array([len(raws[i]) for i in part])
                rows = np.full((len(part), width), self.padding, np.int32)
                rows[np.arange(width) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(raws[i] for i in part), np.uint8)]
                merged = self._merge_rows(rows)
                used = merged != self.padding
                ids, ends = merged[used].tobytes(), (4 * used.sum(axis=1).cumsum()).tolist()
                found.update((words[i], ids[a:b]) for i, a, b in zip(part, [0, *ends], ends))
        return found

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut = [pre_tokens(text) for text in texts]
        words = set().union(*cut)
        fresh = [w for w in words if w not in self.table]
        if len(self.table) + len(fresh) > self.table_size:
            self.table.clear()
            fresh = list(words)
        self.table.update(self._merged(fresh))
        coded = [b"".join(map(self.table.__getitem__, c)) for c in cut]
        for word in fresh:
            if len(word) > LONGEST_KEPT:
                del self.table[word]
        return coded

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        parts = [list(_pieces(text)) for text in texts]
        coded = (ids for chunk in _chunks(p for own in parts for p in own) for ids in self._encode(chunk))
        return [b"".join(islice(coded, len(own))) for own in parts]


def _without(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The rows with one cell left out of each."""
    return np.where(np.arange(rows.shape[1] - 1) < at[:, None], rows[:, :-1], rows[:, 1:])


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of about CHUNK characters, cut where no pre-token is."""
    start = 0
    while len(text) - start > CHUNK and (found := _CUT.search(text, start + CHUNK)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:] if start else text


def _chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Lists of texts with about CHUNK characters in all."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


_codecs: dict[bytes, PairCodec] = {}


def _codec(ranks: bytes) -> PairCodec:
    """The worker's own codec, made at its first batch."""
    if ranks not in _codecs:
        _codecs[ranks] = PairCodec(ranks)
    return _codecs[ranks]


def encode_byte_pairs(text: Column, ranks: bytes) -> Column:
    """Ids of each text as array<int>, without special tokens; a null text has none.

    `ranks` is a vocabulary file's content (see token_counts.read_ranks).  Texts are encoded
    once, however often a query uses the result.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        rows = _codec(ranks).encode([t.as_py() or "" for t in texts])
        offsets = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return encode.asNondeterministic()(text)  # or Spark would encode again for decode_byte_pairs


def decode_byte_pairs(ids: Column, ranks: bytes) -> Column:
    """The bytes that each array of ids stands for; null or no ids give none.

    They are a text in UTF-8 unless the ids end within a character.
    """

    @F.arrow_udf(BinaryType())
    def compute(arrays: pa.Array) -> pa.Array:
        tokens = token_bytes(ranks)
        arrays = arrays.fill_null([]) if arrays.null_count else arrays
        values, at = arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_numpy()
        return pa.array([decode(values[a:b], tokens) for a, b in zip(at[:-1], at[1:])], pa.binary())

    return compute(ids)
