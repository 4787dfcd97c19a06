"""SentencePiece ids of whole texts, and the texts that ids stand for.

A SentencePiece model writes each blank as the marker U+2581 and, in the models
served here, no piece goes on past the next marker.  A text is then a row of marked
words whose ids do not depend on each other.  Each task keeps a table of the distinct
marked words it has met, segments each of them once, and joins the ids back by the
words' positions.  Nothing is shuffled: a table over the whole corpus would have to
be joined to every word position, which costs far more than segmenting a word again in
the next task.  The ids equal those of the sentencepiece library for the whole text.

Nulls are taken as empty texts, which have no ids.  Other columns are never touched.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

MARKER = "▁"
# Distinct words a task keeps before it starts its table anew, and the longest word kept.
TABLE_WORDS = 200_000
LONGEST_KEPT_WORD = 64
# Words with the blanks before them; blanks at the end stay with the last word.
_SPACED = re.compile(r" +[^ ]+(?: +\Z)?| +\Z")


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel to the tasks with the query."""
    with open(path, "rb") as file:
        return file.read()


class PieceCodec:
    """Encodes and decodes texts with a table of the distinct marked words met so far."""

    def __init__(self, model: bytes, table_words: int = TABLE_WORDS):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(len(self.processor))]
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("the model has pieces that go on past a word marker")
        if self.processor.encode("A Ａ") != self.processor.encode("A") + [
            i for c in " Ａ" for i in self._plain_ids(c)
        ]:
            raise ValueError("the model rewrites characters before it cuts words")
        self.starts_word = np.array([p.startswith(MARKER) for p in pieces])
        self.surface = [self._surface(i, p) for i, p in enumerate(pieces)]
        self.table_words = table_words
        self.table: dict[str, bytes] = {}

    def __reduce__(self):
        """Every task makes a codec of its own, whose table goes when the task ends."""
        return PieceCodec, (self.processor.serialized_model_proto(), self.table_words)

    def _plain_ids(self, char: str) -> list[int]:
        """Ids of one character inside a word."""
        known = self.processor.piece_to_id(char)
        if known != self.processor.unk_id():
            return [known]
        return [self.processor.piece_to_id(f"<0x{b:02X}>") for b in char.encode()]

    def _surface(self, i: int, piece: str) -> bytes:
        if self.processor.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self.processor.is_control(i) or self.processor.is_unknown(i):
            return b"\xff"  # never valid, so that the library decodes such ids
        return piece.replace(MARKER, " ").encode()

    def _learn(self, words: list[str]) -> None:
        """Segment words that the table lacks, many in one call, and cut the ids at markers."""
        ids = np.array(self.processor.encode(" ".join(words)), dtype=np.int32)
        cuts = np.flatnonzero(self.starts_word[ids]) * 4
        if len(cuts) != len(words):
            raise ValueError("ids do not fall apart at word markers")
        raw = ids.tobytes()
        ends = [*cuts[1:].tolist(), len(raw)]
        self.table.update((w, raw[a:b]) for w, a, b in zip(words, cuts.tolist(), ends))

    def _direct(self, text: str) -> bytes:
        return np.array(self.processor.encode(text), dtype=np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        if not text:
            return b""
        text = text.replace(MARKER, " ")
        words = text.split(" ")
        table = self.table
        fresh = [w for w in set(words) if w and w not in table]
        long = {w: self._direct(w) for w in fresh if len(w) > LONGEST_KEPT_WORD}
        if fresh := [w for w in fresh if w not in long]:
            if len(table) + len(fresh) > self.table_words:
                table.clear()
                fresh = [w for w in set(words) if w and w not in long]
            self._learn(fresh)
        if long:
            table = table | long if len(table) < len(words) else _Layered(long, table)
        if "" not in words:
            return b"".join(map(table.__getitem__, words))
        found = (w[1:] for w in _SPACED.findall(" " + text))
        return b"".join(self._direct(w) if " " in w else table[w] for w in found)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids in UTF-8, as the library decodes them."""
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        if len(ids) and self.starts_word[ids[0]]:
            raw = raw[1:]
        try:
            raw.decode()
        except UnicodeDecodeError:
            return self.processor.decode(ids.tolist()).encode()
        return raw


class _Layered(dict):
    """A few words of one text in front of the task's table."""

    def __init__(self, first: dict, rest: dict):
        super().__init__(first)
        self.rest = rest

    def __missing__(self, key):
        return self.rest[key]


def _offsets(parts: Iterable[bytes], width: int) -> np.ndarray:
    return np.cumsum([0, *(len(p) // width for p in parts)], dtype=np.int64)


def encode_pieces(text: Column, model: bytes) -> Column:
    """Ids of each text as array<int>, without begin or end ids; a null text has none.

    Texts are encoded once, however often a query uses the result.
    """

    codec = PieceCodec(model)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        rows = [codec.encode(t.as_py()) for t in texts]
        values = pa.array(np.frombuffer(b"".join(rows), dtype=np.int32))
        return pa.ListArray.from_arrays(pa.array(_offsets(rows, 4).astype(np.int32)), values)

    return encode.asNondeterministic()(text)  # or Spark would encode again for decode_pieces


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that each array of ids stands for; null or no ids give an empty text."""

    codec = PieceCodec(model)

    @F.arrow_udf(StringType())
    def decode(arrays: pa.Array) -> pa.Array:
        arrays = arrays.fill_null([]) if arrays.null_count else arrays
        values = arrays.values.to_numpy(zero_copy_only=False)
        at = arrays.offsets.to_numpy()
        rows = [codec.decode(values[a:b]).decode() for a, b in zip(at[:-1], at[1:])]
        return pa.array(rows, pa.string())

    return decode(ids)
