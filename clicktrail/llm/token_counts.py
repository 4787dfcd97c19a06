"""Token counts of texts that stay right at little cost while the texts are edited.

A text is cut into leaves at places where no pre-token of a byte-level BPE can span:
single spaces between two other characters.  A binary tree over the leaves holds the
sums of their characters and tokens.  An edit finds its leaves by their characters; they are
encoded again, with their neighbours if the edit spoiled a cut, and the sums above them are
brought up to date.
"""

from __future__ import annotations

import base64
import re
from itertools import chain

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

# How the vocabulary's makers cut texts before they learned its merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same but for spaces in front of a word, the last of which goes with it: looking ahead for
# that slows the whole search down, so texts are cut there first.
_PATTERN_WITHIN_CUTS = PATTERN.replace(r"|\s+(?!\S)", "")
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # what \s is in PATTERN
_SPACES = re.compile(f"[{_SPACE}][{_SPACE}]")
_LAST_SPACE = re.compile(f"(?<=[{_SPACE}])(?=[{_SPACE}][^{_SPACE}])")
LEAF = 1000
_CUT = re.compile(r"(?<=\S) (?=\S)")

TREE = StructType().add("chars", ArrayType(IntegerType())).add("tokens", ArrayType(IntegerType()))
EDIT = StructType().add("start", IntegerType()).add("end", IntegerType()).add("text", StringType())
RECOUNT = StructType().add("n_tokens", LongType()).add("encoded_chars", LongType()).add("tree", TREE)


def read_ranks(path: str) -> bytes:
    """The vocabulary file's bytes, which travel to the tasks with the query."""
    with open(path, "rb") as file:
        return file.read()


class _Encoding(tiktoken.Encoding):
    """Encodes whole texts by PATTERN."""

    def __init__(self, merges: dict[bytes, int]):
        super().__init__("ranks", pat_str=_PATTERN_WITHIN_CUTS, mergeable_ranks=merges, special_tokens={})

    def encode_ordinary(self, text: str) -> list[int]:
        if not _SPACES.search(text):
            return super().encode_ordinary(text)
        return list(chain.from_iterable(map(super().encode_ordinary, _LAST_SPACE.split(text))))


_encodings: dict[bytes, _Encoding] = {}


def _encoding(ranks: bytes) -> _Encoding:
    if ranks not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _encodings[ranks] = _Encoding(merges)
    return _encodings[ranks]


class CountTree:
    """Sums over a text's leaves; node i has the nodes 2i and 2i + 1 below it."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.first_leaf = len(chars) // 2

    @classmethod
    def of(cls, text: str, encoding: tiktoken.Encoding) -> CountTree:
        cuts = [0]
        while found := _CUT.search(text, cuts[-1] + LEAF):
            cuts.append(found.start())
        leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        room = 1 << (len(leaves) - 1).bit_length()
        tree = cls([0] * 2 * room, [0] * 2 * room)
        for i, leaf in enumerate(leaves, room):
            tree.chars[i], tree.tokens[i] = len(leaf), len(encoding.encode_ordinary(leaf))
        for i in range(room - 1, 0, -1):
            tree._add_up(i)
        return tree

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at `place`, and where the leaf begins."""
        node, begin = 1, 0
        while node < self.first_leaf:
            node *= 2
            if place - begin >= self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node, begin

    def set_leaf(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self._add_up(leaf)

    def edit(self, text: str, start: int, end: int, new: str, encoding: tiktoken.Encoding) -> tuple[str, int]:
        """Put `new` in place of text[start:end]: the text after it, and the characters encoded again."""
        first, begin = self.leaf_at(start)
        last, last_begin = self.leaf_at(max(start, end - 1))
        stop = last_begin + self.chars[last]
        text, grown = text[:start] + new + text[end:], len(new) - (end - start)
        while begin and not _CUT.match(text, begin):
            first, begin = self.leaf_at(begin - 1)
        while stop + grown < len(text) and not _CUT.match(text, stop + grown):
            last, last_begin = self.leaf_at(stop)
            stop = last_begin + self.chars[last]
        region = text[begin : stop + grown]
        self.set_leaf(first, len(region), len(encoding.encode_ordinary(region)))
        for leaf in range(first + 1, last + 1):
            self.set_leaf(leaf, 0, 0)
        return text, len(region)


def count_trees(text: Column, ranks: bytes) -> Column:
    """The tree of each text as struct TREE; `tree.tokens[1]` is the number of tokens.

    A null text counts as empty.
    """

    @F.arrow_udf(TREE)
    def compute(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        trees = [CountTree.of(t.as_py() or "", encoding) for t in texts]
        return _tree_rows(trees)

    return compute(text)


def _tree_rows(trees: list[CountTree]) -> pa.Array:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array([t.chars for t in trees], kind), pa.array([t.tokens for t in trees], kind)], ["chars", "tokens"]
    )


def recount(text: Column, tree: Column, edits: Column, ranks: bytes) -> Column:
    """Counts after edits as struct RECOUNT, from the text and tree before them.

    `edits` is an array of EDIT: `text` replaces the characters from `start` up to `end`.
    Places refer to the text before all edits, and edits must not overlap.  Places
    outside the text mean its nearest end; null edits change nothing.
    """

    @F.arrow_udf(RECOUNT)
    def compute(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        after, encoded = [], []
        for value, old, changes in zip(texts, trees, edits):
            current, seen = value.as_py() or "", 0
            counts = CountTree(*old.as_py().values())
            size = len(current)
            # From the end on, so that earlier places stay where they are.
            for change in sorted(filter(None, changes.as_py() or []), key=lambda e: (e["start"], e["end"]), reverse=True):
                start, end = (min(max(change[k], 0), size) for k in ("start", "end"))
                current, chars = counts.edit(current, start, max(start, end), change["text"] or "", encoding)
                seen += chars
            after.append(counts)
            encoded.append(seen)
        totals = pa.array([t.tokens[1] for t in after], pa.int64())
        return pa.StructArray.from_arrays(
            [totals, pa.array(encoded, pa.int64()), _tree_rows(after)], ["n_tokens", "encoded_chars", "tree"]
        )

    return compute(text, tree, edits)
