"""Secrets in texts: fixed patterns, and a tagger that knows the company secrets keep.

Patterns find assignments of passwords and tokens, cloud access keys and long hex
strings.  A linear-chain conditional random field learns from those matches what
secrets and the words around them look like, and tags each word as the begin of a
secret, inside one or outside.  It sees the words' shapes, their neighbours' and the
whole file's, never the secret itself, and so finds those that no pattern describes.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
ASSIGNED_LENGTH, ACCESS_LENGTH, HEX_LENGTH = 6, 20, 24
TAGGED = "tagged"
KINDS = [*PATTERNS, TAGGED]
SPAN = StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())

OUTSIDE, BEGIN, INSIDE = range(3)
REACH = 2  # neighbouring words on either side that a word's tag depends on
WINDOW = 13  # words of a training sequence
WINDOWS_PER_TEXT = 20
_NAMES = re.compile(rb"pass|pwd|secret|token|key|credential|auth")
_WHITE = b" \t\n\r\x0b\x0c"
# Letters become a or A, digits 0; other ASCII characters stay.
_SHAPE = bytes(
    32 if c in _WHITE else 48 if 48 <= c < 58 else 65 if 65 <= c < 91 else 97 if c >= 128 or 97 <= c < 123 else c
    for c in range(256)
)
_NAMED = b"K"  # put before the shape of a word that names a kind of secret
_ENCLOSING = " \t\n\r\x0b\x0c\"'`,;()[]{}<>"  # what may stand around a secret without being part of it


def pattern_spans(text: str, raw: bytes, words: list[bytes]) -> list[tuple[str, int, int]]:
    """Matches of PATTERNS as (kind, start, end); `raw` and `words` are the text's bytes."""
    spans = []
    low = raw.lower()
    if any(name in low for name in (b"passw", b"secret", b"token", b"api")):
        found = PATTERNS["assign"].finditer(text)
        spans += [("assign", *m.span()) for m in found if len(m[2]) >= ASSIGNED_LENGTH]
    if b"AKIA" in raw:
        found = PATTERNS["access"].finditer(text)
        spans += [("access", *m.span()) for m in found if len(m[0]) >= ACCESS_LENGTH]
    if max(map(len, words), default=0) >= HEX_LENGTH:
        spans += [("hex", *m.span()) for m in PATTERNS["hex"].finditer(text)]
    return spans


class Words:
    """A text's words, with their shapes and the places where they begin and end."""

    def __init__(self, text: str):
        self.text = text
        self.raw = text.encode("utf-8", "surrogatepass")
        self.words = self.raw.split()
        shaped = self.raw.translate(_SHAPE)
        self.shapes = shaped.split()
        self._shaped = shaped
        self._bounds: tuple[np.ndarray, np.ndarray] | None = None
        named = [m.start() for m in _NAMES.finditer(self.raw.lower())]
        for i in set(np.searchsorted(self.bounds[0], named, "right").tolist()) if named else ():
            self.shapes[i - 1] = _NAMED + self.shapes[i - 1]

    @property
    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and the byte after the last of each word."""
        if self._bounds is None:
            gap = np.frombuffer(b" " + self._shaped + b" ", np.uint8) == 32
            edges = np.flatnonzero(gap[1:] != gap[:-1])
            self._bounds = edges[::2], edges[1::2]
        return self._bounds

    def character(self, byte: int) -> int:
        """The place among the text's characters of a place among its bytes."""
        return byte if len(self.raw) == len(self.text) else len(self.raw[:byte].decode("utf-8", "surrogatepass"))

    def tags(self, spans: list[tuple[str, int, int]]) -> np.ndarray:
        """Each word's tag if `spans` are the secrets."""
        tags = np.zeros(len(self.words), np.int64)
        starts, ends = self.bounds
        for _, start, end in sorted(spans, key=lambda s: -s[1]):
            low, high = (len(self.text[:i].encode("utf-8", "surrogatepass")) for i in (start, end))
            first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")
            tags[first:last] = np.where(tags[first:last] == OUTSIDE, INSIDE, tags[first:last])
            tags[first] = BEGIN
        return _joined(tags, spans, self)

    def about(self) -> np.ndarray:
        """What the whole text says about each of its words."""
        digits = sum(b"0" in s for s in set(self.shapes)) / (len(set(self.shapes)) + 1)
        named = any(s.startswith(_NAMED) for s in set(self.shapes))
        return np.array([digits, named, min(np.log1p(len(self.words)) / 10, 1)])


def _joined(tags: np.ndarray, spans: list, words: Words) -> np.ndarray:
    """A secret that two patterns match begins once."""
    merged = 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start < merged:
            low = len(words.text[:start].encode("utf-8", "surrogatepass"))
            first = np.searchsorted(words.bounds[1], low, "right")
            if first and tags[first - 1] != OUTSIDE:
                tags[first] = INSIDE
        merged = max(merged, end)
    return tags


def shape_features(shape: bytes) -> np.ndarray:
    """What a word's shape says; an empty shape stands for a place outside the text."""
    if not shape:
        return np.zeros(18)
    named = shape.startswith(_NAMED)
    body = shape.removeprefix(_NAMED)
    size, digits = len(body), body.count(b"0")
    letters = body.count(b"a") + body.count(b"A")
    turns = sum(a != b for a, b in zip(body[:-1], body[1:]) if a in b"aA0" and b in b"aA0")
    return np.array(
        [1, named, size <= 3, 4 <= size < 10, 10 <= size < 16, 16 <= size < 24, size >= 24, digits > 0,
         digits >= 0.2 * size, digits > 0 and letters > 0, turns >= 4, letters == 0 == digits, digits > 0 == letters,
         b"=" in body, b":" in body, b'"' in body or b"'" in body, any(c in body[1:-1] for c in b"/+_-."), body[-1:] in (b".", b",")],
        dtype=float,
    )


@dataclass
class Tagger:
    """Scores of the tags given each word's neighbourhood and text, and of tags in a row."""

    words: np.ndarray  # place in the neighbourhood, feature, tag
    texts: np.ndarray  # feature, tag
    turns: np.ndarray  # tag, next tag

    def __post_init__(self):
        around = self.turns[:, 1:, None] + self.turns[1:, :][None]  # before, secret, after
        self.slack = float((around - (self.turns[:, OUTSIDE, None] + self.turns[OUTSIDE])[:, None]).max())
        self.seen: dict[bytes, int] = {b"": 0}
        self.scores = np.zeros((1, *self.words.shape[::2]))

    def __getstate__(self):
        return self.words, self.texts, self.turns

    def __setstate__(self, state):
        self.words, self.texts, self.turns = state
        self.__post_init__()

    def _known(self, shapes: list[bytes]) -> np.ndarray:
        """Rows of `scores` for the shapes, each scored when first met."""
        if fresh := [s for s in set(shapes) if s not in self.seen]:
            if len(self.seen) > 50_000:
                self.__post_init__()
                fresh = list(set(shapes) - {b""})
            size = len(self.seen)
            self.seen |= {s: i for i, s in enumerate(fresh, size)}
            if len(self.seen) > len(self.scores):
                self.scores = np.resize(self.scores, (2 * len(self.seen), *self.scores.shape[1:]))
            features = np.stack([shape_features(s) for s in fresh])
            self.scores[size : len(self.seen)] = np.einsum("sf,pft->spt", features, self.words)
        return np.fromiter(map(self.seen.__getitem__, shapes), np.int64, len(shapes))

    def emissions(self, words: Words) -> np.ndarray:
        rows = np.pad(self._known(words.shapes), REACH)
        size = len(words.shapes)
        return sum(self.scores[rows[p : p + size], p] for p in range(2 * REACH + 1)) + words.about() @ self.texts

    def tag(self, scores: np.ndarray) -> np.ndarray:
        """The best tags by Viterbi's algorithm.

        A word whose score for being outside leads by more than all that neighbouring tags
        could add is outside on the best path, whatever the others are.  The path is
        therefore searched between such words only.
        """
        tags = np.zeros(len(scores), np.int64)
        unsure = np.flatnonzero(scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] >= -self.slack)
        for part in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else ():
            tags[part] = best_path(scores[part], self.turns)
        return tags


def best_path(scores: np.ndarray, turns: np.ndarray) -> list[int]:
    """The tags with the highest score between two words that are outside."""
    total, back = scores[0] + turns[OUTSIDE], []
    for score in scores[1:]:
        ways = total[:, None] + turns
        back.append(ways.argmax(axis=0))
        total = ways.max(axis=0) + score
    path = [int((total + turns[:, OUTSIDE]).argmax())]
    for choice in reversed(back):
        path.append(int(choice[path[-1]]))
    return path[::-1]


def _reaches_further(text: str, start: int, end: int, spans: list[tuple[str, int, int]]) -> bool:
    """Whether text[start:end] holds more than `spans`, which go by start, and what encloses them."""
    for _, low, high in spans:
        if low < end and start < high:
            if text[start : max(start, low)].strip(_ENCLOSING):
                return True
            start = high
    return bool(text[start:end].strip(_ENCLOSING))


def secrets_in(text: str, tagger: Tagger) -> list[tuple[str, int, int]]:
    """All spans of a text by start and kind: every pattern's, and tagged ones that reach further."""
    words = Words(text)
    spans = pattern_spans(text, words.raw, words.words)
    tags = tagger.tag(tagger.emissions(words)) if words.words else np.zeros(0)
    found = np.flatnonzero(tags)
    if len(found):
        starts, ends = words.bounds
        cuts = np.flatnonzero((np.diff(found) > 1) | (tags[found[1:]] == BEGIN)) + 1
        base = sorted(spans, key=lambda s: s[1])
        for part in np.split(found, cuts):
            start, end = words.character(starts[part[0]]), words.character(ends[part[-1]])
            # Short words before a match, which is where a secret's name begins, are ordinary ones.
            first = min((s for _, s, e in base if start < e and s < end), default=start)
            while len(part) > 1 and (stop := words.character(ends[part[0]])) <= first and stop - start < ASSIGNED_LENGTH:
                part = part[1:]
                start = words.character(starts[part[0]])
            if _reaches_further(text, start, end, base):
                spans.append((TAGGED, start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Sequences around pattern matches, around words with digits, and around ordinary words."""
    side = WINDOW // 2 + REACH
    for batch in batches:
        rows = []
        for text in batch["text"].drop_null():
            words = Words(text.as_py())
            size = len(words.words)
            if not size:
                continue
            tags = words.tags(pattern_spans(words.text, words.raw, words.words))
            digits = [i for i, s in enumerate(words.shapes) if b"0" in s]
            # Ordinary words are alike, so the middle of one text in eight teaches enough of them.
            middle = [size // 2] if zlib.crc32(words.raw) % 8 == 0 else []
            centres = dict.fromkeys([*np.flatnonzero(tags == BEGIN)[:WINDOWS_PER_TEXT].tolist(), *digits[:3], *middle])
            shapes = [b""] * side + words.shapes + [b""] * side
            tags = np.pad(tags, side)
            about = words.about().tolist()
            for c in centres:
                seen, own = shapes[c : c + 2 * side + 1], tags[c + REACH : c + 2 * side + 1 - REACH]
                # Words that name a secret where no pattern matches may still stand by one.
                if own.any() or not any(s.startswith(_NAMED) for s in seen):
                    rows.append((seen, own.tolist(), about))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["shapes", "tags", "about"]), _WINDOW_FIELDS, preserve_index=False)


_WINDOW_FIELDS = pa.schema(
    [("shapes", pa.list_(pa.binary())), ("tags", pa.list_(pa.int64())), ("about", pa.list_(pa.float64()))]
)


def _drawn_texts(docs: DataFrame, texts: int) -> DataFrame:
    """About `texts` of the distinct texts, each once however many copies it has."""
    distinct = docs.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]
    share = texts / max(1, distinct)
    return docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < share).distinct()


def train_tagger(docs: DataFrame, texts: int = 20_000, steps: int = 100) -> Tagger:
    """Fit the tagger on pattern matches in about `texts` distinct texts, drawn by their hash.

    What travels to the driver is at most a few short sequences of word shapes for each of
    those documents.  Without any match the tagger finds nothing.
    """
    drawn = _drawn_texts(docs, texts)
    found = drawn.mapInArrow(_windows, "shapes array<binary>, tags array<long>, about array<double>").toPandas()
    return fit_tagger(found["shapes"].tolist(), found["tags"].tolist(), found["about"].tolist(), steps)


def fit_tagger(shapes: list, tags: list, about: list, steps: int) -> Tagger:
    """Maximize the conditional likelihood of the tag sequences, less a penalty on large weights."""
    size = len(shape_features(b""))
    model = [np.zeros((2 * REACH + 1, size, 3)), np.zeros((3, 3)), np.zeros((3, 3))]
    wanted = np.array(tags, dtype=np.int64)
    if not wanted.any():
        model[0][REACH, 0, OUTSIDE] = 50.0
        return Tagger(*model)
    table = {s: shape_features(s).astype(np.float32) for s in {bytes(s) for row in shapes for s in row}}
    seen = np.array([[table[bytes(s)] for s in row] for row in shapes])
    near = np.stack([seen[:, p : p + WINDOW] for p in range(2 * REACH + 1)], axis=2).reshape(wanted.size, -1)
    files = np.array(about, dtype=float)
    truth = np.eye(3)[wanted]
    true_turns = np.einsum("sia,sib->ab", truth[:, :-1], truth[:, 1:])
    moments = [(np.zeros_like(m), np.zeros_like(m)) for m in model]
    for step in range(1, steps + 1):
        scores = (near @ model[0].reshape(-1, 3)).reshape(truth.shape) + (files @ model[1])[:, None]
        share, pairs = marginals(scores, model[2])
        error = truth - share
        slopes = [
            (near.T @ error.reshape(-1, 3)).reshape(model[0].shape),
            files.T @ error.sum(axis=1),
            true_turns - pairs,
        ]
        for weights, slope, (mean, square) in zip(model, slopes, moments):
            slope = slope - 0.5 * weights
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Tagger(*model)


def marginals(scores: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each tag's probability at each place of each sequence, and the expected pairs of tags."""

    def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
        top = values.max(axis=axis, keepdims=True)
        return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)

    size = scores.shape[1]
    forward, backward = scores.copy(), np.zeros_like(scores)
    for i in range(1, size):
        forward[:, i] += log_sum(forward[:, i - 1, :, None] + turns, 1)
    for i in range(size - 2, -1, -1):
        backward[:, i] = log_sum(turns + (scores[:, i + 1] + backward[:, i + 1])[:, None], 2)
    whole = log_sum(forward[:, -1], 1)
    share = np.exp(forward + backward - whole[:, None, None])
    after = (scores + backward)[:, 1:, None]
    pairs = np.exp(forward[:, :-1, :, None] + turns + after - whole[:, None, None, None])
    return share, pairs.sum(axis=(0, 1))


def find_secrets(text: Column, tagger: Tagger) -> Column:
    """Spans (kind, start, end) of the secrets in each whole text, by start.

    Places count code points and the end is exclusive.  A null text has none.
    """

    @F.arrow_udf(ArrayType(SPAN))
    def compute(texts: pa.Array) -> pa.Array:
        found = [secrets_in(t.as_py() or "", tagger) for t in texts]
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return compute(text)


def mask_secrets(text: Column, tagger: Tagger, mask: str = "<secret>") -> Column:
    """The text with each stretch of overlapping secrets replaced by `mask`; null stays null."""

    @F.arrow_udf(StringType())
    def compute(texts: pa.Array) -> pa.Array:
        values = (t.as_py() for t in texts)
        return pa.array([t and _masked(t, secrets_in(t, tagger), mask) for t in values], pa.string())

    return compute(text)


def _masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]
