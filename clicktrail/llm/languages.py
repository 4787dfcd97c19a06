"""The language of whole texts, told in two steps.

Linear support vector machines over letter sequences first tell the language family,
then the closely related languages within it, one against one on both levels.  They are
trained on a bounded number of labelled texts for each language, all pairs at the same time.
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructType

from clicktrail.llm.stored import stored

# Families of common languages; any other language is a family of its own.
FAMILIES = {
    "de": "germanic", "en": "germanic", "nl": "germanic", "da": "germanic", "sv": "germanic", "no": "germanic",
    "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
}
UNKNOWN = "und"
FEATURES = 2048
_CHUNK = 1 << 20
_ROWS = 256


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where([chr(c).isalpha() for c in points], points, 0).astype(np.uint32)


def letter_features(text: str) -> np.ndarray | None:
    """Hashed counts of two and three neighbouring letters, or None without any letter.

    Everything but letters counts as a gap; case is ignored.
    """
    counts, any_letter = np.zeros(FEATURES), False
    for start in range(0, len(text), _CHUNK):
        # Two more characters, so that sequences over the cut are counted.
        raw = text[start : start + _CHUNK + 2].lower().encode("utf-32-le", "surrogatepass")
        code = _letters()[np.frombuffer(raw, dtype=np.uint32)]
        any_letter = any_letter or bool(code.any())
        code = np.concatenate([code, np.zeros(2, np.uint32)]) if start + _CHUNK >= len(text) else code
        pair = code[:-1] * np.uint32(0x9E3779B1) + code[1:] * np.uint32(0x85EBCA6B)
        triple = pair[:-1] + code[2:] * np.uint32(0xC2B2AE35)
        for keys, used in ((pair[:-1], (code[:-2] | code[1:-1]) > 0), (triple, code[1:-1] > 0)):
            keys = (keys ^ (keys >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(keys[used] >> np.uint32(21), minlength=FEATURES)
    if not any_letter:
        return None
    root = np.sqrt(counts)
    return (root / np.linalg.norm(root)).astype(np.float32)


@dataclass
class Duel:
    """A linear classifier between two families or two languages: positive means `second`."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    duels: list[Duel]

    def _winner(self, names: list[str], odds: dict) -> tuple[np.ndarray, np.ndarray]:
        """Index and mean share of the name that does best against the others, for each row."""
        shares = np.array(
            [np.mean([odds[n, m] for m in names if m != n], axis=0) if len(names) > 1 else odds[None] for n in names]
        )
        best = shares.argmax(axis=0)
        return best, shares[best, np.arange(shares.shape[1])]

    def predict(self, features: np.ndarray) -> tuple[list[str], np.ndarray]:
        odds = {None: np.ones(len(features))}
        for duel in self.duels:
            margin = features @ duel.weights + duel.intercept
            odds[duel.second, duel.first] = 1 / (1 + np.exp(-2 * np.clip(margin, -20, 20)))
            odds[duel.first, duel.second] = 1 - odds[duel.second, duel.first]
        names = sorted(self.families)
        family, score = self._winner(names, odds)
        languages = np.empty(len(features), dtype=object)
        for i, name in enumerate(names):
            mine = family == i
            best, share = self._winner(self.families[name], odds)
            languages[mine] = np.array(self.families[name], dtype=object)[best[mine]]
            score[mine] *= share[mine]
        return languages.tolist(), score


def _features(text: Column) -> Column:
    @F.arrow_udf(ArrayType(FloatType()))
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([letter_features(t.as_py() or "") for t in texts], pa.list_(pa.float32()))

    return compute(text)


def train(labelled: DataFrame, texts_per_language: int = 600, families: dict[str, str] = FAMILIES) -> LanguageModel:
    """Fit the classifiers on `doc_id`, `text` and `lang`.

    About `texts_per_language` texts of each language are drawn by a hash of their ids,
    so that the sample is bounded and repeatable.  Rows without a language, and texts
    without letters, teach nothing.
    """
    labelled = labelled.where("lang IS NOT NULL")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, [])
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, texts_per_language / n)))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < shares[F.col("lang")])
    sample = stored(drawn.select("lang", _features(F.col("text")).alias("found")).where("found IS NOT NULL"))
    groups: dict[str, list[str]] = {}
    for (lang,) in sorted(sample.select("lang").distinct().collect()):
        groups.setdefault(families.get(lang, lang), []).append(lang)

    duels = [(a, b, groups[a], groups[b]) for a, b in combinations(sorted(groups), 2)]
    duels += [(a, b, [a], [b]) for languages in groups.values() for a, b in combinations(languages, 2)]
    if not duels:
        return LanguageModel(groups, [])
    sides = [(lang, n, side) for n, (_, _, *both) in enumerate(duels) for side, langs in enumerate(both) for lang in langs]
    parts = sample.sparkSession.createDataFrame(sides, "lang string, duel int, side int")
    fitted = sample.join(parts, "lang").groupBy("duel").applyInPandas(_fit_duel, "duel int, weights array<float>, intercept double")
    found = {r.duel: r for r in fitted.collect()}  # one row for each pair of families or languages
    return LanguageModel(
        groups, [Duel(a, b, np.array(found[n].weights, np.float32), found[n].intercept) for n, (a, b, *_) in enumerate(duels)]
    )


def _fit_duel(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    weights, intercept = fit_separator(np.stack(rows["found"].to_numpy()), rows["side"].to_numpy() == 1)
    return pd.DataFrame({"duel": [key[0]], "weights": [weights], "intercept": [intercept]})


def fit_separator(features: np.ndarray, second: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss: weights and intercept.

    `features` are rows of length 1.  Both sides count the same, however many rows they have.
    """
    sign = np.where(second, 1, -1).astype(np.float32)
    share = np.where(second, 0.5 / max(1, second.sum()), 0.5 / max(1, (~second).sum())).astype(np.float32)
    now = ahead = np.zeros(features.shape[1] + 1, np.float32)  # the intercept comes last
    for step in range(steps):  # Nesterov's gradient method; the slope changes at a rate of 4 at most
        short = np.maximum(0, 1 - sign * (features @ ahead[:-1] + ahead[-1]))
        pull = 2 * share * sign * short
        slope = penalty * ahead - np.append(pull @ features, pull.sum())
        before, now = now, ahead - slope / (4 + penalty)
        ahead = now + step / (step + 3) * (now - before)
    return now[:-1], float(now[-1])


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of `lang` and `score` (0 to 1) for each whole text.

    Texts that are null or have no letter, and all texts if nothing was learned, are
    `und` with a score of 0.
    """

    @F.arrow_udf(StructType().add("lang", StringType()).add("score", DoubleType()))
    def compute(texts: pa.Array) -> pa.Array:
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts), _ROWS):
            part = enumerate(texts[start : start + _ROWS], start)
            found = [(i, f) for i, t in part if (f := letter_features(t.as_py() or "")) is not None]
            if found and model.families:
                at = [i for i, _ in found]
                names, scores[at] = model.predict(np.stack([f for _, f in found]))
                for i, name in zip(at, names):
                    langs[i] = name
        return pa.StructArray.from_arrays([pa.array(langs), pa.array(scores)], ["lang", "score"])

    return compute.asNondeterministic()(text)  # or Spark would predict again for each use
