"""Quality rules for texts: fixed limits first, then outliers among texts of their kind.

Statistics of each text are compared with the texts of the same language and source.
A robust centre and scatter are estimated there by minimum covariance determinant: the
estimate is made again and again from the three quarters of the texts that lie closest
to the estimate before, so that odd texts have no say in what is usual.  All texts take part, as sums and
quantiles that are combined before any shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from clicktrail.llm.repeats import run_hashes, word_hashes
from clicktrail.llm.stored import stored

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
REPEAT_WORDS = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
CORE = 0.75
STEPS = 3
# A language and source is judged together with this many rows of its whole language, and that with
# as many of all texts, so the wider ones count less the more rows a group has.
WIDER_ROWS = 200
# As long as there are few texts at all, this many widely spread ones are assumed beside them.
FIRST_ROWS = 5
# Tasks that share the rows of one large group.
SALTS = 64
# Squared distance at which a text is rejected; about one usual text in 200,000 gets there.
CUTOFF = 30.0
# Texts shorter than this many words get less than half their distance, as shares of few words vary.
SHORT_WORDS = 100
# Measures of a text, the spread below which differences in them mean nothing, and the spread
# assumed before any text is seen.  Repeats are shares of a text that is a little longer, as a
# single one in a few lines says little.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.25, 2.0),
    "symbol_share": ("n_symbols / word_chars", 0.01, 0.03),
    "repeated_lines": ("n_dup_lines / (n_lines + 3)", 0.05, 0.3),
    "repeated_words": ("n_repeat_words / (n_words + 100)", 0.03, 0.1),
}


def repeated_words(words: list[bytes], length: int = REPEAT_WORDS) -> int:
    """How many words lie in runs of `length` words that the text holds twice or more."""
    if len(words) <= length:
        return 0
    with np.errstate(over="ignore"):
        runs = run_hashes(word_hashes(words), length)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    covered = np.zeros(len(words), dtype=bool)
    for i in range(length):
        covered[starts + i] = True
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values named in STATISTICS; a null text counts as empty."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def text_statistics(text: Column) -> Column:
    """A struct of the numbers named in STATISTICS for each whole text."""
    kind = StructType()
    for name in STATISTICS:
        kind.add(name, LongType())

    @F.arrow_udf(kind)
    def compute(texts: pa.Array) -> pa.Array:
        counts = np.array([count_text(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in counts.T], STATISTICS)

    return compute(text)


def _core_widening(size: int) -> float:
    """By how much the core's variances fall short, for normally spread measures."""
    lengths = (np.arange(400_000) + 0.5) * size / 10_000
    density = lengths ** (size / 2 - 1) * np.exp(-lengths / 2)
    core = np.cumsum(density) <= CORE * density.sum()
    return float(size / np.average(lengths[core], weights=density[core]))


def _squared_distance(size: int) -> Column:
    """Squared length of the measures' difference from `centre`, turned by `whitening`."""
    turned = [
        sum(F.col("whitening")[i * size + j] * (F.col("measures")[j] - F.col("centre")[j]) for j in range(size))
        for i in range(size)
    ]
    return sum(t * t for t in turned)


def _estimates(size: int):
    """Centre and scatter of each cell, from the sums over its core."""
    widening = _core_widening(size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cells in batches:
            centres = [np.array(row.sums) / row.n for row in cells.itertuples()]
            scatters = [
                (np.array(row.products).reshape(size, size) / row.n - np.outer(centre, centre)) * widening
                for row, centre in zip(cells.itertuples(), centres)
            ]
            yield pd.DataFrame(
                {"cell": cells["cell"], "n": cells["n"], "centre": centres, "scatter": [s.ravel() for s in scatters]}
            )

    return run


def _whitening(scatter: np.ndarray, floors: list[float]) -> np.ndarray:
    values, turn = np.linalg.eigh(scatter + np.diag(np.square(floors)))
    return (turn.T / np.sqrt(np.maximum(values, 1e-12))[:, None]).ravel()


def _whitened(floors: list[float]):
    """The matrix that turns each cell's differences into distances, from its scatter alone."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cells in batches:
            matrices = [_whitening(np.reshape(s, (len(floors), -1)), floors) for s in cells["scatter"]]
            yield cells[["cell", "centre"]].assign(whitening=matrices)

    return run


def pooled(levels: list[tuple[int, np.ndarray, np.ndarray]], wide: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Centre and scatter of a cell, from (rows, centre, scatter) of itself and the wider ones around it.

    Levels come with the widest first.  Each is taken together with WIDER_ROWS rows that are
    spread like the level before; the widest with FIRST_ROWS rows of the deviations `wide`.
    """
    n, centre, scatter = levels[0]
    scatter = (n * scatter + FIRST_ROWS * np.diag(np.square(wide))) / (n + FIRST_ROWS)
    for n, own_centre, own_scatter in levels[1:]:
        own = n / (n + WIDER_ROWS)
        apart = own_centre - centre
        scatter = own * own_scatter + (1 - own) * scatter + own * (1 - own) * np.outer(apart, apart)
        centre = centre + own * apart
    return centre, scatter


def _pooled_models(floors: list[float], wide: list[float]):
    """`pooled` for each narrowest cell, with the matrix that turns differences into distances."""
    size = len(floors)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cells in batches:
            models = [
                pooled([(v["n"], np.array(v["centre"]), np.reshape(v["scatter"], (size, size))) for v in levels], wide)
                for levels in cells["levels"]
            ]
            yield pd.DataFrame({
                "cell": cells["cell"],
                "centre": [centre for centre, _ in models],
                "whitening": [_whitening(scatter, floors) for _, scatter in models],
            })

    return run


def _join_cells(rows: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row with its cell's one row.  A large cell's rows are spread over many tasks by `salt`."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    return rows.join(cells.select("*", salts), ["cell", "salt"], how)


def robust_distances(rows: DataFrame, floors: list[float], wide: list[float], id_column: str = "doc_id") -> DataFrame:
    """The rows with `distance`, squared and robust, of their `measures` from what is usual in their cell.

    `cells` names the cells that a row belongs to, from the narrowest to the widest; it is the same
    for all rows of a narrowest cell.  A cell with few rows is judged mostly by the wider ones, and
    by itself the more rows it has; see `pooled`.  `floors` are standard deviations added to every
    cell's own, so that a measure which hardly varies doesn't turn small differences into outliers.
    `wide` are those assumed as long as there are few rows at all.  Rows without cells have no distance.
    """
    size = len(floors)
    measure = [F.col("measures")[i] for i in range(size)]
    salt = F.pmod(F.xxhash64(id_column), F.lit(SALTS)).cast("int").alias("salt")
    examples = stored(rows.select(F.explode("cells").alias("cell"), "measures", salt))
    start = examples.groupBy("cell").agg(
        *(F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, m in enumerate(measure))
    )
    spread = [F.hypot((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(f)) for i, f in enumerate(floors)]
    scales = [1 / spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)]
    model = start.select(
        "cell", F.array(*(F.col(f"q{i}")[1] for i in range(size))).alias("centre"), F.array(*scales).alias("whitening")
    )
    for step in range(STEPS):
        near = _join_cells(examples, model).select("cell", "salt", "measures", _squared_distance(size).alias("distance"))
        border = near.groupBy("cell").agg(F.percentile_approx("distance", CORE).alias("border"))
        sums = (
            _join_cells(near, border)
            .where("distance <= border")
            .groupBy("cell")
            .agg(
                F.count("*").alias("n"),
                F.array(*(F.sum(m) for m in measure)).alias("sums"),
                F.array(*(F.sum(m * k) for m in measure for k in measure)).alias("products"),
            )
        )
        estimates = stored(
            sums.mapInPandas(_estimates(size), "cell string, n long, centre array<double>, scatter array<double>")
        )
        if step < STEPS - 1:
            model = estimates.mapInPandas(_whitened(floors), "cell string, centre array<double>, whitening array<double>")
    narrow = rows.where("cells IS NOT NULL").select("cells").distinct()
    levels = (
        narrow.select(F.col("cells")[0].alias("narrowest"), F.posexplode("cells").alias("level", "cell"))
        .join(estimates, "cell")
        .groupBy(F.col("narrowest").alias("cell"))
        .agg(F.sort_array(F.collect_list(F.struct("level", "n", "centre", "scatter")), asc=False).alias("levels"))
    )
    model = stored(
        levels.mapInPandas(_pooled_models(floors, wide), "cell string, centre array<double>, whitening array<double>")
    )
    return (
        _join_cells(rows.select("*", F.col("cells")[0].alias("cell"), salt), model, "left")
        .withColumn("distance", _squared_distance(size))
        .drop("cell", "salt", "cells", "measures", "centre", "whitening")
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of each document: doc_id, STATISTICS, base_failed, distance, kept.

    `docs` needs doc_id, text, lang and source; nulls in the last two are a kind of their
    own.  Texts of fewer than 10 words, or with over a fifth of their words in repeated
    runs, fail the fixed rules and have no distance.  Of the others, outliers are not kept.
    """
    rows = stored(
        docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("counts"))
        .select("doc_id", "lang", "source", "counts.*")
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
    )
    language = F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    cells = F.array(F.to_json(F.struct("lang", "source")), language, F.lit("all"))
    measures = F.array(*(F.expr(e).cast("double") for e, _, _ in MEASURES.values()))
    placed = rows.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        F.when(~F.col("base_failed"), cells).alias("cells"),
        F.when(~F.col("base_failed"), measures).alias("measures"),
    )
    judged = robust_distances(placed, *([m[i] for m in MEASURES.values()] for i in (1, 2)))
    weight = F.col("n_words") / (F.col("n_words") + SHORT_WORDS)
    return judged.withColumn("distance", F.col("distance") * weight).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    )
