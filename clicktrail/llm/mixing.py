"""Interleaving of sources so that every stretch of the order holds them at target weights.

Each source's rows are dealt into blocks, and time into slots of one block each.  A
source of weight w may place its k-th block from slot (k - 1) / w on and must have placed
it by slot k / w; of the sources that may, the one whose deadline comes first gets the slot.
At any time, every source is then less than one block away from its share.

Weights are whole parts of a cycle, after which all sources are exactly at their share
and the schedule starts again.  So only one cycle is ever scheduled, whatever the
number of rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored

# Slots of a cycle, which is how finely weights are rounded; more if there are many sources.
CYCLE = 4000
SLOTS_PER_SOURCE = 4
# Rows that one task puts in order at a time, within a source.
BUCKET_ROWS = 10_000


def tempered_weights(rows: DataFrame, source: str = "source", temper: float = 0.7) -> DataFrame:
    """Weights that grow with the sources' sizes to the power `temper`: (source, weight).

    Small sources get more than their share, large ones less.
    """
    counts = rows.groupBy(F.col(source).alias("source")).count()
    return counts.select("source", F.pow("count", F.lit(temper)).alias("weight"))


def quality_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Weights that grow with the good text of each source: one row for each source.

    `docs` has doc_id, source and text; `labels` a doc_id's quality, 1 for good and 0 for bad.
    A source's share of good documents leans on that of all sources as if it had one more
    labelled document.  Weights add up to 1, or are null if there is no good text at all.
    A null source is a source.
    """
    judged = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    rows = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"))
    sources = rows.join(judged, "doc_id", "left").groupBy("source").agg(
        F.count("*").alias("documents"),
        F.sum("chars").alias("chars"),
        F.count("quality").alias("labelled"),
        F.coalesce(F.sum("quality"), F.lit(0)).cast("long").alias("good"),
    )
    everything = Window.partitionBy()
    usual = F.coalesce(F.try_divide(F.sum("good").over(everything), F.sum("labelled").over(everything)), F.lit(1.0))
    scored = sources.withColumn("quality", (F.col("good") + usual) / (F.col("labelled") + 1))
    text = F.col("chars") * F.col("quality")
    return scored.withColumn("weight", F.try_divide(text, F.sum(text).over(everything)))


def cycle_parts(weights: DataFrame) -> DataFrame:
    """Whole parts of a cycle for each source, at least one: (source, parts, cycle).

    A source whose weight is a whole number of slots gets exactly these, unless others have to
    be raised to one part.  Largest remainders are rounded up.  Without any weight above 0
    all parts are equal; otherwise such weights, and nulls, get one part.
    """
    everything = Window.partitionBy()
    usable = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight")).otherwise(0.0)
    none = F.max(usable).over(everything) == 0
    slots = F.greatest(F.lit(CYCLE), SLOTS_PER_SOURCE * F.count("*").over(everything))
    shares = (
        weights.select("source", F.when(none, 1.0).otherwise(usable).alias("weight"), slots.alias("slots"))
        .withColumn("exact", F.round(F.col("weight") / F.sum("weight").over(everything) * F.col("slots"), 6))
        .withColumn("whole", F.greatest(F.lit(1), F.floor("exact")))
        .withColumn("left", F.col("slots") - F.sum("whole").over(everything))
        .withColumn("rank", F.row_number().over(everything.orderBy(F.col("whole") - F.col("exact"), "source")))
        .withColumn("parts", F.col("whole") + (F.col("rank") <= F.col("left")).cast("int"))
    )
    return shares.select("source", F.col("parts").cast("long"), F.sum("parts").over(everything).cast("long").alias("cycle"))


def cycle_slots(parts: DataFrame) -> DataFrame:
    """The slot of each block of one cycle: (source, parts, cycle, turn, slot).

    Turns count a source's blocks from 0.  The schedule is made in one row, as each slot
    depends on the one before; its length depends on the weights alone.
    """
    sources = parts.groupBy("cycle").agg(F.array_sort(F.collect_list(F.struct("source", "parts"))).alias("sources"))
    # Blocks placed so far, by source.  The earliest deadline among those already released
    # wins, and of equal ones the source that comes first.
    step = """
        aggregate(sequence(0, cast(cycle AS int) - 1),
            named_struct('placed', transform(sources, s -> 0L), 'order', cast(array() AS array<int>)),
            (state, slot) -> transform(
                array(array_min(filter(
                    transform(sources, (s, i) -> named_struct(
                        'deadline', (state.placed[i] + 1) * cycle / s.parts,
                        'index', i,
                        'released', floor(state.placed[i] * cycle / s.parts) <= slot)),
                    c -> c.released)).index),
                next -> named_struct(
                    'placed', transform(state.placed, (p, i) -> p + if(i = next, 1L, 0L)),
                    'order', concat(state.order, array(next))))[0],
            state -> state.order)"""
    slots = sources.select("cycle", "sources", F.posexplode(F.expr(step)).alias("slot", "index"))
    turn = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    return slots.select(
        F.col("sources")[F.col("index")]["source"].alias("source"),
        F.col("sources")[F.col("index")]["parts"].alias("parts"),
        "cycle",
        "slot",
    ).withColumn("turn", turn.cast("long"))


def mix_sources(
    rows: DataFrame,
    weights: DataFrame | None = None,
    id_column: str = "doc_id",
    source: str = "source",
    block_rows: int = 16,
) -> DataFrame:
    """All rows with their place in a mix at target weights: `block`, `mix_slot` and `mix_order`.

    `weights` has `source` and `weight` for each source; by default they are
    tempered_weights(rows).  Within a source, rows are shuffled by a hash of `id_column`
    and cut into blocks of `block_rows`, numbered from 0.  Sorting by `mix_order` gives
    the mix.  No row is dropped or repeated: when a source has run out, the others go on
    at their weights relative to each other.  A null source is a source; one without a
    weight gets the smallest part.  Rows with equal ids keep no order among themselves.
    Existing columns of the three names are replaced.
    """

    def kind(column: str) -> Column:
        # Text that also tells a null apart, to join by.
        return F.to_json(F.struct(F.col(column).cast("string").alias("name"))).alias("kind")

    packed = rows.drop("block", "mix_slot", "mix_order").select(
        F.struct("*").alias("row"), kind(source), F.xxhash64(F.col(id_column), F.lit("draw")).alias("draw")
    )
    given = tempered_weights(rows, source) if weights is None else weights
    sizes = packed.groupBy("kind").agg(F.count("*").alias("rows"))
    known = stored(sizes.join(given.select(kind("source"), "weight"), "kind", "left"))
    slots = stored(cycle_slots(cycle_parts(known.select(F.col("kind").alias("source"), "weight"))))

    # A source's rows are dealt into buckets, so that many tasks put a large one in order.
    buckets = max(1, -(-(known.agg(F.sum("rows")).first()[0] or 0) // BUCKET_ROWS))
    dealt = packed.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    counts = dealt.groupBy("kind", "bucket").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("kind").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = slots.select(F.col("source").alias("kind"), "parts", "cycle").distinct()
    before = counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows").join(parts, "kind")
    within = F.row_number().over(Window.partitionBy("kind", "bucket").orderBy("draw")) - 1
    turns = slots.select(F.col("source").alias("kind"), "turn", "slot")
    return (
        dealt.withColumn("within", within)
        .join(before, ["kind", "bucket"])
        .withColumn("number", F.col("before") + F.col("within"))
        .withColumn("block", F.floor(F.col("number") / block_rows))
        .withColumn("turn", F.col("block") % F.col("parts"))
        .join(turns, ["kind", "turn"])
        .withColumn("mix_slot", F.floor(F.col("block") / F.col("parts")) * F.col("cycle") + F.col("slot"))
        .select(
            "row.*", "block", "mix_slot", (F.col("mix_slot") * block_rows + F.col("number") % block_rows).alias("mix_order")
        )
    )
