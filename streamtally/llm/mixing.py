"""Mixing sources to target weights by capped water-filling, in built-in functions only.

Sources share a budget by their weights. One that would be repeated too often is clamped, and its
excess goes to the others, until all fit. Each document is then taken for its source's whole epochs,
and once more if it falls into the part of a seeded shuffle that fills the fraction left over.

Nothing is collected but totals, so there may be any number of sources. Documents are aggregated
before they are shuffled, and no task orders more than a thin band of one source.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from streamtally.functions.columns import ColumnLike, as_column
from streamtally.llm.common.frames import unique_column_name, with_struct_fields
from streamtally.llm.common.workspace import Workspace
from streamtally.operators.measures import count
from streamtally.operators.running import running

# Adds a column `weight` to a table with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_BUCKET_SHIFT = 52


def word_count(text: ColumnLike) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    runs = regexp_count(as_column(text).cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(runs, lit(0)).cast("bigint")


def fixed_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Weigh the named sources as given, and every other one by `others`."""

    def assign(sources: DataFrame) -> DataFrame:
        named = (
            when(col("source").eqNullSafe(name), share)
            for name, share in weights.items()
        )
        return sources.withColumn("weight", coalesce(*named, lit(others)))

    return assign


def cycled_weights(*cycle: float) -> WeightFunction:
    """Deal out weights in turn to the sources, in order of code points with null last."""

    def assign(sources: DataFrame) -> DataFrame:
        order = {"is_null": col("source").isNull(), "name": coalesce("source", lit(""))}
        ranked = running(
            sources.withColumns(order), [], list(order), {"place": count()}
        )
        turn = ((col("place") - 1) % len(cycle)).cast("int")
        return ranked.withColumn("weight", array(*map(lit, cycle))[turn])

    return assign


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size: ColumnLike | None = None,
) -> DataFrame:
    """Decide how often the mix takes each row.

    What a source gives misses its target by at most half of one document. If even `max_epochs` of
    every source cannot fill the budget, each gives that much. Reruns agree, however the rows are
    partitioned.

    Null is a source like any other. A null or negative size or weight is 0, and a source without
    size or weight gives no copies. Rows that tie in id and size, repeated rows among them, are each
    counted and get the same number of copies. No rows give no rows.

    Args:
        docs: `doc_id`, `source`, and `text` unless a size is given.
        weights: The sources' shares, which need not add up to 1.
        budget: The size of the mix, as a multiple of the size of all rows.
        max_epochs: The most that a source gives, as a multiple of its size.
        seed: Chooses the documents that fill a fraction of an epoch.
        size: A row's size, such as a token count; by default the words of its whole text.

    Returns:
        The rows with these columns, which replace any of the same name: `size`, `source_size`, the
        source's `target`, the row's `copies`, and `taken`, which is its size times its copies.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    size = word_count("text") if size is None else as_column(size).cast("bigint")
    sized = with_struct_fields(docs, struct(greatest(size, lit(0)).alias("size")))
    draw = xxhash64(lit(seed), "doc_id", "size")
    # Inside a struct, the null source joins like any other.
    key = struct(col("source").cast("string").alias("source"))

    with Workspace(docs.sparkSession, "mix") as work:
        tickets = work.table(sized.select(key.alias("key"), draw.alias("draw"), "size"))
        tickets = tickets.withColumn("band", shiftright("draw", _BUCKET_SHIFT))
        bands = work.table(
            tickets.groupBy("key", "band").agg(F.sum("size").alias("band_size"))
        )
        sources = bands.groupBy("key").agg(F.sum("band_size").alias("source_size"))
        weighted = work.table(weights(sources.withColumn("source", col("key.source"))))
        quotas = _compute_quotas(weighted, budget, max_epochs)
        plans = quotas.join(
            _find_sampling_cutoffs(tickets, bands, quotas, work), "key", "left"
        )
        name = unique_column_name(sized, "_plan")
        plans = work.result(plans.select(struct("*").alias(name)))

    plan = col(name)
    copies = plan["epochs"] + when(draw <= plan["last_draw"], 1).otherwise(0)
    results = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
        "taken": copies * col("size"),
    }
    return sized.join(plans, key == plan["key"], "left").withColumns(results).drop(name)


def mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row, with its own columns, as often as `plan_mix` takes it."""
    rows = docs.select(struct("*").alias("row"), "doc_id", "source", "text")
    planned = plan_mix(rows, weights, budget, max_epochs, seed)
    epochs = explode(array_repeat(lit(0), col("copies").cast("int")))
    return planned.select("row", epochs).select("row.*")


def _compute_quotas(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Each source's `target`, as whole `epochs` and a `rest`."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = float(max_epochs) * col("source_size")
    # The level is what a unit of weight receives. It only rises, so clamped sources stay clamped.
    level, clamped_before = 0.0, -1
    while True:
        is_clamped = level * weight > cap
        size, clamped, clamped_size, free_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_clamped),
            F.sum(when(is_clamped, cap).otherwise(0)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if clamped <= clamped_before or not free_weight:
            break
        level = (budget * size - clamped_size) / free_weight
        clamped_before = clamped

    target = least(level * weight, cap)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    rest = target - epochs * col("source_size")
    return sources.select(
        "key",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        rest.alias("rest"),
    )


def _find_sampling_cutoffs(
    tickets: DataFrame, bands: DataFrame, quotas: DataFrame, work: Workspace
) -> DataFrame:
    """The draw up to which a source's documents best fill its rest.

    The sizes of the bands tell in which of them that happens, and only that one is put in order.
    """
    before = F.sum("band_size").over(Window.partitionBy("key").orderBy("band")) - col(
        "band_size"
    )
    edges = work.table(
        bands.join(quotas, "key")
        .withColumn("missing", col("rest") - before)
        .filter((col("missing") > 0) & (col("missing") <= col("band_size")))
        .select("key", "band", "missing")
    )
    filled = F.sum("size").over(Window.partitionBy("key").orderBy("draw"))
    brings_nearer = filled - col("size") / 2 <= col("missing")
    before_band = try_subtract(shiftleft("band", _BUCKET_SHIFT), lit(1))
    return (
        tickets.join(edges, ["key", "band"])
        .groupBy("key", "band", "missing", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "last_draw", when(brings_nearer, col("draw")).otherwise(before_band)
        )
        .groupBy("key")
        .agg(F.max("last_draw").alias("last_draw"))
    )
