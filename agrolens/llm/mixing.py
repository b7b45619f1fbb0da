"""Mix document sources to target weights by Pareto order sampling, in Spark expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.llm.common import free_names, stored, uniform, word_count

# Sampling order is first summed in this many slices per source; only the
# slice in which the target is reached is then ordered document by document.
SLICES = 4096
# Documents are weighted in steps of this share of a doubling (about 9%), so
# that chances are worked out per step and not per document.
STEPS = 8


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Target words per source, from one row (source, source_size) per source.

    Sources in code point order (null last) take `weights` in turn and divide
    `share` times all words by them. No target exceeds `max_copies` times its
    source; what is cut off is shared again by weight among the others, until
    none is above. That end state has one common level: a source gets
    weight x level or its limit, whichever is less, and the level is the
    largest that any cut-off point of the sources ordered by limit per weight gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    s = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    s = s.withColumn("_limit", F.col("source_size") * float(max_copies))
    order = [F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    s = s.withColumn("_level", left / F.sum("_weight").over(onward))
    s = s.withColumn("_level", F.max("_level").over(everything))
    return s.select("source", "source_size", F.least("_limit", F.col("_weight") * F.col("_level")).alias("target"))


def expected_copies(steps: DataFrame, max_copies: int) -> DataFrame:
    """`steps` with `whole`, the copies each document takes for certain, `chance`, that of one more, and `rest`, the words left to sampling.

    One row per source and weight step holds `words`, `target` and `weight`.
    Copies expected of a document are proportional to its weight, up to
    `max_copies`, and add up to the target. As with sources, the common factor
    is the largest that any cut-off point gives.
    """
    heaviest = Window.partitionBy("source").orderBy(F.col("weight").desc())
    limited = max_copies * F.coalesce(F.sum("words").over(heaviest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("words") * F.col("weight")).over(heaviest.rowsBetween(0, Window.unboundedFollowing))
    source = Window.partitionBy("source")
    s = steps.withColumn("_factor", F.when(others > 0, (F.col("target") - limited) / others))
    s = s.withColumn("_factor", F.coalesce(F.max("_factor").over(source), F.lit(0.0)))
    s = s.withColumn("_copies", F.least(F.lit(float(max_copies)), F.col("_factor") * F.col("weight")))
    s = s.withColumn("whole", F.floor(F.col("_copies") + 1e-9)).withColumn("chance", F.greatest(F.lit(0.0), F.col("_copies") - F.col("whole")))
    rest = F.col("target") - F.sum(F.col("whole") * F.col("words")).over(source)
    return s.withColumn("rest", F.greatest(F.lit(0.0), rest)).drop("_factor", "_copies")


def _rank(u: Column, chance: Column) -> Column:
    """Pareto rank: odds of the random number over odds of inclusion, brought into 0 to 1."""
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), chance))
    q = u / (1 - u) / (chance / (1 - chance))
    return q / (1 + q)


def with_random(docs: DataFrame, name: str, seed: int, *by: str) -> DataFrame:
    """`docs` with column `name`: a random number that depends on the columns `by` and the seed, and differs between rows equal in `by`.

    Equal rows are numbered for that. Each stored part numbers its own, after
    those of the parts before, so no task holds all copies of one row.
    """
    same, zero = F.xxhash64(*[F.col(c).cast("string") for c in by]), F.lit(0).cast("bigint")
    if docs.groupBy(same.alias("same")).count().where("count > 1").isEmpty():
        return docs.withColumn(name, uniform(seed, same, zero))
    row, joined, repeat = free_names(docs, "row_number", "repeated_row", "repeat_number")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "mix-rows")  # numbers only last once written
    index = rows.select(F.col(row).alias("row"), same.alias("same"), F.shiftright(row, 33).alias("part"))
    earlier = Window.partitionBy("same").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = index.groupBy("same", "part").count().select("same", "part", F.coalesce(F.sum("count").over(earlier), zero).alias("before"))
    within = F.row_number().over(Window.partitionBy("same", "part").orderBy("row")) - 1
    repeats = index.withColumn("within", within).join(before, ["same", "part"]).select(F.col("row").alias(joined), (F.col("before") + F.col("within")).alias(repeat))
    rows = rows.join(stored(repeats.where(F.col(repeat) > 0), "mix-repeats"), F.col(row) == F.col(joined), "left")
    return rows.withColumn(name, uniform(seed, same, F.coalesce(F.col(repeat), zero))).drop(row, joined, repeat)


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5.0, 2.0, 1.0), max_copies: int = 2,
                text: str = "text", key: str = "doc_id", source: str = "source", priority: str | None = None,
                length_power: float = 0.25, seed: int = 7) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    Returns `docs` with `size` (words), `source_size` (words of its source),
    `target` (words the mix wants of that source) and `copies`. Columns of
    these names in `docs` are replaced.

    Within a source, the copies expected of a document grow with its size to
    the power `length_power`: long documents are rarer and cost more of the
    target when left to chance. With `priority`, a column of positive numbers,
    they are also proportional to that (null, not positive or not finite
    counts as 1). Whole copies are taken for certain. The fractions are
    inclusion chances of a Pareto sample: documents are ordered by random odds
    over inclusion odds and taken from the front while the remaining target
    has room; then the one document that best fits the remaining gap is added.

    Random numbers come from `seed` and a row's key, text, source and
    priority, so reruns agree. Each row is drawn by itself, also where keys
    are null or repeated and where whole rows are repeated. Null or empty texts have size 0; an empty table gives an
    empty result.
    """
    columns = docs.columns
    drawn, size, step = free_names(docs, "random_number", "mix_size", "mix_step")
    docs = with_random(docs, drawn, seed, *dict.fromkeys(c for c in (key, text, source, priority) if c))
    docs = docs.withColumn(size, word_count(F.col(text)))
    doublings = length_power * F.log2(F.greatest(F.col(size), F.lit(1)).cast("double"))
    if priority:
        p = F.col(priority).cast("double")
        doublings = doublings + F.log2(F.when((p > 0) & (p < float("inf")), p).otherwise(1.0))
    docs = docs.withColumn(step, F.round(doublings * STEPS).cast("int"))
    small = stored(docs.select(F.col(source).cast("string").alias("source"), F.col(size).alias("size"), F.col(step).alias("step"), F.col(drawn).alias("u")), "mix-sizes")
    steps = small.groupBy("source", "step").agg(F.sum("size").alias("words"))
    targets = source_targets(steps.groupBy("source").agg(F.sum("words").alias("source_size")), share, weights, max_copies)
    steps = steps.withColumn("weight", F.pow(F.lit(2.0), F.col("step") / STEPS)).join(
        targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    plan = stored(expected_copies(steps, max_copies).drop("words", "weight"), "mix-targets")

    p = plan.where("rest > 0 and chance > 0").select(F.col("source").alias("_s"), F.col("step").alias("_step"), "rest", "chance")
    ranked = small.join(p, F.col("source").eqNullSafe(F.col("_s")) & (F.col("step") == F.col("_step"))).select(
        "source", "size", "rest", _rank(F.col("u"), F.col("chance")).alias("rank"))
    ranked = ranked.withColumn("slice", F.floor(F.col("rank") * SLICES))
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edge = slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    edge = edge.where("before < rest and before + words >= rest").select(
        F.col("source").alias("_s"), F.col("slice").alias("_slice"), "before")
    near = ranked.join(edge, F.col("source").eqNullSafe(F.col("_s")) & (F.col("slice") == F.col("_slice")))
    near = near.withColumn("so_far", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    cut = near.groupBy("source").agg(
        F.coalesce(F.min(F.when(F.col("so_far") > F.col("rest"), F.col("rank"))), F.first((F.col("slice") + 1) / SLICES)).alias("limit"),
        (F.first("rest") - F.coalesce(F.max(F.when(F.col("so_far") <= F.col("rest"), F.col("so_far"))), F.first("before"))).alias("gap"))
    cut = stored(cut.withColumnRenamed("source", "_s"), "mix-cut")
    after = ranked.join(cut, F.col("source").eqNullSafe(F.col("_s"))).where("rank >= limit and abs(size - gap) < gap")
    fill = after.groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "rank"))["rank"].alias("fill"))
    fill = fill.withColumnRenamed("source", "_f")
    plan = plan.join(cut.select("_s", "limit"), F.col("source").eqNullSafe(F.col("_s")), "left")
    plan = plan.join(fill, F.col("source").eqNullSafe(F.col("_f")), "left").drop("_s", "_f")

    results = ("size", "source_size", "target", "copies")
    kept = [F.col(c) for c in columns if c.lower() not in results]
    names = dict(zip(plan.columns, free_names(docs, *(f"mix_plan_{c}" for c in plan.columns))))
    plan = stored(plan.select([F.col(c).alias(n) for c, n in names.items()]), "mix-plan")
    at = {c: F.col(n) for c, n in names.items()}
    r = _rank(F.col(drawn), at["chance"])
    sampled = (at["rest"] > 0) & (at["chance"] > 0) & ((r < F.coalesce(at["limit"], F.lit(0.0))) | F.coalesce(r == at["fill"], F.lit(False)))
    return docs.join(plan, F.col(source).cast("string").eqNullSafe(at["source"]) & (F.col(step) == at["step"])).select(
        *kept, F.col(size).alias("size"), at["source_size"].alias("source_size"), at["target"].alias("target"),
        (at["whole"] + sampled.cast("int")).cast("int").alias("copies"))


def take_copies(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: `columns` of every document, repeated `copies` times."""
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns)
