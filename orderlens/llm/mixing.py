"""Mix sources to target weights with hash-threshold histograms.

Each source gets a budget of words.  Every document has a fixed hash; a source
takes whole copies of all its documents for the whole part of budget / size and,
for the rest, one more copy of the documents whose hash lies below the source's
threshold.  The threshold comes from histograms of words by source and leading
hash bits: one over everything finds the bucket in which the budget runs out, a
second one refines only that bucket.  Nothing is sorted, and the result depends
on the rows alone.

Null text has size 0; a null source is a source of its own, placed last.  Rows
equal in id and text share a hash and are taken together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import broadcast_if_small, materialize

BLANK_RUN = "[\\x20\\x09-\\x0D]+"
LEVEL_BITS = 12


def count_words(text: Column) -> Column:
    """Number of runs of characters that are not white space."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Per source: its size and its target, in words.

    Weights go round the sources in code-point order.  Targets share the total
    size by weight but stop at ``max_repeats`` times the source's size.  The
    excess goes to the others by weight, which ends where every open source has
    the same ratio of target to weight: sources are closed in the order of cap
    over weight until that ratio fits all that are left.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = totals.withColumn("weight", F.get(cycle, (order % len(weights)).cast("int"))).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_repeats))
    )
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    closed = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    ratio = (F.sum("source_size").over(everything) - closed) / still_open
    levelled = weighed.withColumn("ratio", ratio).withColumn(
        "level", F.max(F.when(F.col("ratio") * F.col("weight") <= F.col("cap"), F.col("ratio"))).over(everything)
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return levelled.select("source", "source_size", target.alias("target"))


def _bucket(hash_value: Column, level: int) -> Column:
    """Leading bits of a non-negative 63-bit hash, down to the given level."""
    return F.shiftright(hash_value, 63 - LEVEL_BITS * level)


def _boundary(rows: DataFrame, level: int, budget: str) -> DataFrame:
    """Per source: the bucket in which its budget runs out and what is left for it there."""
    bucketed = rows.groupBy("source", _bucket(F.col("hash"), level).alias("bucket")).agg(
        F.sum("size").alias("words"), F.first(budget).alias("budget")
    )
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    filled = bucketed.withColumn("upto", F.sum("words").over(upto))
    crossing = filled.where(F.col("upto") > F.col("budget"))
    return crossing.groupBy("source").agg(
        F.min_by(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("left"), "words"), "bucket")
        .alias("edge")
    ).select("source", "edge.*")


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3
) -> tuple[DataFrame, DataFrame]:
    """The sized rows (doc_id, source, size, hash) and the plan of each source.

    Plan: source, source_size, target, copies (whole copies of every document)
    and threshold (documents with a smaller hash get one more copy).
    """
    sized = materialize(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), row_hash().alias("hash")), "mix-sizes"
    )
    targets = source_targets(sized, weights, max_repeats)
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = materialize(
        targets.withColumn("copies", copies).withColumn(
            "rest", F.col("target") - F.col("copies") * F.col("source_size")
        ),
        "mix-budgets",
    )
    small = broadcast_if_small(budgets.select(F.col("source").alias("s"), "rest"))
    open_rows = sized.join(small, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") > 0)).drop("s")
    first = materialize(_boundary(open_rows, 1, "rest"), "mix-edges")
    edge = broadcast_if_small(first.select(F.col("source").alias("s"), F.col("bucket").alias("b"), "left"))
    inside = sized.join(
        edge, F.col("source").eqNullSafe(F.col("s")) & (_bucket(F.col("hash"), 1) == F.col("b")) & (F.col("size") > 0)
    ).drop("s", "b")
    # The last bucket is taken or left whole, whichever comes nearer to the budget.
    second = _boundary(inside, 2, "left").select(
        F.col("source").alias("s"),
        F.shiftleft(
            F.col("bucket") + F.when(F.col("left") * 2 > F.col("words"), 1).otherwise(0), 63 - 2 * LEVEL_BITS
        ).alias("threshold"),
    )
    plan = budgets.join(second, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source",
        "source_size",
        "target",
        F.col("copies").cast("long"),
        F.coalesce("threshold", F.lit(0).cast("long")).alias("threshold"),
    )
    return sized, materialize(plan, "mix-plan")


def row_hash() -> Column:
    """A document's place between 0 and 2**63, from its id and text."""
    return F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**63 - 1))


def with_copies(rows: DataFrame, plan: DataFrame, source: Column, hash_value: Column) -> DataFrame:
    """Add the plan's columns and ``times``, the number of copies that the mix takes of each row."""
    small = broadcast_if_small(plan.withColumnRenamed("source", "s"))
    times = F.col("copies") + F.when(hash_value < F.col("threshold"), 1).otherwise(0)
    return rows.join(small, source.eqNullSafe(F.col("s"))).withColumn("times", times).drop("s")


def mix_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (words, repeats counted)."""
    sized, plan = plan_mix(docs, weights, max_repeats)
    return with_copies(sized, plan, F.col("source"), F.col("hash")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source"
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The documents of the mix in the columns of ``docs``; one taken n times is n rows."""
    _, plan = plan_mix(docs, weights, max_repeats)
    rows = docs.select(F.struct("*").alias("row"), row_hash().alias("hash"))
    taken = with_copies(rows, plan, F.col("row.source"), F.col("hash")).where("times > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))
    return taken.select("row", copies.alias("copy")).select("row.*")
