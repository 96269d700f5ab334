"""Mix sources to target weights and put their documents in training order.

Every source gets a share of the words by its weight, up to a number of passes over it.  Its documents are laid out
in a random but fixed order along its share of words.  A curriculum says how the demand for a source changes in the
course of training; turning that cumulative demand around gives every document its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargowatch.llm.rows import row_id, text_key
from cargowatch.llm.text import words_of
from cargowatch.session import materialize

SLICE_ROWS = 20_000  # documents of a source that are summed up together


def ranked_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for sources by code point, null last; heavier ones come later in training."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = (rank - 1) % 3 + 1
    return sources.select("source", weight.cast("double").alias("weight"), (2 - weight / 2).alias("early"))


def source_targets(sizes: DataFrame, weights: DataFrame, passes: int) -> DataFrame:
    """Words to take from each source (source, source_size, n_docs): by weight, but never over ``passes`` times its size.

    What a full source can't take is shared among the others by weight.  With sources in the order in which they
    fill up, the level of filling is the highest that any of them would reach if all before it were full.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(passes * F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum(passes * F.col("source_size")).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    joined = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    level = joined.withColumn("_level", (F.sum("source_size").over(everything) - full) / open_weight)
    level = level.withColumn("_level", F.max("_level").over(everything))
    return level.withColumn("target", F.least(F.col("_level") * F.col("weight"), (passes * F.col("source_size")).cast("double"))).drop("_level")


def mix(docs: DataFrame, size: Column, weigh=ranked_weights, passes: int = 3) -> DataFrame:
    """How often, and when, training reads every document.

    ``size`` is a document's number of words (null counts as 0).  ``weigh`` turns a table of sources into source,
    weight (over 0) and early: the demand at the start of training relative to the mean, from 0 to 2.  Documents
    are read whole, up to ``passes`` times.  A null source is a source of its own.  Repeated rows are documents of
    their own.  Sources without words keep each document once.  An empty table gives no rows.

    Returns document (all columns of ``docs``), size, source_size, target, taken (words) and positions: one number from 0
    to 1 for each time it is read, in order.
    """
    rows = docs.select(F.struct("*").alias("document"), "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id").alias("draw"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weigh(sizes), passes).withColumnRenamed("source", "_source")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("slice", F.pmod("draw", F.ceil(F.col("n_docs") / SLICE_ROWS)))

    # Words before a document: those in slices before its own, and those before it in its slice.
    slices = docs.select("source", F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id").alias("draw"))
    slices = slices.join(sizes.select(F.col("source").alias("_source"), "n_docs"), F.col("source").eqNullSafe(F.col("_source")))
    slices = slices.groupBy("_source", F.pmod("draw", F.ceil(F.col("n_docs") / SLICE_ROWS)).alias("_slice")).agg(F.sum("size").alias("slice_size"))
    before = F.sum("slice_size").over(Window.partitionBy("_source").orderBy("_slice")) - F.col("slice_size")
    slices = slices.select("_source", "_slice", before.alias("before"))
    rows = rows.join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
    inside = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("middle", F.col("before") + inside - F.col("size") / 2)

    reads = F.when(F.col("source_size") == 0, 1).otherwise(F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")))
    reads = F.greatest(F.lit(0), F.least(F.lit(passes), reads)).cast("int")
    early, late = F.col("early"), 2 - F.col("early")

    def position(k: Column) -> Column:
        """When cumulative demand, which grows from rate early to rate late, reaches the k-th reading."""
        share = F.coalesce((k * F.col("source_size") + F.col("middle")) / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.5))
        bent = (F.sqrt(F.greatest(early * early + 2 * (late - early) * share, F.lit(0.0))) - early) / F.nullif(late - early, F.lit(0.0))
        return F.coalesce(bent, share)

    positions = F.when(F.col("reads") > 0, F.transform(F.sequence(F.lit(0), F.col("reads") - 1), position)).otherwise(F.array().cast("array<double>"))
    return rows.withColumn("reads", reads).select(
        "document", "size", "source_size", "target", (F.col("size") * F.col("reads")).alias("taken"), positions.alias("positions")
    )


def in_training_order(docs: DataFrame, passes: int = 3) -> DataFrame:
    """The rows of ``docs``, each as often as it is read, range-sorted by training position.

    Positions are worked out without the texts, which then move twice: to their positions, and into order.  Rows
    equal in id and text are read alike.
    """
    sizes = docs.select(row_id().alias("doc_id"), "source", text_key().alias("key"), F.size(words_of(F.col("text"))).alias("size"))
    mixed = mix(materialize(sizes, "sizes"), F.col("size"), passes=passes)
    reads = mixed.groupBy(F.col("document.doc_id").alias("_id"), F.col("document.key").alias("_key")).agg(F.max("positions").alias("_positions"))
    rows = docs.select(F.struct("*").alias("_row"), row_id().alias("_id"), text_key().alias("_key")).join(reads, ["_id", "_key"])
    return rows.select("_row", F.explode("_positions").alias("_position")).orderBy("_position").select("_row.*")
