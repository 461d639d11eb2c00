"""Mixing sources to target weights by repeating or thinning out their documents.

A source's rate is its target size over its size. A document comes ``floor(rate)`` times, and once
more with a probability equal to the rest of the rate. The draw is a hash of the document's id, so
it is the same on every run and on every retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored, words
from tidewater.sources.lake import read_table

#: Hash seeds tried per source; the one whose draws come nearest to the target is used.
SEEDS = 32


def _draw(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that follows from the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(2**53))


def _draw_key(id_col: str, text_col: str) -> Column:
    """What a document's draw depends on: its id, or its text where the id is null."""
    return F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(text_col))


def source_targets(sizes: DataFrame, weights: list[float], max_repeat: float) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, take ``weights`` in turn and share the sum of all sizes
    by weight. No target exceeds ``max_repeat`` times its source's size; what a source can't take is
    shared by weight among the others, so that all uncapped sources get the same level per weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(turns, place % len(weights)))
    # Sources reach their cap in the order of size per weight. If exactly the sources before this
    # one were capped, the rest would share this level; the true level is the highest of them,
    # because capping any other set of sources leaves less to share or gives away too much.
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("source_size") / F.col("weight")).rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("source_size").over(earlier), F.lit(0)) * float(max_repeat)
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    cap = F.col("source_size") * float(max_repeat)
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(cap, F.col("level") * F.col("weight")).alias("target"))
    )


def source_rates(sized: DataFrame, weights: list[float], max_repeat: float) -> DataFrame:
    """Per source of ``sized(draw_key, source, size)``: size, target, whole copies, chance and seed.

    A single draw per document leaves a source with a few very long documents off its target, so
    ``SEEDS`` seeds are tried, all in one pass, and each source uses the one that comes nearest.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeat))))
    targets = (
        source_targets(sizes, weights, max_repeat)
        .withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .withColumn("copies", F.floor("rate").cast("int"))
        .withColumn("chance", F.col("rate") - F.col("copies"))
    )
    targets = stored(targets, "source-targets")
    trial = sized.join(targets.select(F.col("source").alias("_s"), "chance"), F.col("source").eqNullSafe(F.col("_s")))
    sums = [
        F.sum(F.when(_draw(F.col("draw_key"), F.lit(seed)) < F.col("chance"), F.col("size")).otherwise(0)).alias(f"taken_{seed}")
        for seed in range(SEEDS)
    ]
    taken = trial.groupBy("_s").agg(*sums)
    wanted = F.col("target") - F.col("copies") * F.col("source_size")
    misses = F.array(*[F.struct(F.abs(F.col(f"taken_{seed}") - wanted), F.lit(seed).alias("seed")) for seed in range(SEEDS)])
    best = targets.join(taken, F.col("source").eqNullSafe(F.col("_s"))).withColumn("seed", F.array_min(misses)["seed"])
    return stored(best.select("source", "source_size", "target", "copies", "chance", "seed"), "source-rates")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col),
        _draw_key(id_col, text_col).alias("draw_key"),
        F.col(source_col).alias("source"),
        F.size(words(F.col(text_col))).cast("long").alias("size"),
    )


def _times() -> Column:
    """How often the mix takes a document that is joined to its source's rate."""
    return F.col("copies") + (_draw(F.col("draw_key"), F.col("seed")) < F.col("chance")).cast("int")


def mixture(
    docs: DataFrame,
    weights: list[float],
    max_repeat: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes.

    A null text has no words, and a null source is a source of its own. Equal rows get equal draws.
    """
    sized = stored(_sized(docs, id_col, text_col, source_col), "document-sizes")
    rates = source_rates(sized, weights, max_repeat).withColumnRenamed("source", "_s")
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("_s")))
    return joined.select(id_col, "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))


def mix(
    docs: DataFrame,
    weights: list[float],
    max_repeat: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Write out the mix: every document as many times as it is taken, with its columns unchanged."""
    sized = _sized(docs, id_col, text_col, source_col).drop(id_col)
    rates = source_rates(stored(sized, "document-sizes"), weights, max_repeat)
    rates = rates.select(F.col("source").alias("_s"), "copies", "chance", "seed")
    rows = docs.select(F.struct("*").alias("row"), _draw_key(id_col, text_col).alias("draw_key"))
    return (
        rows.join(rates, F.col(f"row.{source_col}").eqNullSafe(F.col("_s")))
        .select("row", F.explode(F.array_repeat(F.lit(0), _times())))
        .select("row.*")
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents with source weights 5, 2 and 1 in turn, none above three times its size."""
    return mixture(read_table(spark, data_dir, "documents"), weights=[5, 2, 1], max_repeat=3.0)
