"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times. The mean is its source's target
repetition rate, and the draw inverts the distribution at a hash of the document, so a rerun or a
retried task repeats the same documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.llm.tables import read

FLATTENING = 0.7
"""Without given weights, a source's weight is its size to this power: small sources gain, large ones lose."""


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, volume: float = 1.0,
                     source: str = "source", text: str = "text") -> DataFrame:
    """Per source, how often its documents are to be repeated on average.

    A source's share of the mixed characters is its weight over the sum of weights; the mix has `volume`
    times the characters of the input. A source without a given weight is left out of the mix. Null is a
    source like any other.
    """
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.coalesce(F.length(F.col(text)), F.lit(0)) + 1).cast("double").alias("_size"))
    if weights is None:
        weight = F.pow("_size", F.lit(FLATTENING))
    else:
        pairs = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        weight = F.coalesce(F.try_element_at(F.create_map(*pairs), F.coalesce("_source", F.lit(""))), F.lit(0.0))
    totals = sizes.withColumn("_weight", weight).agg(F.sum("_size").alias("_all"), F.sum("_weight").alias("_weights"))
    share = weight / F.col("_weights")
    return sizes.crossJoin(F.broadcast(totals)).select(  # the totals are a single row
        "_source", F.coalesce(F.lit(volume) * F.col("_all") * F.try_divide(share, "_size"), F.lit(0.0)).alias("_rate"))


def _cumulative(rates: DataFrame) -> DataFrame:
    """Per source, the array of Poisson probabilities of at most 0, 1, 2, ... repetitions."""
    last = F.ceil(F.col("_rate") + 12 * F.sqrt("_rate") + 20).cast("int")
    steps = rates.select("_source", "_rate", F.explode(F.sequence(F.lit(0), last)).alias("_k"))
    upto = Window.partitionBy("_source").orderBy("_k")
    log_factorial = F.sum(F.when(F.col("_k") > 0, F.log("_k")).otherwise(0.0)).over(upto)
    exactly = F.when(F.col("_rate") > 0, F.exp(F.col("_k") * F.log("_rate") - F.col("_rate") - F.col("_f")))
    return (steps.withColumn("_f", log_factorial)
            .withColumn("_p", F.coalesce(exactly, (F.col("_k") == 0).cast("double")))
            .withColumn("_c", F.sum("_p").over(upto))
            .groupBy("_source").agg(F.sort_array(F.collect_list("_c")).alias("_cumulative")))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, volume: float = 1.0, seed: int = 7,
                key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Repeat documents so that their sources reach target weights, in a random order over all partitions.

    Returns the input's columns; each row is there as often as its draw says, perhaps not at all. Rows
    that are equal in key and text draw alike. A null text counts as empty. An empty table gives an empty
    one. The small table of sources is joined by the planner's choice, so a source that holds most rows
    is split like any skewed join.
    """
    names = docs.columns
    rates = _cumulative(repetition_rates(docs, weights, volume, source, text)).toDF("__source", "__cumulative")
    drawn = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    uniform = (F.shiftrightunsigned(drawn, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    joined = docs.withColumn("__draw_u", uniform).join(rates, F.col(source).eqNullSafe(F.col("__source")))
    count = F.size(F.filter("__cumulative", lambda c: c < F.col("__draw_u")))
    copies = joined.withColumn("__draw_n", count).where("__draw_n > 0").withColumn("__draw_copy", F.explode(F.sequence(F.lit(1), F.col("__draw_n"))))
    place = F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text), F.col("__draw_copy"))
    shuffled = copies.select(*[F.col(f"`{c}`") for c in names], place.alias("__draw_place"))
    return shuffled.repartition("__draw_place").sortWithinPartitions("__draw_place").drop("__draw_place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the folder, mixed to flattened source weights at the input's volume."""
    return mix_sources(read(spark, data_dir, "documents"))
