"""Mix sources to target weights by repeating or thinning their documents.

The words of every source are summed, target weights are turned into a repetition rate per
source, and every document is taken ``floor(rate)`` times, plus once more with a probability
equal to the rest of the rate. That draw comes from a hash of the document, so reruns agree.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobalake.llm.common import bounded_broadcast, documents, free_name, stored

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the corpus.
BUDGET = 1.5
#: No source, and so no document, is taken more often than this.
MAX_REPEATS = 2.0


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, budget: float = BUDGET,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words per source, from rows ``source, size``.

    Sources share ``budget`` times all words by weight. A source whose share exceeds
    ``max_repeats`` times its size stops there, and the others share the excess by weight. So
    every target is the lesser of its limit and ``level * weight``, with one level for all. Sources
    are met in order of limit per weight; the level is right at the first source that it leaves
    below its limit. The windows here run over one row per source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    limited = (totals.withColumn("weight", weight).withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
               .withColumn("total", F.lit(float(budget)) * F.sum("source_size").over(everything)))
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = limited.withColumn("level", level)
    right = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return (levels.withColumn("right", right["level"])
            .select("source", "source_size", F.coalesce(F.least("cap", F.col("right") * F.col("weight")), F.col("cap")).alias("target")))


def copies_taken(rate: Column, *identity: Column) -> Column:
    """``floor(rate)`` plus one with the probability of the fraction, drawn by hash."""
    draw = F.pmod(F.xxhash64(*identity, F.lit("mix")), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, budget: float = BUDGET,
             max_repeats: float = MAX_REPEATS) -> DataFrame:
    """What the mix takes: ``doc_id, source, size, source_size, target, copies`` per document.

    Null texts have no words. Documents without a source form one source of their own, the last
    by name. Rows that agree in id, source and size are taken equally often. A corpus without
    words is taken not at all.
    """
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix-sizes")
    targets = bounded_broadcast(stored(source_targets(sizes, weights, budget, max_repeats), "mix-targets"))
    joined = sizes.join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    return (joined.withColumn("copies", copies_taken(rate, F.col("doc_id"), F.col("source"), F.col("size")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, budget: float = BUDGET,
                  max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns."""
    rate, source, size, copy = (free_name(docs, c) for c in ("mix_rate", "mix_source", "mix_size", "mix_copy"))
    sizes = stored(docs.select("source", count_words(F.col("text")).alias("size")).groupBy("source").agg(F.sum("size").alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, budget, max_repeats), "mix-targets")
    rates = targets.select(F.col("source").alias(source), F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias(rate))
    joined = docs.join(bounded_broadcast(rates), docs["source"].eqNullSafe(F.col(source)))
    taken = copies_taken(F.col(rate), docs["doc_id"], docs["source"], F.col(size))
    return (joined.withColumn(size, count_words(docs["text"])).withColumn(copy, F.explode(F.array_repeat(F.lit(1), taken.cast("int"))))
            .select(*[docs[c] for c in docs.columns]))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    plan = plan_mix(documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
