"""Mixing of sources to target weights by whole copies and a Pareto order sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolytics.llm.common import broadcast_if_small, read_table

# Slices of the sampling order for which words are summed before single documents are looked at.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Words that each source should give: ``share`` of all words, split by weight, at most ``max_repeats`` times its own.

    ``sizes`` has one row per source (``source``, ``source_size``). Weights
    repeat over the sources in code-point order, null last. What a capped
    source cannot give is shared out by weight again; the level at which that
    ends is the highest of the levels reached when sources are capped one after
    the other, the soonest full first.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    fullest = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    return (sizes.withColumn("weight", weight).withColumn("limit", max_repeats * F.col("source_size"))
            .withColumn("fill", F.col("limit") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(fullest), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fullest), F.lit(0.0))))
            .select("source", "source_size",
                    F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target")))


def measured(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``size`` (words), ``chance`` (a fixed random number between 0 and 1) and ``text_hash`` to the documents."""
    return docs.withColumns({
        "size": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "text_hash": F.xxhash64("text"),
        "chance": (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 50)) + 0.5) / (1 << 50)})


def _drawn(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document to its source's plan and add its place in the sampling order.

    Inclusion odds are the source's odds of one more copy, times a factor that
    grows slowly with length: of two documents, the longer one is likelier to be repeated.
    """
    plan = plan.withColumnRenamed("source", "_source")
    odds = F.col("extra") / (1 - F.col("extra")) * F.log2(F.col("size") + 2)
    return (docs.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("draw", F.when(F.col("extra") > 0, F.col("chance") / (1 - F.col("chance")) / odds))
            .withColumn("slice", F.floor(SLICES * F.col("draw") / (1 + F.col("draw"))).cast("int")))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Per source: its size and target, the copies every document gets, and where the sample of one more copy ends.

    ``sized`` comes from ``measured``. The sample takes documents in Pareto
    order (random odds divided by inclusion odds, smallest first) until its
    words are as near to what the whole copies leave open as one document
    allows. Words are summed per slice of that order first, so only the
    documents of the one slice in which a source's sample ends are sorted,
    however large the source is.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (source_targets(sizes, weights, share, max_repeats)
            .withColumn("whole", F.floor(copies)).withColumn("extra", copies - F.floor(copies))
            .withColumn("open", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint())
    drawn = _drawn(sized, plan).filter("extra > 0")
    by_source = Window.partitionBy("source")
    before = by_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (drawn.groupBy("source", "slice", "open").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .filter((F.col("before") <= F.col("open")) & (F.col("open") < F.col("before") + F.col("words")))
            .select(F.col("source").alias("_source"), F.col("slice").alias("last_slice"), "before").checkpoint())
    order = F.struct("draw", "doc_id", "text_hash")
    ahead = by_source.orderBy("draw", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    last = (drawn.join(broadcast_if_small(ends), F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("last_slice")))
            .withColumn("ahead", F.col("before") + F.coalesce(F.sum("size").over(ahead), F.lit(0)))
            .filter(F.col("ahead") + F.col("size") / 2 <= F.col("open"))
            .groupBy(F.col("source").alias("_last")).agg(F.max(order).alias("last")))
    return (plan.join(ends.drop("before"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .join(last, F.col("source").eqNullSafe(F.col("_last")), "left").drop("_last").checkpoint())


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` (how often the mix takes the document) and ``taken`` (its words times that)."""
    within = (F.col("slice") < F.col("last_slice")) | (
        (F.col("slice") == F.col("last_slice")) & (F.struct("draw", "doc_id", "text_hash") <= F.col("last")))
    once_more = F.when(F.col("extra") > 0, F.when(F.col("last_slice").isNull(), 1).otherwise(F.coalesce(within, F.lit(False)).cast("int")))
    return (_drawn(sized, plan).withColumn("copies", (F.col("whole") + F.coalesce(once_more, F.lit(0))).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("whole", "extra", "open", "draw", "slice", "last_slice", "last"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    Needs ``doc_id``, ``text`` and ``source``. A null source is a source of its
    own. Documents without words fill no target and are taken like others of
    their source. Rows that agree in id and text share their random number and
    are taken or left together. An empty table gives an empty mix.
    """
    plan = mixing_plan(measured(docs.select("doc_id", "text", "source")).drop("text").checkpoint(), weights, share, max_repeats)
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "text", "source")
    return (with_copies(measured(own), plan).filter("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source: sources weigh 3, 1, 2 in turn and share 150% of all words, none more than twice its own."""
    sized = measured(read_table(spark, folder, "documents").select("doc_id", "text", "source")).drop("text").checkpoint()
    return with_copies(sized, mixing_plan(sized)).select("doc_id", "size", "source_size", "target", "taken")
