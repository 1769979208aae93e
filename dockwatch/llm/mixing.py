"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm.storage import stored
from dockwatch.llm.words import spaced_words

#: Steps into which a source's sampling order is summed before single documents are looked at.
CELLS = 4096


def sized(docs: DataFrame) -> DataFrame:
    """Add ``size`` (words; 0 for NULL text) and ``order_key``, a document's place in the sampling order.

    The key is exponential with the document's quality weight as its rate:
    taking the smallest keys first is a weighted sample without replacement.
    The weight is the share of characters that are not markup symbols, at
    least 0.1. The key depends on id and text alone, so reruns agree.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]"))
    weight = F.greatest(F.lit(0.1), 1 - symbols / F.greatest(F.length(text), F.lit(1)))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / F.lit(float(2 ** 53))
    return docs.withColumns({"size": F.size(spaced_words(F.col("text"))).cast("long"), "order_key": -F.log(uniform) / weight})


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Word targets of the sources: shares by weight, none above ``max_epochs`` times its size.

    ``sources`` has one row per source. Sources are ordered by name, NULL last,
    and take the weights in turn. What a full source can't take goes to the
    others by weight: all others end at the same words per unit of weight,
    which is the largest of the levels found by filling sources in the order in which
    they become full. The windows run over this one-row-per-source summary.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("rank", F.row_number().over(by_name))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("fills_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    left = lambda column: F.sum(column).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0.0))
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (ranked.withColumn("weight", weight).withColumn("cap", cap).withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level", words_left / left("weight"))
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def sampling_cuts(docs: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source: size, target, complete epochs, and where the last partial epoch ends.

    Sizes are summed by steps of the sampling order first; only the one step
    of each source in which its target is reached is ordered document by document.
    """
    cell = F.floor(CELLS * (1 - F.exp(-F.col("order_key"))))
    docs = docs.select("source", "size", "order_key", cell.alias("cell"))
    cells = stored(docs.groupBy("source", "cell").agg(F.sum("size").alias("words")))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    plan = stored(targets.withColumn("epochs", epochs).withColumn("rest", budget - epochs * F.col("source_size")))

    to_here = lambda order: Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    goal = plan.select(F.col("source").alias("_source"), "rest")
    summed = cells.withColumn("end", F.sum("words").over(to_here("cell"))).withColumn("before", F.col("end") - F.col("words"))
    step = stored(summed.join(goal, summed["source"].eqNullSafe(goal["_source"])).where("before < rest and rest <= end")
                  .select("_source", F.col("cell").alias("_cell"), (F.col("rest") - F.col("before")).alias("missing")))
    inside = docs.join(step, docs["source"].eqNullSafe(step["_source"]) & (docs["cell"] == step["_cell"])).groupBy("source", "order_key").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies"), F.first("missing").alias("missing"))
    last = (inside.withColumn("end", F.sum("words").over(to_here("order_key"))).withColumn("before", F.col("end") - F.col("words"))
            .where("before < missing and missing <= end")
            .select(F.col("source").alias("_source"), F.col("order_key").alias("last_key"),
                    F.floor((F.col("missing") - F.col("before")) / F.col("copies")).cast("long").alias("last_words")))
    return stored(plan.join(last, plan["source"].eqNullSafe(last["_source"]), "left").drop("_source", "rest"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words, repeats counted) to sized documents.

    ``docs`` come from ``sized``. Every source gives complete passes over all
    its documents first; the rest of its target is a weighted sample, whose
    last document is taken in part, so that the source meets its target.
    Documents without words take 0. Rows repeated in full share one place in
    the order. A NULL source is a source of its own.
    """
    cuts = sampling_cuts(docs, weights, max_epochs).withColumnRenamed("source", "_source")
    docs = docs.drop("source_size", "target", "taken", "epochs", "last_key", "last_words")
    partial: Column = (F.when(F.col("order_key") < F.col("last_key"), F.col("size"))
                       .when(F.col("order_key") == F.col("last_key"), F.col("last_words")).otherwise(0))
    return (docs.join(cuts, docs["source"].eqNullSafe(cuts["_source"]), "left")
            .withColumn("taken", F.col("epochs") * F.col("size") + partial)
            .drop("_source", "epochs", "last_key", "last_words"))
