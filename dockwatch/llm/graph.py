"""Connected components and bounded comparison of large groups, as Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.storage import stored

#: Rows of one block of a large bucket; a task compares two blocks at a time.
BLOCK = 2000


def components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it is connected to.

    ``links`` has long columns ``a`` and ``b`` in any order, repeats and loops
    included. Each round ties every node's larger neighbours to its smallest
    one, then its smaller neighbours likewise, until only stars remain. Nodes are never
    gathered: minima are combined before the shuffle, and each round is
    written to shared storage.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return stored(edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "_a"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both)
        tied = both.join(low, both["a"] == low["_a"]).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        low = smallest(tied)
        joined = tied.join(low, tied["a"] == low["_a"])
        chained = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(chained.union(low.select("_a", "low").toDF("a", "b")).distinct())
        before, now = now, state(edges)
    return edges.select("a", "b").union(edges.select("b", "b").distinct()).toDF("node", "component")


def met_in_blocks(rows: DataFrame, item: str, block: int = BLOCK) -> DataFrame:
    """Lay out rows so that every two rows of a ``bucket`` stand together in one bounded part.

    A bucket of up to two blocks is one part. A larger one is dealt into
    blocks by ``item``; each block alone and every two blocks together make a
    part. Partitions come sorted by ``bucket`` and ``part``; ``block`` tells
    the rows of two blocks apart.
    """
    large = stored(rows.groupBy("bucket").count().where(F.col("count") > 2 * block)
                   .select(F.col("bucket").alias("_bucket"), F.ceil(F.col("count") / block).alias("_blocks")))
    own = F.coalesce(F.pmod(F.xxhash64(F.lit(7), item), "_blocks"), F.lit(0))
    parts = F.transform(F.sequence(F.lit(0).cast("long"), F.coalesce("_blocks", F.lit(1).cast("long")) - 1),
                        lambda other: F.least(F.col("block"), other) * F.coalesce("_blocks", F.lit(1)) + F.greatest(F.col("block"), other))
    return (rows.join(large, rows["bucket"] == large["_bucket"], "left").withColumn("block", own)
            .withColumn("part", F.explode(parts)).drop("_bucket", "_blocks")
            .repartition("bucket", "part").sortWithinPartitions("bucket", "part"))


def whole_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parts of at least two rows from the sorted batches of ``met_in_blocks``."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        bucket, part = batch["bucket"].to_numpy(), batch["part"].to_numpy()
        if held and (held[-1]["bucket"].iat[-1] != bucket[0] or held[-1]["part"].iat[-1] != part[0]):
            if sum(map(len, held)) > 1:
                yield pd.concat(held)
            held = []
        ends = np.append(np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1, len(batch))
        starts = np.append(0, ends[:-1])
        if held and len(ends) > 1:
            yield pd.concat([*held, batch.iloc[:ends[0]]])
            held, starts, ends = [], starts[1:], ends[1:]
        for k in np.flatnonzero(ends[:-1] - starts[:-1] > 1):
            yield batch.iloc[starts[k]:ends[k]]
        held.append(batch.iloc[starts[-1]:])
    if sum(map(len, held)) > 1:
        yield pd.concat(held)
