"""Near-duplicate embedding vectors by spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.graph import BLOCK, components, met_in_blocks, whole_parts
from dockwatch.llm.storage import stored

#: Filters that a pair at exactly the threshold shares on average; about 1 in 50 such pairs share none.
SHARED_FILTERS = 10
#: Vectors without near neighbours that one filter holds on average.
FILTER_SIZE = 16
#: Independent codes among which the filters are divided: filters of one code share directions, so pairs would miss them together.
CODES = 8
#: Most directions in one part of a code.
PART_CODE = 4096


def cap_shares(dim: int, height: float, cosine: float) -> tuple[float, float]:
    """Share of random directions within ``height`` of a unit vector, and of two vectors at ``cosine``."""
    grid = np.linspace(-1, 1, 20001)[1:-1]
    density = np.exp((dim - 3) / 2 * np.log1p(-grid ** 2))
    lower = np.exp((dim - 4) / 2 * np.log1p(-grid ** 2))
    above = np.append(np.cumsum(lower[::-1])[::-1], 0) / lower.sum()
    needed = (height - cosine * grid) / np.sqrt((1 - cosine ** 2) * (1 - grid ** 2))
    both = above[np.searchsorted(grid, needed)]
    inside = grid >= height
    return float(density[inside].sum() / density.sum()), float((density * both)[inside].sum() / density.sum())


@dataclass(frozen=True)
class CapFilters:
    """Structured random codes of filter directions and the height from which a vector passes one.

    The space is turned and split into parts with few random directions each;
    every choice of one direction per part is a filter. That makes many filters
    whose exceeding ones are found without trying all.
    """

    dim: int
    parts: int
    directions: int
    height: float
    seed: int = 1

    @classmethod
    def planned(cls, rows: int, dim: int, cosine: float) -> CapFilters:
        """Filters narrow enough for ``rows`` vectors and many enough for pairs at ``cosine``."""
        heights = np.linspace(0, 0.95, 191)
        shares = [cap_shares(dim, height, cosine) for height in heights]
        at = next((k for k, (single, _) in enumerate(shares) if single * rows <= FILTER_SIZE), len(heights) - 1)
        filters = SHARED_FILTERS / max(shares[at][1], 1e-15) / CODES
        parts = min(max(2, math.ceil(math.log(filters) / math.log(PART_CODE))), max(dim // 4, 1))
        return cls(dim, parts, math.ceil(filters ** (1 / parts)), float(heights[at]))

    @cached_property
    def codes(self) -> list[tuple[np.ndarray, list[np.ndarray]]]:
        random, codes = np.random.default_rng(self.seed), []
        for _ in range(CODES):
            turn = np.linalg.qr(random.normal(size=(self.dim, self.dim)))[0]
            parts = [random.normal(size=(self.directions, len(part))) for part in np.array_split(np.arange(self.dim), self.parts)]
            codes.append((turn, [part / np.linalg.norm(part, axis=1, keepdims=True) / math.sqrt(self.parts) for part in parts]))
        return codes

    def exceeding(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each unit vector the numbers of all filters it passes, in ascending order."""
        vectors = np.pad(vectors, ((0, 0), (0, self.dim - vectors.shape[1])))  # very short ones
        found = [self.passed(vectors, *code) for code in self.codes]
        rows = np.concatenate([at for at, _ in found])
        numbers = np.concatenate([number + k * self.directions ** self.parts for k, (_, number) in enumerate(found)])
        order = np.lexsort((numbers, rows))
        return np.split(numbers[order], np.searchsorted(rows[order], np.arange(1, len(vectors))))

    def passed(self, vectors: np.ndarray, turn: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows and filters of one code: choices that can't reach the height any more are left out part by part."""
        pieces = np.array_split(vectors @ turn, self.parts, axis=1)
        scores = [piece @ part.T for piece, part in zip(pieces, parts, strict=True)]
        reach = np.cumsum([score.max(axis=1) for score in scores][::-1], axis=0)[::-1]
        rows, sums, numbers = np.arange(len(vectors)), np.zeros(len(vectors)), np.zeros(len(vectors), np.int64)
        for k, score in enumerate(scores):
            total = sums[:, None] + score[rows]
            still = reach[k + 1][rows][:, None] if k + 1 < self.parts else 0
            at, choice = np.nonzero(total + still >= self.height)
            rows, sums, numbers = rows[at], total[at, choice], numbers[at] * self.directions + choice
        return rows, numbers


def unit_rows(column: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    rows = np.stack(column.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def part_links(part: pd.DataFrame, cosine: float) -> pd.DataFrame | None:
    """Links found in one filter: for each vector another one linked to it, and how many are.

    A pair counts only in the first of the filters it shares, so that the
    counts of all filters add up.
    """
    vectors, blocks, number = unit_rows(part["vector"]), part["block"].to_numpy(), part["filter"].iat[0]
    near = np.triu(vectors @ vectors.T >= cosine, 1)
    if blocks.min() != blocks.max():
        near &= blocks[:, None] != blocks
    i, j = np.nonzero(near)
    if not i.size:
        return None
    lists = part["filters"].to_numpy()
    earlier = np.full((len(part), max(map(len, lists))), -1, np.int64)
    for row, own in zip(earlier, lists, strict=True):
        row[:len(own)] = np.where(own < number, own, -1)
    width = np.flatnonzero((earlier >= 0).any(axis=0)).max(initial=-1) + 1
    if width:
        first = np.empty(i.size, bool)
        for at in range(0, i.size, 20000):
            mine, other = earlier[i[at:at + 20000], :width], earlier[j[at:at + 20000], :width]
            first[at:at + 20000] = ~((mine[:, :, None] == other[:, None, :]) & (mine[:, :, None] >= 0)).any(axis=(1, 2))
        i, j = i[first], j[first]
    if not i.size:
        return None
    copies, nodes = part["copies"].to_numpy(), part["node"].to_numpy()
    counts = np.bincount(i, copies[j], len(part)) + np.bincount(j, copies[i], len(part))
    label = np.arange(len(part))
    while True:  # within this part every vector takes the smallest row connected to it
        low = label.copy()
        np.minimum.at(low, i, label[j])
        np.minimum.at(low, j, label[i])
        low = low[low]
        if (low == label).all():
            break
        label = low
    linked = np.flatnonzero(counts)
    return pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]], "links": counts[linked].astype(np.int64)})


def linked_vectors(rows: DataFrame, dim: int, count: int, cosine: float, block: int) -> DataFrame:
    """(_node, n_links, component_id) of ``count`` rows of vectors of one length, by the hash of the vector."""
    filters = CapFilters.planned(count, max(dim, 4), cosine)

    @F.pandas_udf("array<long>")
    def exceeding(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([found for at in range(0, len(batch), 500) for found in filters.exceeding(unit_rows(batch.iloc[at:at + 500]))])

    distinct = stored(rows.groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")).withColumn("filters", exceeding("vector")))
    buckets = distinct.select("node", "vector", "copies", "filters", F.explode("filters").alias("filter")).withColumn("bucket", F.col("filter"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_parts(batches):
            if (found := part_links(part, cosine)) is not None:
                yield found

    found = stored(met_in_blocks(buckets, "node", block).mapInPandas(link, "a long, b long, links long"))
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "_a")
    groups = distinct.select("node", "copies", "first_id").join(links, F.col("node") == F.col("_a"), "left").join(
        components(found.select("a", "b")).withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        "node", F.coalesce("component", "node").alias("component"), "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    groups = stored(groups)
    firsts = stored(groups.groupBy("component").agg(F.min("first_id").alias("component_id")))
    return stored(groups.join(firsts, "component").select(F.col("node").alias("_node"), "n_links", "component_id"))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, block: int = BLOCK) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for rows with ``vec_id`` and ``embedding``.

    Vectors are linked at a cosine of ``cosine`` or more. NULL and zero
    vectors and those with NULL or non-finite components link with nothing, and vectors
    only with others of their length. Equal vectors are linked to each
    other and compared once. ``component_id`` is the smallest ``vec_id``
    reachable, and that vector alone is ``kept``.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.col("embedding")).alias("vector"))
    rows = rows.withColumns({"node": F.when(F.col("vector").isNotNull(), F.xxhash64("vector")), "length": F.size("vector")})
    lengths = rows.where("vector is not null").groupBy("length").agg(F.count("*").alias("rows")).orderBy("length").collect()
    members = [linked_vectors(rows.where(F.col("length") == row["length"]), row["length"], row["rows"], cosine, block) for row in lengths]
    members = reduce(DataFrame.union, members, rows.sparkSession.createDataFrame([], "_node long, n_links long, component_id long"))
    answer = rows.join(members, rows["node"] == members["_node"], "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return answer.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
