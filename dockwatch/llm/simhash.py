"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.graph import BLOCK, components, met_in_blocks, whole_parts
from dockwatch.llm.storage import stored

BITS = 64
SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, ends[min(shingle, len(words)) - 1:], strict=False)], np.uint64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """``fingerprint`` of a text column."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return compute(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one keeps no differing bit of any pair within ``radius``.

    Each bit gets a nonzero vector of radius + 1 binary digits, and each
    nonzero vector of that length one mask: the bits whose vectors have an odd
    number of digits in common with it. The vectors of up to ``radius`` differing bits can't
    span the whole space, so some mask is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << bit for bit in range(BITS) if (mask & vectors[bit % len(vectors)]).bit_count() % 2) for mask in vectors]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever pairs within ``distance`` connect, at most one per fingerprint."""
    links, rest = [], np.unique(prints)
    while rest.size > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and rest.size:
            one = frontier.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            if near.any():
                links += [(int(one), int(other)) for other in rest[near]]
                frontier += list(rest[near])
                rest = rest[~near]
    return links


def print_groups(docs: DataFrame, first: Column, distance: int, block: int) -> DataFrame:
    """(print, component, first): each different fingerprint with its group and the smallest ``first`` among its documents."""
    distinct = stored(docs.groupBy("print").agg(F.min(first).alias("first")))
    masks = F.array(*[F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long") for mask in covering_masks(distance)])
    buckets = distinct.select("print", F.posexplode(masks).alias("table", "mask")).select(
        F.xxhash64("table", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"), "print")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_parts(batches):
            if found := spanning_links(part["print"].to_numpy(), distance):
                yield pd.DataFrame(found, columns=["a", "b"])

    links = met_in_blocks(buckets, "print", block).select("bucket", "part", "print").mapInPandas(link, "a long, b long")
    return stored(distinct.join(components(links), distinct["print"] == F.col("node"), "left").select(
        "print", F.coalesce("component", "print").alias("component"), "first"))


def near_duplicate_groups(docs: DataFrame, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Add ``component_id`` and ``component`` to documents with ``doc_id`` and ``print``.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits. ``component_id`` is the smallest id reachable over
    links; ``component`` is a number unique to the group, also where ids
    repeat or are NULL. Texts without words share the fingerprint 0. Equal
    fingerprints are compared once, whatever the number of copies; tasks compare
    at most two blocks of about ``block`` fingerprints.
    """
    groups = print_groups(docs, F.col("doc_id"), distance, block)
    ids = stored(groups.groupBy("component").agg(F.min("first").alias("component_id")))
    members = stored(groups.select(F.col("print").alias("_print"), "component").join(ids, "component"))
    return docs.drop("component", "component_id").join(members, docs["print"] == members["_print"]).drop("_print")


def first_of_each_group(docs: DataFrame, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """The row with the smallest id of each group; one of them if that id is repeated.

    Takes what ``near_duplicate_groups`` takes. Rows are numbered and stored once, so
    that the chosen ones are found again by their number alone. The numbers grow
    with the corpus, so both sides are shuffled rather than one broadcast.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    groups = print_groups(rows, first, distance, block)
    firsts = stored(groups.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first._row").alias("_row")))
    return rows.join(firsts.hint("shuffle_hash"), "_row", "left_semi").drop("_row")
