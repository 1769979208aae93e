"""Packing tokenized documents into sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.encoders import ByteEncoder, text_parts
from dockwatch.llm.storage import stored

#: Id put behind every document.
SEPARATOR = 0
#: Pieces that one task packs.
PIECES_PER_TASK = 50_000
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def token_ids(encoder: ByteEncoder, text: str | None) -> np.ndarray:
    """Ids of a whole text and the separator, as little-endian 32-bit numbers."""
    parts = [np.array(encoder.ids(part, special=True), "<u4") for part in text_parts(text or "")]
    return np.append(np.concatenate(parts), np.array([SEPARATOR], "<u4"))


def cut_documents(docs: DataFrame, length: int, tokenizer_dir: str) -> DataFrame:
    """Token counts and checksums of each document's pieces of at most ``length`` tokens.

    Only longer documents are cut; all their pieces but the first are full.
    """
    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = ByteEncoder(tokenizer_dir)
        for texts in batches:
            cut = []
            for text in texts:
                ids = token_ids(encoder, text)
                ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                cut.append([{"piece": k, "start": max(end - length, 0), "length": min(end, length), "ids_crc32": zlib.crc32(ids[max(end - length, 0):end].tobytes())}
                            for k, end in enumerate(ends)])
            yield pd.Series(cut)

    return docs.select("doc_id", F.inline(pieces("text")))


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins that any packing of ``sizes`` needs.

    The best of the dual-feasible functions that, for a limit t, count sizes
    over capacity - t as full bins, drop those under t and keep the rest.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    weights = counts * np.arange(capacity + 1)
    above, words = np.append(np.cumsum(counts[::-1])[::-1], 0), np.append(0, np.cumsum(weights))
    limits = np.arange(0, capacity // 2 + 1)
    large = above[capacity - limits + 1]
    middle = words[capacity - limits + 1] - words[limits]
    return int((large + -(-middle // capacity)).max())


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: from the largest on, into the fullest bin with room."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms is set while some bin has r free places
    for at in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[at])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own, opened = capacity, opened, opened + 1
        bins[at], offsets[at] = own, capacity - room
        if left := room - size:
            with_room[left].append(own)
            rooms |= 1 << left
    return bins, offsets


def packed_once(pieces: DataFrame, capacity: int, deal: int) -> DataFrame:
    """Deal pieces evenly into partitions and pack each; ``proven`` if its bound is met."""
    parts = -(-pieces.count() // PIECES_PER_TASK)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, full boolean, proven boolean"

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(columns, ignore_index=True)
        sizes = part["length"].to_numpy()
        bins, offsets = best_fit_decreasing(sizes, capacity)
        fill = np.bincount(bins, sizes)
        first = (deal << 48) + (int(part["part"].iat[0]) << 20)
        return part[columns].assign(sequence_id=first + bins, offset=offsets, full=fill[bins] == capacity,
                                    proven=len(fill) == fewest_bins(sizes, capacity))

    part = F.pmod(F.xxhash64(F.lit(deal), "doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(max(parts, 1)))
    return stored(pieces.select(*columns, part.alias("part")).groupBy("part").applyInPandas(pack, schema))


def pack_documents(docs: DataFrame, length: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into as few sequences of ``length`` tokens as possible.

    Returns one row per piece with its ``sequence_id`` and ``offset``. Partitions
    are packed on their own. The pieces of all sequences with gaps are then
    exchanged between the partitions and packed again, as long as that saves
    sequences; a single partition whose lower bound proves its packing best is left. NULL and empty texts are a single separator; repeated rows are
    packed each. ``tokenizer_dir`` defaults to the TOKENIZER_DIR of the environment.
    """
    packed = packed_once(stored(cut_documents(docs, length, tokenizer_dir or os.environ["TOKENIZER_DIR"])), length, 0)
    sequences = lambda frame: frame.where("offset = 0").count()
    for deal in count(1):
        gaps = packed.where("not full")
        before = sequences(gaps)
        if not before or gaps.agg(F.min("proven") & (F.count_distinct(F.shiftright("sequence_id", 20)) == 1)).first()[0]:
            break
        again = packed_once(gaps, length, deal)
        if sequences(again) >= before:
            break
        packed = packed.where("full").union(again)
    return packed.drop("full", "proven")
