"""Alignment of two tokenizers over the same texts, and how often their tokens end together."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.encoders import ByteEncoder, PieceEncoder, text_parts
from dockwatch.llm.numbers import by_plane, from_planes

#: Bytes of groups that are handed to Spark at a time.
BATCH_BYTES = 16_000_000
ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("groups", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())])
ALIGNED_SQL = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs binary, times binary"


def common_ends(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Index in both lists of every byte offset at which tokens of both end."""
    a_at, b_at = dict(zip(a_ends, range(len(a_ends)))), dict(zip(b_ends, range(len(b_ends))))
    common = sorted(a_at.keys() & b_at.keys())
    return np.array([*map(a_at.__getitem__, common)], np.int64), np.array([*map(b_at.__getitem__, common)], np.int64)


class Aligner:
    """Both encoders and the written form of their ids."""

    def __init__(self, folder: str):
        self.a, self.b = ByteEncoder(folder), PieceEncoder(folder)
        self.a_lengths, self.b_lengths = np.array(self.a.lengths), np.array([len(token) for token in self.b.bytes])
        sizes = ((len(self.a_lengths), ",|"), (len(self.b_lengths), ",;"))
        self.written = pa.array([f"{number}{mark}".encode() for size, marks in sizes for mark in marks for number in range(size)], pa.large_binary())

    def written_groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        """Ids as ``a1,a2|b1;a3|b2,b3;``, given the last token of each group on both sides."""
        a_ends, b_ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_ends[a_last] = b_ends[b_last] = 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, b_last + 1)[np.cumsum(a_ends) - a_ends]] = a + a_ends * len(self.a_lengths)
        order[np.arange(len(b)) + (a_last + 1)[np.cumsum(b_ends) - b_ends]] = b + b_ends * len(self.b_lengths) + 2 * len(self.a_lengths)
        written = self.written.take(pa.array(order))
        return written.buffers()[2].to_pybytes()[:np.frombuffer(written.buffers()[1], np.int64)[len(order)]]

    def align(self, text: str | None) -> dict:
        """Counts, written groups and linked pairs of ids of one text; nothing if a tokenizer changes it."""
        counts, groups, pairs = np.zeros(3, np.int64), [], []
        for part in text_parts(" " + text) if text else ():
            a, b = np.array(self.a.ids(part)), np.array(self.b.ids(part))
            a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
            data = part.encode("utf-8", "replace")
            if a_ends[-1] != len(data) or b"".join(map(self.b.bytes.__getitem__, b.tolist())) != data:
                counts, groups, pairs = np.zeros(3, np.int64), [], []
                break
            a_last, b_last = common_ends(a_ends.tolist(), b_ends.tolist())
            counts += len(a), len(b), len(a_last)
            groups.append(self.written_groups(a, b, a_last, b_last))
            pairs.append(a[a_last] * len(self.b_lengths) + b[b_last])
        linked, times = np.unique(np.concatenate(pairs), return_counts=True) if pairs else (np.empty(0, np.int64),) * 2
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": counts[2], "groups": b"".join(groups)[:-1].decode(),
                "pairs": by_plane(np.diff(linked, prepend=0)), "times": by_plane(times)}


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups of tokens of ``byte_bpe_50k`` (A) and ``piece_bpe_32k`` (B) that cover the same bytes.

    ``docs`` has ``doc_id`` and ``text``, to which both tokenizers add a leading space. One row per
    row: the numbers of tokens and groups, the ``groups`` themselves as ids in order
    (``a1,a2|b1;a3|b2,b3``), and each pair of ids that end together with its ``times``. Texts that are NULL or empty,
    or that a tokenizer doesn't give back unchanged, have no tokens. ``tokenizer_dir`` defaults to
    the TOKENIZER_DIR of the environment.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Aligner(folder)
        for batch in batches:
            rows, held = [], 0
            for number, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                rows.append({"doc_id": number, **both.align(text.as_py())})
                held += len(rows[-1]["groups"])
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=ALIGNED)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=ALIGNED)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED_SQL)


def pair_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair of ids and how many links of the corpus hold it.

    Of two tokens that end together one is the end of the other. So there are at most as many
    pairs as the tokens of both vocabularies have bytes, whatever the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                pairs = np.concatenate([np.cumsum(from_planes(data), dtype=np.int64) for data in batch["pairs"]])
                found, at = np.unique(pairs, return_inverse=True)
                times = np.concatenate([from_planes(data) for data in batch["times"]])
                yield pd.DataFrame({"pair": found, "links": np.bincount(at, times, len(found)).astype(np.int64)})

    counted = aligned.select("pairs", "times").mapInPandas(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    table = counted.toPandas().sort_values("pair")
    return table["pair"].to_numpy(np.int64), table["links"].to_numpy(np.int64)


def with_link_counts(aligned: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Adds ``n_links``, ``n_best`` and ``count_sum`` to a stored result of ``align_tokenizers``.

    A link is best if no other A token is linked to its B token more often in the corpus.
    """
    pieces = len(PieceEncoder(tokenizer_dir or os.environ["TOKENIZER_DIR"]).bytes)
    pairs, links = pair_counts(aligned)
    highest = np.zeros(pieces, np.int64)
    np.maximum.at(highest, pairs % pieces, links)
    known = aligned.sparkSession.sparkContext.broadcast((pairs, links, links == highest[pairs % pieces]))

    @F.pandas_udf("struct<n_best:bigint,count_sum:bigint>")
    def rated(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pairs, links, best = known.value
        for own_pairs, own_times in batches:
            found = []
            for data, times in zip(own_pairs, own_times, strict=True):
                at, times = np.searchsorted(pairs, np.cumsum(from_planes(data), dtype=np.int64)), from_planes(times).astype(np.int64)
                found.append((int(times[best[at]].sum()), int((times * links[at]).sum())))
            yield pd.DataFrame(found, columns=["n_best", "count_sum"])

    return aligned.withColumn("n_links", F.col("n_groups")).withColumn("rated", rated("pairs", "times")).select("*", "rated.*").drop("rated")
