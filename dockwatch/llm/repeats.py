"""Removal of long passages that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.numbers import by_plane, from_planes
from dockwatch.llm.storage import stored
from dockwatch.llm.word_codes import BASE, byte_set, coded_words, slices

SPACES = byte_set(b" \t\n\x0b\f\r")
#: Characters of text whose windows one task compares.
BUCKET_CHARS = 16_000_000
#: Documents in the order in which they count as earlier, each with the number of its windows in a row.
RUN = np.dtype([("doc", "<i8"), ("text", "<i4"), ("windows", "<i4")])
WINDOWS = pa.schema([("bucket", pa.int32()), ("runs", pa.binary()), ("starts", pa.binary()), ("hashes", pa.binary())])
WINDOWS_SQL = "bucket int, runs binary, starts binary, hashes binary"


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hash of every ``window`` consecutive word hashes."""
    hashes = np.zeros(max(len(words) - window + 1, 0), np.uint64)
    for at in range(window):
        hashes = hashes * BASE + words[at:at + len(hashes)]
    return hashes


def packed_windows(bucket: int, docs: np.ndarray, place: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None = None) -> dict:
    """One row for many windows, given the place in ``docs`` and the first word of each, in this order."""
    at = np.flatnonzero(np.diff(place, prepend=-1))
    runs = np.empty(len(at), RUN)
    runs["doc"], runs["text"] = docs[place[at]].T
    runs["windows"] = np.diff(at, append=len(place))
    # Each start counts from the one before it in the run.
    steps = np.diff(starts, prepend=0)
    steps[at] = starts[at]
    return {"bucket": bucket, "runs": runs.tobytes(), "starts": by_plane(steps), "hashes": None if hashes is None else hashes.tobytes()}


def unpacked_windows(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents (number, text hash) of the runs in ``part``, and the run and first word of each window."""
    runs = np.concatenate([np.frombuffer(data, RUN) for data in part["runs"]])
    counts = runs["windows"].astype(np.int64)
    steps = np.concatenate([from_planes(data) for data in part["starts"]]).astype(np.int64)
    total = np.cumsum(steps)
    starts = total - np.repeat((total - steps)[np.cumsum(counts) - counts], counts)
    return np.column_stack([runs["doc"], runs["text"].astype(np.int64)]), np.repeat(np.arange(len(runs)), counts), starts


def by_bucket(bucket: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
    """``order`` cut into the parts of each bucket."""
    order = order[np.argsort(bucket[order], kind="stable")]
    return [part for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(part)]


def window_rows(docs: np.ndarray, texts: list[bytes], window: int, buckets: int) -> Iterator[dict]:
    """Windows of some documents, dealt into buckets by their hashes.

    A window that repeats an earlier one of these documents is only listed, in
    a row without hashes, so that a passage on every page is sent once per slice.
    """
    codes, vocabulary, starts = coded_words(b"\n".join(texts), SPACES)
    hashed = np.fromiter((xxhash.xxh64_intdigest(word) for word in vocabulary.to_pylist()), np.uint64, len(vocabulary))
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    counts = np.diff(ends, prepend=0)
    hashes = window_hashes(hashed[codes], window)
    own = np.maximum(counts - window + 1, 0)
    row = np.repeat(np.arange(len(texts)), own)
    start = np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
    hashes = hashes[start + (ends - counts)[row]]

    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    for chosen in by_bucket(bucket, np.flatnonzero(first)):
        yield packed_windows(int(bucket[chosen[0]]), docs, row[chosen], start[chosen], hashes[chosen])
    if not first.all():
        known = np.flatnonzero(~first)
        yield packed_windows(int(bucket[known[0]]), docs, row[known], start[known])


def repeated_windows(part: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Of all windows of one bucket, those that an earlier document or place holds too, dealt by document."""
    docs, run, start = unpacked_windows(part)
    found = np.repeat(part["hashes"].isna().to_numpy(), [len(data) // 4 for data in part["starts"]])
    hashes = np.frombuffer(b"".join(part["hashes"].dropna()), np.uint64)

    key = (np.unique(docs, axis=0, return_inverse=True)[1].ravel()[run].astype(np.int64) << 32) + start
    own = np.flatnonzero(~found)
    order = np.lexsort((key[own], hashes))
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    earliest = key[own[order]][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found[own[order]] = key[own[order]] != earliest

    numbers = docs.astype(np.uint64)
    target = ((numbers[:, 0] * BASE ^ numbers[:, 1]) * BASE >> np.uint64(32)) % np.uint64(buckets)
    target = target.astype(np.int32)[run]
    rows = [packed_windows(int(target[chosen[0]]), docs, run[chosen], start[chosen]) for chosen in by_bucket(target, np.flatnonzero(found))]
    return pd.DataFrame(rows, columns=WINDOWS.names)


def windows_by_document(part: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of ``part`` with the starts of all its windows."""
    docs, run, start = unpacked_windows(part)
    docs, place = np.unique(docs, axis=0, return_inverse=True)
    place = place.ravel()[run]
    lists = np.split(start[np.argsort(place, kind="stable")].astype("<u4"), np.cumsum(np.bincount(place))[:-1])
    return pd.DataFrame({"_doc": docs[:, 0], "_text": docs[:, 1].astype(np.int32), "starts": [own.tobytes() for own in lists]})


def removed_intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal intervals (first word, word behind the last) that the windows at ``starts`` cover."""
    if not len(starts):
        return []
    starts = np.unique(starts).astype(np.int64)
    breaks = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + window).tolist(), strict=True))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word inside a passage of ``window`` or more words that the corpus holds earlier.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``n_words``,
    the ``removed`` intervals of word numbers, and the ``kept`` words joined by
    single spaces. Earlier means a smaller ``doc_id``, or an earlier place in the
    same document; passages are looked for in the texts as given, not in what is left.
    Equal 64-bit hashes count as equal windows. A NULL ``doc_id`` comes first, rows that share one come in the order of
    their text's hash, and fully equal rows are one document, answered each. NULL
    and blank texts have no words.
    """
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc_key"), F.hash("text").alias("text_key"))
    buckets = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch["doc_key"].to_numpy(), batch["text_key"].to_numpy().astype(np.int64)])
            # Sorted and without equal rows: now the order of the documents is that of their places.
            keys, at = np.unique(keys, axis=0, return_index=True)
            texts = batch["text"].take(pa.array(at)).to_pylist()
            for some in slices(texts):
                yield pa.RecordBatch.from_pylist(list(window_rows(keys[some], texts[some], window, buckets)), schema=WINDOWS)

    sent = rows.where("text is not null").select("doc_key", "text_key", F.col("text").cast("binary").alias("text"))
    found = sent.mapInArrow(windows, WINDOWS_SQL).groupBy("bucket").applyInPandas(lambda part: repeated_windows(part, buckets), WINDOWS_SQL)
    lists = stored(found).groupBy("bucket").applyInPandas(windows_by_document, "_doc long, _text int, starts binary")

    @F.pandas_udf("struct<n_words:bigint,removed:array<struct<first:bigint,behind:bigint>>,kept:string>")
    def without_repeats(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in batches:
            answers = []
            for text, data in zip(texts, starts, strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                gone = [] if data is None else removed_intervals(np.frombuffer(data, "<u4"), window)
                kept = [words[a:b] for a, b in zip([0, *(behind for _, behind in gone)], [*(first for first, _ in gone), len(words)], strict=True)]
                answers.append((len(words), [{"first": a, "behind": b} for a, b in gone],
                                b" ".join(word for some in kept for word in some).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(answers, columns=["n_words", "removed", "kept"])

    both = rows.join(lists, (rows["doc_key"] == lists["_doc"]) & (rows["text_key"] == lists["_text"]), "left")
    return both.select("doc_id", without_repeats("text", "starts").alias("found")).select("doc_id", "found.*")
