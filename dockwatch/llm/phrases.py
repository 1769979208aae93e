"""Phrases whose words stand together more often than apart, by dynamic itemset counting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm.storage import stored
from dockwatch.llm.word_codes import BASE, byte_set, coded_words, slices

#: Characters that end a piece of text, which no phrase crosses.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
GAPS, MARKS = byte_set(b" \t" + PIECE_ENDS), byte_set(PIECE_ENDS)
#: Shards of the corpus. Longer phrases can start after each.
SHARDS = 2
#: Bits of a phrase's slot in the table of frequent phrases, which has one byte for each.
SLOT_BITS = 24
NEVER = 255
#: Candidates that one task ranks.
RANKED_TOGETHER = 100_000
COUNTS = "lang string, phrase string, started int, count long"


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def phrase_slots(langs: pd.Series, phrases: pd.Series) -> pd.Series:
    """Slot of each phrase: that of the rolling hash over its words."""
    found = []
    for lang, phrase in zip(langs, phrases, strict=True):
        total = 0
        for word in word_hashes(lang, phrase.encode("utf-8", "surrogatepass").split(b" ")).tolist():
            total = (total * int(BASE) + word) % 2 ** 64
        found.append(total)
    return pd.Series(slots(np.array(found, np.uint64)))


def shard_counts(lang: str, texts: list[bytes], step: int, shards: int, frequent: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are being counted in this scan.

    ``frequent`` tells for each slot the scan at whose end a phrase there had
    reached the threshold. A phrase is counted from the scan after both its
    parts without the last and without the first word have, for one whole cycle of
    ``shards`` scans. Phrases that share a slot may start early; their counts are whole all the same.
    """
    joined = b"\n".join(texts).lower()  # bytes: A-Z only
    ids, vocabulary, at = coded_words(joined, GAPS)
    # A piece ends before the word that follows its mark.
    ends = np.zeros(len(ids) + 1, bool)
    ends[np.searchsorted(at, np.flatnonzero(MARKS[np.frombuffer(joined, np.uint8)]))] = True
    piece = np.cumsum(ends[:-1])
    words = word_hashes(lang, vocabulary.to_pylist())[ids]

    def batch(phrases: pa.Array, started: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.repeat(pa.scalar(lang), len(counts)), phrases.cast(pa.binary()).view(pa.string()),
                                pa.array(started, pa.int32()), pa.array(counts, pa.int64())], names=["lang", "phrase", "started", "count"])

    if step < shards:
        yield batch(pa.array([b""]), np.zeros(1), np.array([len(ids)]))
    hashes, reached = words, None
    for length in range(1, longest + 1):
        if length == 1:
            started = np.zeros(len(ids), np.int16)
        else:
            hashes = hashes[:-1] * BASE + words[length - 1:]
            started = np.maximum(reached[:-1], reached[1:]).astype(np.int16) + 1
            started[piece[:len(started)] != piece[length - 1:]] = NEVER + 1
        if not len(started):
            return
        reached = frequent[slots(hashes)]
        places = np.flatnonzero((started <= step) & (step < started + shards))
        if len(places):
            codes = ids[places].astype(np.int64)
            for k in range(1, length):
                codes = pd.factorize(codes * len(vocabulary) + ids[places + k])[0]
            counts = np.bincount(codes)
            first = np.empty(len(counts), np.int64)
            first[codes[::-1]] = places[::-1]
            first, counts = first[counts > 0], counts[counts > 0]
            parts = [vocabulary.take(pa.array(ids[first + k])) for k in range(length)]
            yield batch(pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())), started[first], counts)


def count_phrases(docs: DataFrame, longest: int, least: int, shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, count) of all phrases of up to ``longest`` words found ``least`` times or more.

    Dynamic itemset counting: shards are scanned in turn, again and again, and each
    phrase is counted over one full cycle. It starts as soon as both its longest parts
    have reached the threshold, so that lengths overlap in the same scans.
    An empty phrase holds the number of all words of its language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"),
                        F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard"))
    texts = stored(texts.where("text is not null"), "shard")
    frequent = np.full(2 ** SLOT_BITS, NEVER, np.uint8)
    totals = spark.createDataFrame([], COUNTS)
    step, last_reached = 0, -1
    while step < shards or step <= last_reached + shards:
        known = spark.sparkContext.broadcast(frequent)

        def scan(batches: Iterator[pa.RecordBatch], step: int = step, known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                langs, bodies = batch["lang"].to_numpy(zero_copy_only=False), batch["text"].to_pylist()
                for lang in sorted(set(langs)):
                    own = [bodies[at] for at in np.flatnonzero(langs == lang)]
                    for some in slices(own):
                        yield from shard_counts(lang, own[some], step, shards, known.value, longest)

        found = texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(scan, COUNTS)
        merged = totals.union(found).groupBy("lang", "phrase", "started").agg(F.sum("count").alias("count"))
        totals = stored(merged.where((F.col("count") >= least) | (F.col("started") + shards - 1 > step)))
        # Which slots hold a frequent phrase, as bitmaps: at most one bit for each slot reaches the driver.
        slot = F.pandas_udf(phrase_slots, "long")("lang", "phrase") + 1
        longer = totals.where("phrase <> ''").where((F.col("count") >= least) & (F.size(F.split("phrase", " ")) < longest)).select(slot.alias("slot"))
        for row in longer.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect():
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool)
            part = frequent[(row["part"] - 1) * len(bits):row["part"] * len(bits)]
            new = bits & (part == NEVER)
            if new.any():
                part[new], last_reached = step, step
        known.unpersist()
        step += 1
    return totals.select("lang", "phrase", "count")


def phrase_part(phrase: Column, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to ``longest`` words of each language.

    ``docs`` has ``text`` and ``lang``; NULL languages are ``und``, NULL texts
    hold no words, and repeated rows count each. A phrase found ``least`` times or
    more is cut into two parts where that gives the lowest score: a million times its count
    squared over the product of the parts' counts. Phrases of which ``inside`` percent or more
    stand inside one longer phrase are left out. Returns ``rank`` 1 to ``top`` per ``lang``
    with the counts ``a`` of the phrase, ``l`` and ``r`` of its parts, and ``n`` of all words.
    """
    counts = count_phrases(docs, longest, least)
    length = F.size(F.split("phrase", " "))
    phrases = counts.where(length > 1).withColumnRenamed("count", "a")
    part = lambda name: counts.select(F.col("lang"), F.col("phrase").alias(f"{name}_part"), F.col("count").alias(name))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = (cuts.withColumns({"l_part": phrase_part(F.col("phrase"), 1, F.col("k")), "r_part": phrase_part(F.col("phrase"), F.col("k") + 1, length)})
            .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]))
    # Products of counts pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("(1000000bd * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda size: F.transform(
        F.sequence(F.lit(1), length - size + 1), lambda first: phrase_part(F.col("phrase"), first, size))))
    longer = (phrases.where(length > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    left = stored(left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First each part of a language, then what is left of all its parts.
    dealt = F.pmod(F.xxhash64("phrase"), F.lit(1 + left.count() // RANKED_TOGETHER))
    best = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", dealt).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
