"""Licence notices in documents: exact phrases and near matches of known notices."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.words import let, plain_words

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label and wording of common licence notices, the words that tell each from similar ones, and
#: words of similar notices that it must not hold.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0", "apache", ""),
    ("apache", "you may not use this file except in compliance with the license", "compliance", ""),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu", "lesser affero"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu", "lesser affero"),
    ("lgpl", "licensed under the terms of the gnu lesser general public license", "gnu lesser", ""),
    ("agpl", "licensed under the terms of the gnu affero general public license", "gnu affero", ""),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission granted", ""),
    ("mit", "released under the mit license", "mit", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution", ""),
    ("bsd", "released under the bsd license", "bsd", ""),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla", ""),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "attribution", "sharealike noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike", "noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa", "nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial", "sharealike"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", "sa"),
)

MIN_CONTAINMENT = 0.8


def phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """Every place, as (start word, label), at which a phrase's words stand in a row."""
    def places(w: Column, phrase: str, label: str) -> Column:
        parts = phrase.split()
        here = lambda i: F.coalesce(*[F.when(F.get(w, i + k) != part, F.lit(False)) for k, part in enumerate(parts)], F.lit(True))
        starts = F.when(F.array_contains(w, parts[0]) & (F.size(w) >= len(parts)),
                        F.filter(F.sequence(F.lit(0), F.size(w) - len(parts)), here)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.cast("long").alias("at"), F.lit(label).alias("label")))

    rare = F.array(*[F.lit(phrase.split()[-1]) for phrase in phrases])
    found = let(words, lambda w: F.concat(*[places(w, phrase, label) for phrase, label in phrases.items()]))
    return F.when(F.arrays_overlap(words, rare), found).otherwise(F.array().cast("array<struct<at:bigint,label:string>>"))


def word_frequencies(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many documents each word of a fixed vocabulary occurs: one row per vocabulary word."""
    known = F.array(*[F.lit(word) for word in vocabulary])
    counts = docs.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count()
    return {row["word"]: row["count"] for row in counts.collect()}


def notice_matches(docs: DataFrame, notices: Sequence[tuple[str, ...]], threshold: float) -> DataFrame:
    """(doc_id, text_key, label, containment) of sentences that hold enough of a notice's words.

    A sentence ends at its mark or a blank line; notices are often wrapped over several lines.

    An exact set-similarity join. Words are ordered from the rarest in the
    corpus. Two sets that share enough words must share one among their
    first few, so sentences and notices meet on those prefix words only. Length and
    position then rule out pairs that can't reach the threshold, and the rest
    are compared in full. A notice may come with words that must be there and words that must not.
    """
    vocabulary = sorted({word for _, notice, *_ in notices for word in notice.split()})
    seen = word_frequencies(docs, vocabulary)
    order = sorted(vocabulary, key=lambda word: (seen.get(word, 0), word))
    rows, shortest = [], len(order)
    for label, notice, *telling in notices:
        needs, bars = [words.split() for words in telling] or ([], [])
        ranked = sorted(set(notice.split()), key=order.index)
        needed = math.ceil(threshold * len(ranked) - 1e-9)
        shortest = min(shortest, needed)
        rows += [(label, ranked, needed, needs, bars, at, word) for at, word in enumerate(ranked[:len(ranked) - needed + 1])]
    index = docs.sparkSession.createDataFrame(
        rows, "label string, notice array<string>, needed int, needs array<string>, bars array<string>, notice_at int, word string")
    prefix_words = F.array(*[F.lit(word) for word in sorted({row[-1] for row in rows})])

    sentences = (docs.where(F.arrays_overlap("words", prefix_words))
                 .select("doc_id", "text_key", F.explode(F.split("text", r"\n[\x20\x09-\x0D]*\n|[.!?][\x20\x09-\x0D]+")).alias("sentence"))
                 .select("doc_id", "text_key", plain_words(F.col("sentence")).alias("found"))
                 .where(F.arrays_overlap("found", prefix_words))
                 .select("doc_id", "text_key", F.array_intersect(F.array(*[F.lit(word) for word in order]), "found").alias("block"))
                 .where(F.size("block") >= shortest))
    prefixes = sentences.select("*", F.posexplode(F.slice("block", F.lit(1), F.size("block") - shortest + 1)).alias("block_at", "word"))
    most = F.least(F.size("notice") - F.col("notice_at"), F.size("block") - F.col("block_at"))
    shared = F.size(F.array_intersect("notice", "block"))
    return (prefixes.join(index, "word")
            .where((F.size("block") >= F.col("needed")) & (most >= F.col("needed")))
            .where(shared >= F.col("needed"))
            .where((F.size(F.array_except("needs", "block")) == 0) & ~F.arrays_overlap("bars", "block"))
            .select("doc_id", "text_key", "label", (shared / F.size("notice")).alias("containment")))


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  notices: Sequence[tuple[str, ...]] = NOTICES, threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """Licences named in each document, with the places of the exact phrases.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): word count,
    places of phrases, and ``labels`` of both phrases and notices. ``score`` is
    1 with a phrase, else the share of a notice's words found together, else
    0. A NULL or empty text has no words and no labels; repeated rows are
    answered each, also under a repeated or NULL id.
    """
    read = docs.select("doc_id", "text").withColumn("words", plain_words(F.col("text"))).withColumn("text_key", F.xxhash64("text"))
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.transform("places", lambda place: place["at"])
    base = read.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                       phrase_places(F.col("words"), phrases).alias("places"))
    matches = notice_matches(read, notices, threshold).groupBy("doc_id", "text_key").agg(
        F.collect_set("label").alias("near"), F.max("containment").alias("containment"))
    matches = matches.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "near", "containment")
    both = base.join(matches, base["doc_id"].eqNullSafe(matches["_id"]) & (base["text_key"] == matches["_key"]), "left")
    phrase_labels = F.transform("places", lambda place: place["label"])
    return both.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(phrase_labels).alias("base_labels"),
        names(F.concat(phrase_labels, F.coalesce("near", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
