"""Collocations against a count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dockwatch.llm.phrases import count_phrases, mine_collocations

SCHEMA = "doc_id long, lang string, text string, phrase string"


def made_up_rows(count: int) -> list[tuple]:
    """Made-up texts over few words, so that many phrases recur."""
    pick = random.Random(3)
    words = ["The", "new", "new", "york", "times", "Ärger", "über", "日本", "a\tb", "x.y", "of", "É", "of"]
    texts = [pick.choice([" ", "  ", ", "]).join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(count)]
    rows = [(i, pick.choice(["en", "de", None]), text, "clashing") for i, text in enumerate(texts)]
    return [*rows, *rows[:5], (None, "en", None, None), (1, None, "", None), (1, "fr", " ;;\n ", None), (2, "es", "one", None), (3, "de", "of " * 3000, None)]


def every_phrase(rows, longest: int):
    found = defaultdict(Counter)
    for _, lang, text, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = [word for word in re.split(r"[\x20\x09]+", piece) if word]
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    return found


def expected(rows, longest: int, least: int, inside: int, top: int) -> list[tuple]:
    answer = []
    for lang, found in every_phrase(rows, longest).items():
        total = sum(count for phrase, count in found.items() if len(phrase) == 1)
        candidates = {phrase: count for phrase, count in found.items() if len(phrase) > 1 and count >= least}
        inner = {phrase[at:at + size] for phrase, count in candidates.items() for size in range(2, len(phrase))
                 for at in range(len(phrase) - size + 1) if 100 * count >= inside * found[phrase[at:at + size]]}
        ranked = []
        for phrase in candidates.keys() - inner:
            a = found[phrase]
            score, cut = min((10 ** 6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        answer += [(lang, rank, phrase.decode(), -a, l, r, total, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(answer)


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 4, 25)])
def test_collocations_equal_a_full_count(spark, longest, least, top):
    rows = made_up_rows(120)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mine_collocations(docs, longest, least, top=top).collect()
    assert sorted(map(tuple, found)) == expected(rows, longest, least, 50, top)


@pytest.mark.parametrize("shards", [1, 3, 5])
def test_counts_are_whole_however_the_corpus_is_cut(spark, shards):
    rows = made_up_rows(60)
    counts = count_phrases(spark.createDataFrame(rows, SCHEMA), 3, 5, shards).where("phrase <> ''").collect()
    whole = {(lang, " ".join(phrase), count) for lang, found in every_phrase(rows, 3).items() for phrase, count in found.items() if count >= 5}
    assert sorted(map(tuple, counts)) == sorted(whole)


def test_phrases_that_share_a_slot_keep_their_counts(spark, monkeypatch):
    from dockwatch.llm import phrases
    monkeypatch.setattr(phrases, "slots", lambda hashes: (hashes >> phrases.np.uint64(60)).astype("int64"))
    rows = made_up_rows(60)
    counts = count_phrases(spark.createDataFrame(rows, SCHEMA), 3, 5).where("phrase <> ''")
    assert counts.agg(F.sum("count")).first()[0] == sum(count for found in every_phrase(rows, 3).values() for count in found.values() if count >= 5)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    from dockwatch.llm import phrases
    a, l, r = 3_000_000_019, 4_000_000_007, 5_000_000_029
    counts = spark.createDataFrame([("en", "", 10 ** 13), ("en", "x y", a), ("en", "x", l), ("en", "y", r)], "lang string, phrase string, count long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: counts)
    assert tuple(mine_collocations(counts).first()) == ("en", 1, "x y", a, l, r, 10 ** 13, 10 ** 6 * a * a // (l * r))


def test_no_documents_give_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
