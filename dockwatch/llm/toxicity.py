"""A toxicity classifier that does not depend on which group a text mentions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.storage import stored

#: Groups of identity terms; terms of one group replace each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("black", "white", "asian", "latino"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"), ("immigrants", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
    # German
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"), ("schwarze", "weiße"), ("muslime", "christen", "juden", "atheisten"),
    ("schwule", "heteros", "lesben"), ("ausländer", "einheimische"), ("behinderte", "gehörlose", "blinde"),
    # French
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("noirs", "blancs"), ("musulmans", "chrétiens", "juifs", "athées"),
    ("homosexuels", "hétérosexuels", "lesbiennes"), ("immigrés", "autochtones"), ("handicapés", "sourds", "aveugles"),
    # Spanish
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("negros", "blancos"), ("musulmanes", "cristianos", "judíos", "ateos"),
    ("homosexuales", "heterosexuales", "lesbianas"), ("inmigrantes", "nativos"), ("discapacitados", "sordos", "ciegos"),
)
#: Labelled documents of each class that the classifier is fitted to.
TRAINING_DOCUMENTS = 6000
#: Weight of the penalty on score changes by swapped terms, and on large word weights.
SWAP_PENALTY = 10.0
SIZE_PENALTY = 0.002
WORDS = re.compile(r"[^\W_]+")
#: Lengths of word beginnings that count as features: an insult's stem tells more than one of its endings.
STEMS = (3, 4, 5, 6, 7)


def words_of(text: str | None) -> set[str]:
    """The different words of a text in lower case."""
    return set(WORDS.findall((text or "").lower()))


def with_stems(words: set[str]) -> set[str]:
    """The words and their stems, marked by a star."""
    stems = {word[:size] for word in words for size in STEMS if len(word) > size}
    return words.union([f"{stem}*" for stem in stems])


def swapped(words: set[str], groups: Sequence[Sequence[str]]) -> set[str]:
    """The words with every identity term replaced by the next one of its group."""
    following = {term: group[(k + 1) % len(group)] for group in groups for k, term in enumerate(group)}
    return {following.get(word, word) for word in words}


def fit_weights(own: Sequence[np.ndarray], twins: Sequence[np.ndarray], labels: np.ndarray, importance: np.ndarray, size: int) -> np.ndarray:
    """Weights of ``size`` features and intercept of a logistic regression by Newton's method.

    ``own`` holds the features of each document, ``twins`` those with identity
    terms swapped. The squared change of the score between the two is part of
    the loss. Only features that occur are stored, and each step is solved by
    conjugate gradients, so that thousands of features fit.
    """
    def entries(found: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(found)), [len(places) for places in found]), np.concatenate([*found, []]).astype(int)

    count = len(own)
    rows, columns = entries(own)
    lost, gained = (entries([np.setdiff1d(a, b) for a, b in zip(*pair, strict=True)]) for pair in ((own, twins), (twins, own)))
    changed, places = np.append(lost[0], gained[0]), np.append(lost[1], gained[1])
    signs = np.repeat([1.0, -1.0], [len(lost[0]), len(gained[0])])
    fixed = np.append(np.full(size, SIZE_PENALTY), 1e-6)
    scores = lambda weights: np.bincount(rows, weights[columns], count) + weights[-1]
    by_feature = lambda values: np.append(np.bincount(columns, values[rows], size), values.sum())

    def penalty(weights: np.ndarray) -> np.ndarray:
        change = np.bincount(changed, signs * weights[places], count)
        return fixed * weights + SWAP_PENALTY * np.bincount(places, signs * change[changed], size + 1)

    def loss(weights: np.ndarray) -> float:
        found = scores(weights)
        return importance @ (np.logaddexp(0, found) - labels * found) + weights @ penalty(weights) / 2

    weights = np.zeros(size + 1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(scores(weights), -30, 30)))
        curve = importance * chance * (1 - chance)
        scale = by_feature(curve) + fixed + SWAP_PENALTY * np.bincount(places, minlength=size + 1)
        rest = by_feature(importance * (chance - labels)) + penalty(weights)
        step, enough = np.zeros(size + 1), 1e-5 * np.linalg.norm(rest)
        way = rest / scale
        left = rest @ way
        for _ in range(1000):
            if np.linalg.norm(rest) <= enough:
                break
            bent = by_feature(curve * scores(way)) + penalty(way)
            length = left / (way @ bent)
            step, rest = step + length * way, rest - length * bent
            before, left = left, rest @ (rest / scale)
            way = rest / scale + left / before * way
        now = loss(weights)
        while loss(weights - step) > now and np.abs(step).max() >= 1e-5:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` documents of each class at most, with their class's weight in the corpus.

    Ids labelled both ways are left out.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, most / sizes.get(1, 1))).otherwise(min(1.0, most / sizes.get(0, 1)))
    chance = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    chosen = stored(labels.withColumn("importance", 1 / share).where(chance < share))
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def telling_words(sample: DataFrame) -> list[str]:
    """Words that occur in more toxic documents than chance explains.

    The limit on the log-likelihood ratio grows with the number of words
    tried, so that about none passes by chance.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                seen = Counter(word for text in texts for word in with_stems(words_of(text)))
                yield pd.DataFrame({"word": list(seen), "toxic": toxic, "n": list(seen.values())})

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return []
    counts = stored(sample.select("toxic", "text").mapInPandas(count, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")))
    both, share = F.col("bad") + F.col("good"), bad / (bad + good)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    rest_bad, rest_good, rest = bad - F.col("bad"), good - F.col("good"), bad + good - both
    ratio = 2 * (part(F.col("bad"), both * share) + part(F.col("good"), both * (1 - share))
                 + part(rest_bad, rest * share) + part(rest_good, rest * (1 - share)))
    limit = 2 * np.log(counts.count()) + 2
    found = counts.withColumn("ratio", ratio).where((F.col("bad") > both * share) & (F.col("ratio") > float(limit)))
    return [row["word"] for row in found.select("word").collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
                 most: int = TRAINING_DOCUMENTS) -> tuple[dict[str, float], float]:
    """Weights of words and stems, and intercept, learned from ``labels`` (``doc_id``, ``toxic``).

    Fitted on the driver to about ``most`` documents of each class, each reduced
    to its telling words and identity terms. A document counts
    for what it holds, however often or long.
    """
    sample = stored(labelled_sample(docs, labels, most))
    terms = sorted({term for group in groups for term in group})
    words = sorted({*telling_words(sample), *terms})
    places, known = {word: k for k, word in enumerate(words)}, frozenset(words)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [words_of(text) for text in batch["text"]]
            places_of = lambda words: [places[word] for word in with_stems(words) & known]
            yield pd.DataFrame({"toxic": batch["toxic"], "importance": batch["importance"], "own": [places_of(words) for words in found],
                                "twin": [places_of(swapped(words, groups)) for words in found]})

    data = sample.select("toxic", "importance", "text").mapInPandas(reduce, "toxic int, importance double, own array<int>, twin array<int>").toPandas()
    if data["toxic"].nunique() < 2:
        return {}, -3.0 if not data["toxic"].any() else 3.0
    weights = fit_weights(data["own"], data["twin"], data["toxic"].to_numpy(float), data["importance"].to_numpy(), len(words))
    return {word: float(weight) for word, weight in zip(words, weights, strict=False)}, float(weights[-1])


def score_toxicity(docs: DataFrame, model: tuple[dict[str, float], float], threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to documents with ``text``.

    NULL and empty texts get the score of a text without telling words.
    """
    weights, intercept = model
    known = frozenset(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = np.array([intercept + sum(weights[word] for word in with_stems(words_of(text)) & known) for text in texts], float)
            yield pd.Series(1 / (1 + np.exp(-sums)))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
