"""Language identification by character models with Kneser-Ney smoothing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.storage import stored

#: Characters of context and the predicted one; each takes 16 bits of an n-gram's hash.
ORDER = 4
#: Documents of each language that the models are fitted to, and discount of the counts.
TRAINING_DOCUMENTS = 2000
DISCOUNT = 0.75
#: Share of the training documents held back to set the rejection limit, of languages with enough of them.
CALIBRATION_SHARE = 0.1
ENOUGH = 100
#: Share of the held-back texts that set how far short texts may stray; the rest may be mislabelled.
TRUSTED_SHARE = 0.95
#: Characters that a score takes as independent evidence at most.
EVIDENCE = 20
OTHER_LETTER, SPACE = 0xFFFF, 32
#: N-grams of a text that are handled at a time, so that long texts need little memory.
SLICE = 1_000_000


def letter_codes() -> np.ndarray:
    """For each 16-bit character its lower-case letter, or a space if it is none."""
    codes = np.full(65536, SPACE, np.uint16)
    for code in range(65536):
        if (letter := chr(code)).isalpha():
            codes[code] = ord(lower) if len(lower := letter.lower()) == 1 and ord(lower) < 65536 else code
    codes[OTHER_LETTER] = OTHER_LETTER
    return codes


def letters(text: str | None, codes: np.ndarray) -> np.ndarray:
    """Letters of a text with one space for whatever stands between them and at both ends."""
    text = text or ""
    if text and max(text) > "\uffff":
        text = "".join(c if c <= "\uffff" else chr(OTHER_LETTER) if c.isalpha() else " " for c in text)
    found = codes[np.frombuffer(f" {text} ".encode("utf-16-le", "surrogatepass"), "<u2")]
    return found[np.append(True, (found[1:] != SPACE) | (found[:-1] != SPACE))]


def grams(found: np.ndarray) -> Iterator[np.ndarray]:
    """Hash of each character but the first with the three before it, in slices; spaces stand before the text."""
    padded = np.concatenate([np.full(ORDER - 2, SPACE, np.uint16), found])
    for start in range(0, len(padded) - ORDER + 1, SLICE):
        part = padded[start:start + SLICE + ORDER - 1].astype(np.uint64)
        yield sum(part[k:len(part) - ORDER + 1 + k] << np.uint64(16 * (ORDER - 1 - k)) for k in range(ORDER))


def counted(texts: pd.Series, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams of texts with their counts, which are to be summed; one text's last slice joins the next text's first."""
    waiting, size = [], 0
    for part in (part for text in texts for part in grams(letters(text, codes))):
        waiting.append(part)
        size += len(part)
        if size >= SLICE:
            yield np.unique(np.concatenate(waiting), return_counts=True)
            waiting, size = [], 0
    if waiting:
        yield np.unique(np.concatenate(waiting), return_counts=True)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of hashes in a sorted array, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class LanguageModels:
    """Models of all languages side by side.

    ``levels`` holds, from the longest n-grams to single characters, a sorted
    array of hashes with a row of log-probabilities per hash, and the sorted
    hashes of their contexts with the log-weight of the next shorter model. A column is a language.
    """

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    unseen: float

    @classmethod
    def fitted(cls, counts: pd.DataFrame) -> LanguageModels:
        """Interpolated Kneser-Ney estimates from counts by ``lang`` and ``gram``."""
        languages = sorted(counts["lang"].unique())
        column = np.searchsorted(languages, counts["lang"].to_numpy())
        hashes = counts["gram"].to_numpy().view(np.uint64)
        keys, row = np.unique(hashes, return_inverse=True)
        table = np.zeros((len(keys), len(languages)))
        np.add.at(table, (row, column), counts["n"].to_numpy())
        tables = [(keys, table)]
        for size in range(ORDER - 1, 0, -1):  # shorter ones count the different characters before them
            keys, row = np.unique(keys & np.uint64(2 ** (16 * size) - 1), return_inverse=True)
            shorter = np.zeros((len(keys), len(languages)))
            np.add.at(shorter, row, table > 0)
            table = shorter
            tables.append((keys, table))
        lower = np.full((1, len(languages)), 1 / (len(keys) + 1))
        levels: list[tuple] = []
        for size, (keys, table) in zip(range(1, ORDER + 1), tables[::-1], strict=True):
            contexts, row = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, row, table)
            np.add.at(kinds, row, table > 0)
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            if size > 1:
                at, _ = find(levels[0][0], keys & np.uint64(2 ** (16 * (size - 1)) - 1))
                below = np.exp(levels[0][1][at])
            else:
                below = lower
            chance = np.maximum(table - DISCOUNT, 0) / np.maximum(total[row], 1) + weight[row] * below
            levels.insert(0, (keys, np.log(chance), contexts, np.log(weight)))
        return cls(languages, levels, float(np.log(lower[0, 0])))

    def surprise(self, wanted: np.ndarray) -> np.ndarray:
        """Negative log-probability of every n-gram in every language."""
        result = np.zeros((len(wanted), len(self.languages)), np.float32)
        rest = np.arange(len(wanted))
        for size, (keys, chance, contexts, weight) in zip(range(ORDER, 0, -1), self.levels, strict=True):
            at, there = find(keys, wanted)
            result[rest[there]] -= chance[at[there]]
            rest, wanted = rest[~there], wanted[~there]
            if not rest.size:
                return result
            at, there = find(contexts, wanted >> np.uint64(16))
            result[rest[there]] -= weight[at[there]]
            wanted = wanted & np.uint64(2 ** (16 * (size - 1)) - 1)
        result[rest] -= self.unseen
        return result

    def cross_entropies(self, texts: pd.Series, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean surprise per character of each text in each language, and each text's characters."""
        sizes, means = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.languages)))
        for row, text in enumerate(texts):  # one text in memory at a time
            found = letters(text, codes)
            sizes[row] = len(found) - 1
            if sizes[row]:
                means[row] = sum(self.surprise(part).sum(axis=0, dtype=float) for part in grams(found)) / sizes[row]
        return means, sizes


def training_sample(docs: DataFrame, most: int) -> DataFrame | None:
    """About ``most`` documents of each language at most, chosen by a hash of their text."""
    known = docs.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    by_language = lambda value: F.element_at(F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, value(size))]), F.col("lang"))
    chance = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    held_back = chance(2) < by_language(lambda size: CALIBRATION_SHARE if size >= ENOUGH else 0.0)
    return known.where(chance(1) < by_language(lambda size: most / size)).select("lang", "text", held_back.alias("held_back"))


def fit_languages(sample: DataFrame) -> tuple[LanguageModels, float, float]:
    """Models of the languages in a training sample, with the limit and slack of rejection.

    The limit lies halfway between the cross-entropies of held-back texts in
    their own and in the next best language; the slack, divided by the root of a text's
    length, covers what short texts vary.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = letter_codes()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for keys, n in counted(texts, codes):
                    yield pd.DataFrame({"lang": lang, "gram": keys.view(np.int64), "n": n})

    counts = sample.where("not held_back").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    models = LanguageModels.fitted(counts.toPandas())

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = letter_codes()
        for batch in batches:
            means, sizes = models.cross_entropies(batch["text"], codes)
            means, sizes = np.sort(means[sizes > 1], axis=1), sizes[sizes > 1]
            other = means[:, 1] if means.shape[1] > 1 else np.full(len(means), -models.unseen)
            yield pd.DataFrame({"own": means[:, 0], "other": other, "root": np.sqrt(sizes)})

    measures = sample.where("held_back").mapInPandas(spread, "own double, other double, root double")
    middle = measures.agg(F.avg("own").alias("own"), F.avg("other").alias("other")).first()
    if middle["own"] is None:
        return models, -models.unseen, 0.0
    slack = measures.agg(F.percentile_approx((F.col("own") - middle["own"]) * F.col("root"), TRUSTED_SHARE, 1_000_000).alias("slack")).first()["slack"]
    return models, (middle["own"] + middle["other"]) / 2, 2 * max(slack, 0.0)


def identify_languages(docs: DataFrame, labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to documents with ``text``.

    The language with the lowest cross-entropy per character wins; ``score``
    is its share of the evidence. Texts that fit no language, and those without a letter
    (``und``, score 0), are ``rejected``. ``labelled`` (``text``, ``lang``)
    teaches the languages, from about ``most`` documents of each; if it holds
    nothing to learn from, all texts are ``und``. Repeated rows are answered each.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    sample = training_sample(labelled, most)
    if sample is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "rejected": F.lit(True)})
    models, limit, slack = fit_languages(stored(sample))
    names = np.array(models.languages, object)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes = letter_codes()
        for texts in batches:
            means, sizes = models.cross_entropies(texts, codes)
            best = means.min(axis=1)
            share = 1 / np.exp(-(means - best[:, None]) * np.minimum(sizes, EVIDENCE)[:, None]).sum(axis=1)
            none = sizes < 1
            yield pd.DataFrame({"lang_pred": np.where(none, "und", names[means.argmin(axis=1)]), "score": np.where(none, 0.0, share),
                                "rejected": none | (best > limit + slack / np.sqrt(np.maximum(sizes, 1)))})

    return docs.withColumn("_answer", predict("text")).select("*", "_answer.*").drop("_answer")
