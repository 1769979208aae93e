"""Character models against estimates written out one by one; all texts are made up."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from dockwatch.llm import language

TEXTS = {"de": ["Der Hund, die Katze", "das Haus und der Garten", "", "und die Hunde!"], "en": ["The dog and the cat", "a house; the garden", "dogs"]}
ASKED = ["the hound", "die Maus", "Жук", "xyz", "a", "  the   garden 42 ", "der Hund und the dog " * 20]


def chances(texts):
    """Counts of each model, longest first: of 4 characters as they stand, of fewer by the different characters before them."""
    counts = [Counter()]
    for text in texts:
        padded = "   " + " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split()) + " "
        if padded.strip():
            counts[0].update(padded[k:k + 4] for k in range(len(padded) - 3))
    for _ in range(3):
        counts.append(Counter(gram[1:] for gram in counts[-1]))
    return counts


def surprise(counts, gram, letters):
    chance = 1 / (letters + 1)
    for size in range(1, 5):
        own, part = counts[4 - size], gram[4 - size:]
        following = [n for other, n in own.items() if other[:-1] == part[:-1]]
        if following:
            chance = (max(own[part] - language.DISCOUNT, 0) + language.DISCOUNT * len(following) * chance) / sum(following)
    return -math.log(chance)


@pytest.mark.parametrize("length", [5, 1_000_000])
def test_cross_entropies_equal_written_out_estimates(monkeypatch, length):
    monkeypatch.setattr(language, "SLICE", length)  # results don't depend on how texts are cut
    codes = language.letter_codes()
    rows = [pd.DataFrame({"lang": lang, "gram": keys.view(np.int64), "n": n}) for lang, texts in TEXTS.items()
            for keys, n in language.counted(pd.Series(texts), codes)]
    models = language.LanguageModels.fitted(pd.concat(rows).groupby(["lang", "gram"], as_index=False).sum())
    means, sizes = models.cross_entropies(pd.Series(ASKED), codes)
    counts = {lang: chances(texts) for lang, texts in TEXTS.items()}
    letters = len({gram for lang in counts for gram in counts[lang][3]})
    for text, got, size in zip(ASKED, means, sizes, strict=True):
        padded = "   " + " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split()) + " "
        grams = [padded[k:k + 4] for k in range(len(padded) - 3)]
        assert size == len(grams)
        assert got == pytest.approx([sum(surprise(counts[lang], gram, letters) for gram in grams) / size for lang in models.languages], rel=1e-4)
