"""Language of texts, decided in two steps: the family, then the language within it.

Character n-grams tell language families apart easily; languages of one family
share many, so each pair of them has a linear support vector machine of its
own that learns only what separates the two, and their votes decide.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.subwords import BUCKETS, ngrams, pieces
from carestar.llm.tables import text_or_empty, texts_of_sample

LENGTHS = (2, 3)
TRAINING_ROWS = 3000
UNKNOWN = "und"
#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
}


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs), lang)


def gram_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and the share of each."""
    found = [ngrams(piece, LENGTHS)[0] for piece in pieces(text)]
    grams, times = np.unique(np.concatenate(found) if found else np.zeros(0, np.int32), return_counts=True)
    return grams, (times / max(1, times.sum())).astype(np.float32)


def separate(bags: list[tuple[np.ndarray, np.ndarray]], side: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of a linear support vector machine: positive sums for ``side`` 1, negative for -1."""
    row = np.repeat(np.arange(len(bags)), [len(g) for g, _ in bags])
    grams, share = (np.concatenate(x) for x in zip(*bags, strict=True))
    norm = np.sqrt(np.bincount(row, share ** 2, minlength=len(bags)))
    share = share / norm[row]
    balance = np.where(side > 0, 1 / max(1, (side > 0).sum()), 1 / max(1, (side < 0).sum()))
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-12)
    for _ in range(steps):
        margin = side * np.bincount(row, weights[grams] * share, minlength=len(bags))
        push = np.where(margin < 1, side * balance, 0.0)
        if not push.any():
            break
        change = np.bincount(grams, push[row] * share, minlength=BUCKETS) - 1e-6 * weights
        seen += change ** 2
        weights += 0.1 * change / np.sqrt(seen)
    return weights


@dataclass
class LanguageModel:
    """Weights of all decisions side by side, so that a text is read once."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # a row per n-gram; a column per family, then per pair of languages

    def predict(self, text: str) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` and 0 without letters."""
        total, count = np.zeros(self.weights.shape[1]), 0
        for piece in pieces(text):
            grams = ngrams(piece, LENGTHS)[0]
            total += np.bincount(grams, minlength=BUCKETS) @ self.weights if len(grams) > BUCKETS else self.weights[grams].sum(0)
            count += len(grams)
        if not count or not self.families:
            return UNKNOWN, 0.0
        sums = total / count
        family_sums = sums[:len(self.families)]
        family = self.families[int(np.argmax(family_sums))]
        rivals = np.sort(family_sums)[::-1]
        margins = [float(rivals[0] - rivals[1])] if len(rivals) > 1 else []
        votes = {lang: [0, 0.0] for lang in self.languages[family]}
        for (a, b), margin in zip(self.pairs, sums[len(self.families):].tolist(), strict=True):
            if a in votes:
                votes[a if margin > 0 else b][0] += 1
                votes[a][1] += margin
                votes[b][1] -= margin
        lang = max(sorted(votes), key=lambda x: votes[x])
        if len(votes) > 1:
            margins.append(votes[lang][1] / (len(votes) - 1))
        sure = min(margins, default=1.0)
        return lang, float(1 / (1 + np.exp(-SHARPNESS * max(sure, 0.0)))) if margins else 1.0


SHARPNESS = 20.0  # turns margins, which are means over n-grams, into scores


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    """Train a family decision (each against the rest) and one machine per pair of languages of a family."""
    read = [(gram_shares(t), lang) for t, lang in zip(texts, langs, strict=True)]
    read = [(bag, lang) for bag, lang in read if len(bag[0])]
    bags, names = [b for b, _ in read], np.array([lang for _, lang in read], object)
    kinds = np.array([family_of(x) for x in names], object)
    families = sorted(set(kinds))
    languages = {f: sorted(set(names[kinds == f])) for f in families}
    columns = [separate(bags, np.where(kinds == f, 1, -1)) if len(families) > 1 else np.zeros(BUCKETS) for f in families]
    pairs = [p for f in families for p in combinations(languages[f], 2)]
    for a, b in pairs:
        some = [k for k, x in enumerate(names) if x in (a, b)]
        columns.append(separate([bags[k] for k in some], np.where(names[some] == a, 1, -1)))
    weights = np.stack(columns, 1).astype(np.float32) if columns else np.zeros((BUCKETS, 0), np.float32)
    return LanguageModel(families, languages, pairs, weights)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on at most ``rows`` texts with a known language, the ones whose ids hash lowest."""
    known = docs.where(F.col(lang_col).isNotNull()).select(id_col, F.col(lang_col).alias("label"))
    found = texts_of_sample(docs, known, rows, id_col, text_col)
    return train([r["text"] for r in found], [r["label"] for r in found])


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are read and nothing but the text counts.  A text that is NULL
    or has no letter is ``und`` with score 0.  Columns of ``docs`` that have
    these names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.withColumn("_predicted", predict(text_or_empty(text_col)))
            .withColumn("lang_pred", F.col("_predicted.lang_pred")).withColumn("score", F.col("_predicted.score")).drop("_predicted"))
