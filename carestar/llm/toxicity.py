"""Toxicity of texts from subword embeddings averaged into a linear softmax.

Every character n-gram has a small vector.  The vectors of a passage of a few
words are averaged and a softmax layer turns the mean into two classes;
vectors and layer are trained together.  A text is as toxic as its most toxic
passage, so one insult in a long text is not averaged away, and an unseen
misspelling shares most n-grams, hence most of its vector, with the word meant.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.subwords import BUCKETS, ngrams, pieces
from carestar.llm.tables import text_or_empty, texts_of_sample

LENGTHS = (3, 5)
PASSAGE_WORDS = 3
DIMENSIONS = 8
TRAINING_ROWS = 4000


@dataclass
class ToxicityModel:
    """What scoring needs: the share of each n-gram in the difference of the two class scores."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability of the toxic class for the most toxic passage; an empty text has the bias alone."""
        best = -np.inf
        for piece in pieces(text):
            grams, words, count = ngrams(piece, LENGTHS)
            if len(grams):
                best = max(best, float(_means(self.weights[grams], words // PASSAGE_WORDS).max()))
        return float(1 / (1 + np.exp(-(best + self.bias if best > -np.inf else min(self.bias, 0.0)))))


def _means(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    count = np.bincount(groups)
    return np.bincount(groups, values)[count > 0] / count[count > 0]


def train(texts: list[str], labels: list[int], epochs: int = 40, rate: float = 0.5, seed: int = 7) -> ToxicityModel:
    """Train vectors and softmax layer by gradient steps on each text's most toxic passage."""
    rng = np.random.default_rng(seed)
    grams, sizes, owner = [], [], []  # n-grams passage by passage; how many each has; its text
    for k, text in enumerate(texts):
        for piece in pieces(text):
            found, words, _ = ngrams(piece, LENGTHS)
            if len(found):
                passage = words // PASSAGE_WORDS
                grams.append(found[np.argsort(passage, kind="stable")])
                size = np.bincount(passage)
                sizes.append(size[size > 0])
                owner.append(np.full(len(sizes[-1]), k))
    vectors = (rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    if not grams or len(set(labels)) < 2:
        share = float(np.mean(labels)) if labels else 0.0
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    grams, size, owner = np.concatenate(grams), np.concatenate(sizes), np.concatenate(owner)
    first = np.r_[0, np.cumsum(size)]
    wanted = np.eye(2, dtype=np.float32)[np.array(labels)]
    seen = np.full(BUCKETS, 1e-6, np.float32)  # squared gradients so far, for steps that shrink with use
    seen_layer = np.full(DIMENSIONS, 1e-6, np.float32)
    for _ in range(epochs):
        toxic = vectors @ (layer[:, 1] - layer[:, 0])
        mean = np.add.reduceat(toxic[grams], first[:-1]) / size
        ranked = np.lexsort((mean, owner))
        top = ranked[np.r_[owner[ranked][1:] != owner[ranked][:-1], True]]  # the most toxic passage of each text
        at = np.concatenate([np.arange(first[p], first[p + 1]) for p in top])
        row = np.repeat(np.arange(len(top)), size[top])
        bag = np.stack([np.bincount(row, vectors[grams[at], d], minlength=len(top)) for d in range(DIMENSIONS)], 1) / size[top][:, None]
        raw = bag @ layer + bias
        chance = np.exp(raw - raw.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - wanted[owner[top]]).astype(np.float32)
        step = (error @ layer.T) / size[top][:, None]
        change = np.stack([np.bincount(grams[at], step[row, d], minlength=BUCKETS) for d in range(DIMENSIONS)], 1).astype(np.float32)
        seen += (change ** 2).mean(1)
        vectors -= rate * change / np.sqrt(seen)[:, None]
        turn = (bag.T @ error).astype(np.float32)
        seen_layer += (turn ** 2).mean(1)
        layer -= 0.1 * rate * turn / np.sqrt(seen_layer)[:, None]
        bias -= rate * error.mean(0)
    return ToxicityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents, the ones whose ids hash lowest.

    Labels that are NULL or without a document are left out; NULL texts are
    empty.  Without both labels the model gives every text the share of toxic
    ones.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    found = texts_of_sample(docs, known, rows, id_col, text_col)
    return train([r["text"] for r in found], [r["label"] for r in found])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored; only the text counts.  Columns of ``docs`` that
    have these names are replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return (docs.withColumn("score", score(text_or_empty(text_col)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
