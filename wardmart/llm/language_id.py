"""Language identification by a sparse multinomial logistic regression.

Texts become TF-IDF vectors of character n-grams (one to four letters, hashed). The weights are
trained with follow-the-regularised-leader updates under elastic-net penalties, which leave most of
them at zero, and the scores are then calibrated by a temperature fitted on rows kept out of the
training. The classifier is fitted on at most ``per_language`` labelled texts of each language;
predictions read every text in full.

Defined results for odd input: a text that is null or has no letter is ``und`` with score 0, and so
is every text when there is no labelled row to learn from; a single known language is always
predicted; an empty table gives an empty table; other columns are left alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 14
PREDICTION = "lang_pred string, score double"


def _fold_table() -> np.ndarray:
    """The lower-case letter of each character, a space for anything but letters."""
    lower = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(sys.maxunicode + 1)]
    return np.array(lower, "uint32")


FOLD = _fold_table()


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a text, ascending, and how often each occurs; none without a letter."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "uint32")
    folded = FOLD[codes]
    blank = folded == 32
    if blank.all():
        return np.empty(0, "int64"), np.empty(0, "int64")
    keep = ~(blank & np.concatenate([[True], blank[:-1]]))
    letters = np.concatenate([[32], folded[keep], [32]]).astype("uint32")
    counts = np.zeros(FEATURES, "int64")
    gram = letters * np.uint32(0x9E3779B1)
    for n in range(1, 5):
        counts += np.bincount((gram ^ (gram >> np.uint32(15))) >> np.uint32(32 - 14), minlength=FEATURES)
        if n < 4 and len(gram) > 1:
            gram = (gram[:-1] * np.uint32(0x85EBCA6B)) ^ (letters[n:] * np.uint32(0x9E3779B1))
            gram ^= gram >> np.uint32(13)
        else:
            break
    at = np.flatnonzero(counts)
    return at, counts[at]


@dataclass
class Model:
    """Languages, weights by n-gram and language, inverse document frequencies and temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def vector(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[at]
        return x / (np.linalg.norm(x) or 1)

    def logits(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(at, counts) @ self.weights[at]

    def predict(self, text: str | None) -> tuple[str, float]:
        at, counts = features(text) if text else ((), ())
        if not len(at) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.logits(at, counts) / self.temperature)
        return self.languages[best := int(p.argmax())], float(min(1.0, p[best]))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 4, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> Model:
    """Train on (language, n-grams, counts) rows; every fifth is kept for the calibration."""
    languages = sorted({r[0] for r in rows})
    frequency = np.zeros(FEATURES)
    for _, at, _ in rows:
        frequency[at] += 1
    model = Model(languages, np.zeros((FEATURES, len(languages))), np.log((1 + len(rows)) / (1 + frequency)) + 1)
    seen = [(languages.index(lang), at, model.vector(at, counts)) for lang, at, counts in rows]
    kept_out = seen[::5] if len(seen) >= 20 else []
    training = [r for i, r in enumerate(seen) if i % 5] if kept_out else seen
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def weights(at):
        small = np.abs(z[at]) <= l1
        return np.where(small, 0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(training)):
            label, at, x = training[i]
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - sigma * w
            n[at] += gradient**2
    model.weights = weights(np.arange(FEATURES))
    if kept_out:
        logits = np.array([x @ model.weights[at] for _, at, x in kept_out])
        labels = np.array([label for label, _, _ in kept_out])
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.05, 5, 60)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 500, most_languages: int = 1000) -> Model:
    """Fit a model on about ``per_language`` texts of each language, chosen by a hash of their ids.

    Only n-gram counts of those rows, of a size fixed by the number of hashed n-grams, reach the
    driver. The model has a weight for each n-gram and language, so it learns at most the
    ``most_languages`` most frequent languages; raise that for a corpus with more.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (F.col(lang_col) != UNKNOWN))
    sizes = labelled.groupBy(lang_col).count().orderBy(F.desc("count"), lang_col).limit(most_languages).collect()
    draw = F.pmod(F.xxhash64(F.lit("language sample"), id_col), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for lang, count in sizes:
        chosen = chosen | ((F.col(lang_col) == lang) & (draw < min(1.0, per_language / count)))

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(lang, *(x.astype("<i4").tobytes() for x in features(text))) for lang, text in zip(batch["lang"], batch["text"])]
            yield pd.DataFrame([r for r in rows if r[1]], columns=["lang", "grams", "counts"])

    picked = labelled.where(chosen).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    grams = picked.mapInPandas(count_grams, "lang string, grams binary, counts binary")
    rows = sorted(grams.limit(2 * per_language * max(1, len(sizes))).collect(), key=lambda r: (len(r.grams), r))
    return fit([(r.lang, np.frombuffer(r.grams, "<i4"), np.frombuffer(r.counts, "<i4")) for r in rows])


def predictor(spark, model: Model):
    """A column function: the struct of ``lang_pred`` and ``score`` for a text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict


def in_known_language(docs: DataFrame, predict, least_score: float, text_col: str = "text") -> DataFrame:
    """The documents whose language is known with a score of at least ``least_score``."""
    verdict: Column = predict(F.col(text_col))
    return docs.where((verdict["lang_pred"] != UNKNOWN) & (verdict["score"] >= least_score))
