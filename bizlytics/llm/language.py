"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (one to four
characters, blended) that both hold; how often an n-gram occurs does not
count.  Similarities to a few landmark texts give each text's coordinates
(Nystroem), and one kernel ridge regression per language scores them against
all other languages.  Scoring is one product of the batch's n-gram presence
matrix with the landmarks' and one with the regression weights.

Defined results: a null text or one without a letter is ``und`` with score 0.
Without training rows every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import attach_text, smallest_hashes_of_each

#: Columns of the presence matrix; n-grams are hashed to them.
WIDTH = 1 << 14
ORDERS = 4
#: Texts whose presence rows are held at once.
BLOCK = 256


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # packed bits, one row for each landmark text
    weights: np.ndarray    # landmarks x languages


def ngram_columns(text: str) -> np.ndarray:
    """Column of every n-gram of the lower-case text, repeats included."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    rolling = np.zeros(len(codes), np.uint32)
    out = []
    for order in range(1, min(ORDERS, len(codes)) + 1):
        rolling = rolling[:len(codes) - order + 1] * np.uint32(0x9E3779B1) + codes[order - 1:] + np.uint32(order)
        mixed = rolling * np.uint32(0x85EBCA6B)
        out.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(WIDTH))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def presence(texts: list[str]) -> np.ndarray:
    """Rows of unit length with equal entries at the n-grams a text holds."""
    rows = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(rows, texts):
        row[ngram_columns(text)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def unpacked(bits: np.ndarray) -> np.ndarray:
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def fit_language(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                 max_documents: int = 750, landmarks: int = 96, ridge: float = 1e-3) -> LanguageModel:
    """Fit on at most ``max_documents`` documents of each known language, chosen by
    hash, so that rare languages are learnt too.  Landmarks are spread evenly over
    the languages, one for each at least, and all languages weigh the same."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence([t])[0] > 0).tobytes() for t in texts])

    known = docs.where(F.col(lang).isNotNull())
    chosen = smallest_hashes_of_each(known, key, lang, max_documents)
    rows = (attach_text(known.select(key, F.col(text).alias("_text"), F.col(lang).alias("_lang")), chosen, key)
            .where(F.col("_text").rlike(r"\p{L}")).select("_lang", packed("_text").alias("_bits")).toPandas())
    if rows.empty:
        return LanguageModel([], np.zeros((0, WIDTH // 8), np.uint8), np.zeros((0, 0)))
    rows = rows.sort_values(["_lang", "_bits"], ignore_index=True)
    bits = np.frombuffer(b"".join(rows["_bits"]), np.uint8).reshape(len(rows), -1)
    languages = sorted(rows["_lang"].unique())
    turn = rows.groupby("_lang").cumcount().to_numpy()
    marks = bits[np.argsort(turn, kind="stable")[:max(landmarks, len(languages))]]

    held = unpacked(marks)
    kernel = np.concatenate([unpacked(bits[i:i + BLOCK]) @ held.T for i in range(0, len(bits), BLOCK)]).astype(float)
    values, vectors = np.linalg.eigh(held.astype(float) @ held.T)
    kept = values > 1e-6 * values[-1]
    to_coordinates = vectors[:, kept] / np.sqrt(values[kept])
    points = kernel @ to_coordinates
    targets = np.where(rows["_lang"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    counts = rows.groupby("_lang")["_lang"].transform("size").to_numpy()
    weighted = points * (len(rows) / len(languages) / counts)[:, None]
    gram = weighted.T @ points + ridge * len(points) * np.eye(points.shape[1])
    return LanguageModel(languages, marks, to_coordinates @ np.linalg.solve(gram, weighted.T @ targets))


def predicted_language(model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for each text."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        held = unpacked(model.landmarks).T.copy()
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        lettered = [i for i, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))]
        for at in range(0, len(lettered), BLOCK):
            block = lettered[at:at + BLOCK]
            values = presence([texts.iat[i] for i in block]) @ held @ model.weights
            best = values.argmax(1)
            for i, k, value in zip(block, best, values.max(1)):
                names[i], scores[i] = model.languages[k], min(max((value + 1) / 2, 0.0), 1.0)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)
