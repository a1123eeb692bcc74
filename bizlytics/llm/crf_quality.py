"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  A line's evidence is its own statistics
and those of the lines before and after it; the chain adds a reward for
neighbours that agree.  Forward-backward gives each line's probability of
being good, and the mean of these weighted by line length, calibrated on
labelled documents, is the document's score.

Labels exist per document only.  Lines start with their document's label;
after a first fit, lines of bad documents that look good are relabelled (the
worst line of each stays bad), and the field is fitted again.

Defined results: a null text or one without a printable character scores 0.
Without both labels among the training rows every other text scores the share
of good labels (0.5 without any label).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lines import DIGIT, LOWER, PUNCTUATION, SPACE, SYMBOL, UPPER, character_classes, class_counts
from .sampling import attach_text, smallest_hashes

N_FEATURES = 9
SEGMENT = 64


@dataclass
class QualityModel:
    weights: np.ndarray       # one per line feature, own and neighbours'
    agree: np.ndarray         # reward for two bad and for two good neighbours
    calibration: np.ndarray   # slope and intercept from mean marginal to score


def line_features(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of each line that holds a printable character, and its length."""
    counts = class_counts(text, table)
    used = counts.sum(1) > counts[:, SPACE]
    size = np.maximum(counts.sum(1) - counts[:, SPACE], 1)
    letters = np.maximum(counts[:, LOWER] + counts[:, UPPER], 1)
    out = np.zeros((len(counts), N_FEATURES), np.float32)
    out[:, 0] = np.log1p(size) / 8
    out[:, 1] = counts[:, UPPER] / letters
    out[:, 2] = np.minimum(4 * counts[:, SYMBOL] / size, 1)
    out[:, 3] = counts[:, DIGIT] / size
    out[:, 4] = np.minimum(4 * counts[:, PUNCTUATION] / size, 1)
    seen: set[tuple[str, str]] = set()
    for i, line in enumerate(text.split("\n")):
        words = line.split()
        if not words:
            continue
        pairs = list(zip(words, words[1:]))
        distinct = set(pairs)
        out[i, 5] = size[i] / len(words) / 20
        out[i, 6] = 1 - len(set(words)) / len(words)
        if pairs:
            out[i, 7] = 1 - len(distinct - seen) / len(pairs)
            out[i, 8] = sum(map(str.__eq__, words, words[1:])) / len(pairs)
            seen |= distinct
    return out[used], size[used].astype(np.float32)


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features next to those of the previous and next line of its
    document, and flags for the first and last line."""
    last = np.append(first[1:], True)
    before = np.where(first[:, None], 0, np.roll(features, 1, axis=0))
    after = np.where(last[:, None], 0, np.roll(features, -1, axis=0))
    return np.column_stack([features, before, after, first, last, np.ones(len(first))])


def passed_on(odds: np.ndarray, agree: np.ndarray) -> np.ndarray:
    """Log odds that a neighbour with log odds ``odds`` gives to a line."""
    return np.logaddexp(odds + agree[1], 0) - np.logaddexp(odds, agree[0])


def forward_backward(own: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     agree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of good from each line and those before it, and from those after
    it.  All chains advance together, one line a step."""
    order = np.argsort(-lengths, kind="stable")
    heads, sizes = starts[order], lengths[order]
    forward, backward = own.astype(float), np.zeros(len(own))
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    for step in range(1, longest):
        at = heads[:active[step]] + step
        forward[at] += passed_on(forward[at - 1], agree)
    for step in range(longest - 1, 0, -1):
        at = heads[:active[step]] + step
        backward[at - 1] = passed_on(own[at] + backward[at], agree)
    return forward, backward


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_field(rows: np.ndarray, labels: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
              steps: int = 250, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights that maximise the conditional likelihood of the line labels (Adam)."""
    theta = np.zeros(rows.shape[1] + 2)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    inner = np.ones(len(rows), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    both = np.array([((1 - labels[at]) * (1 - labels[at - 1])).sum(), (labels[at] * labels[at - 1]).sum()])
    for step in range(1, steps + 1):
        own, agree = rows @ theta[:-2], theta[-2:]
        forward, backward = forward_backward(own, starts, lengths, agree)
        left, right = forward[at - 1], own[at] + backward[at]
        total = np.logaddexp(np.logaddexp(agree[0], left), np.logaddexp(right, left + right + agree[1]))
        expected = np.array([np.exp(agree[0] - total).sum(), np.exp(left + right + agree[1] - total).sum()])
        gradient = np.append(rows.T @ (labels - sigmoid(forward + backward)), both - expected) / len(rows)
        gradient -= decay * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-2], theta[-2:]


def calibrate(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Slope and intercept of a logistic regression (Newton steps, slight ridge)."""
    x = np.column_stack([values, np.ones(len(values))])
    theta = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ theta)
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        theta += np.linalg.solve(hessian, x.T @ (labels - p) - 1e-2 * theta)
    return theta


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", max_documents: int = 6000) -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by hash.

    Line statistics are computed where the texts are; only those numbers reach
    the driver.  Rows with a null text or label are not used."""
    table = character_classes()

    @F.pandas_udf("lines array<float>, sizes array<float>")
    def statistics(texts: pd.Series) -> pd.DataFrame:
        found = [line_features(t, table) for t in texts]
        return pd.DataFrame({"lines": [f.ravel() for f, _ in found], "sizes": [s for _, s in found]})

    chosen = smallest_hashes(labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("_label")),
                             key, max_documents)
    sample = attach_text(docs.select(key, F.col(text).alias("_text")), chosen, key)
    found = (sample.where(F.col("_text").isNotNull()).select("_label", statistics("_text").alias("_s"))
             .select("_label", "_s.*").toPandas())
    found = found[found["sizes"].map(len) > 0]
    truth = (found["_label"].to_numpy(float) > 0).astype(float)
    if len(set(truth)) < 2:
        share = truth.mean() if len(truth) else 0.5
        odds = np.log((share + 1e-9) / (1 - share + 1e-9))
        return QualityModel(np.zeros(3 * N_FEATURES + 3), np.zeros(2), np.array([0.0, odds]))
    lengths = found["sizes"].map(len).to_numpy()
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    document = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(document)) - starts[document]
    rows = with_neighbours(np.concatenate(found["lines"].to_list()).reshape(-1, N_FEATURES), place == 0)
    sizes = np.concatenate(found["sizes"].to_list())
    # long documents are learnt from as several chains
    heads = np.flatnonzero(place % SEGMENT == 0)
    spans = np.diff(np.append(heads, len(document)))

    good = truth[document]
    weights, agree = fit_field(rows, good, heads, spans)
    own = rows @ weights
    worst = np.minimum.reduceat(own, starts)[document]
    good = np.where((truth[document] == 0) & (own > 0) & (own > worst), 1.0, truth[document])
    weights, agree = fit_field(rows, good, heads, spans)

    forward, backward = forward_backward(rows @ weights, starts, lengths, agree)
    marginal = np.bincount(document, sigmoid(forward + backward) * sizes) / np.bincount(document, sizes)
    return QualityModel(weights, agree, calibrate(marginal, truth))


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """Probability, 0 to 1, that a text is good."""
    table = character_classes()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [line_features(t, table) if t else (np.zeros((0, N_FEATURES)), np.zeros(0)) for t in texts]
        lengths = np.array([len(s) for _, s in found])
        out = np.zeros(len(found))
        used = np.flatnonzero(lengths)
        if len(used):
            lengths = lengths[used]
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            first = np.zeros(lengths.sum(), bool)
            first[starts] = True
            rows = with_neighbours(np.concatenate([found[i][0] for i in used]), first)
            sizes = np.concatenate([found[i][1] for i in used])
            forward, backward = forward_backward(rows @ model.weights, starts, lengths, model.agree)
            marginal = np.add.reduceat(sigmoid(forward + backward) * sizes, starts) / np.add.reduceat(sizes, starts)
            out[used] = sigmoid(marginal * model.calibration[0] + model.calibration[1])
        return pd.Series(out)

    return score(text)
