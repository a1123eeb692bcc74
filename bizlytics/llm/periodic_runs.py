"""Words that repeat periodically: loops of generated text, list items copied over and over.

A run is a stretch of words with smallest period q, several periods long, that
neither neighbour extends.  Comparing the words at every possible lag would
take quadratic time.  Instead, each scale covers the periods from one power of
two to the next: a passage as long as the longest of them is hashed at every
word, and only hashes that are the smallest of some window are kept.  Inside a
run these minima repeat at exactly the distance of the period, so two
neighbouring equal minima are the seed of a run, which is then extended word by
word.  Periods too short for that are found by comparing words at each lag.

Defined results: a null text has no words and no runs, and its collapsed text
is empty.  Words are separated by ASCII white space only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Longest period found by comparing words at each lag.
SHORT = 4
#: Words whose runs are searched at once (a longer text is searched alone).
BLOCK = 1 << 16


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit numbers; equal ones stay equal."""
    values = values * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD1B54A32D192ED03)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def sliding(values: np.ndarray, width: int, smaller) -> np.ndarray:
    """Minimum or maximum (``smaller``) of each window; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = smaller(values[:-step], values[step:])
        step *= 2
    return values


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value of a window with ``width`` values."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    lowest = sliding(values, width, np.minimum)
    # a value is the minimum of some window if it equals the greatest minimum of its windows
    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == values)


def agreement(first: np.ndarray, second: np.ndarray) -> int:
    """Number of leading elements that two arrays of one length share."""
    done, step = 0, 64
    while done < len(first):
        differs = first[done:done + step] != second[done:done + step]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, step * 2
    return len(first)


def has_shorter_period(words: np.ndarray, period: int) -> bool:
    """Whether ``words``, of that period several times over, has a smaller one,
    which must then divide it."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            lag = period // factor
            if agreement(words[:-lag], words[lag:]) == len(words) - lag:
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def short_stretches(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches of words equal to the one ``lag`` later."""
    same = np.zeros(max(len(words) - lag, 0) + 2, np.int8)
    same[1:-1] = words[:-lag] == words[lag:] if len(words) > lag else 0
    edges = np.flatnonzero(np.diff(same))
    return edges[::2], edges[1::2]


def seeded_stretches(words: np.ndarray, hashes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Lag, start and end of the stretches at lags above ``least`` and up to twice that.

    ``hashes`` are those of the ``2 * least`` words from each position on."""
    at = window_minima(hashes, least)
    at = at[np.argsort(hashes[at], kind="stable")]
    lag = np.diff(at)
    seed = (hashes[at[:-1]] == hashes[at[1:]]) & (lag > least) & (lag <= 2 * least)
    lags, starts = lag[seed], at[:-1][seed]
    order = np.lexsort((starts, lags))
    reached = (0, 0)
    for lag, start in zip(lags[order].tolist(), starts[order].tolist()):
        if reached[0] == lag and start < reached[1]:
            continue  # inside the stretch found last
        end = start + agreement(words[start:-lag], words[start + lag:])
        begin = start - agreement(words[:start][::-1], words[lag:start + lag][::-1])
        reached = (lag, end)
        if end > begin:
            yield lag, begin, end


def find_runs(words: np.ndarray, longest: int, least_length: int, least_periods: int) -> np.ndarray:
    """Rows of start, length and period of all runs in an array of word numbers, none
    of which is longer than ``longest``."""
    found = []
    for lag in range(1, SHORT + 1):
        starts, ends = short_stretches(words, lag)
        long = ends - starts + lag >= max(least_length, least_periods * lag)
        found += [(lag, a, b) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    hashes, span = mixed(words.astype(np.uint64)), 1
    least = SHORT
    while least_periods * (least + 1) <= longest:
        while span < 2 * least:
            hashes, span = mixed(hashes[:-span]) + hashes[span:], span * 2
        found += [s for s in seeded_stretches(words, hashes, least)
                  if s[2] - s[1] + s[0] >= max(least_length, least_periods * s[0])]
        least *= 2
    runs = [(a, b - a + lag, lag) for lag, a, b in found if not has_shorter_period(words[a:b + lag], lag)]
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def blocks_of_texts(texts: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) text of blocks with about ``BLOCK`` words."""
    first, size = 0, 0
    for i, words in enumerate(texts):
        if i > first and size + len(words) > BLOCK:
            yield first, i
            first, size = i, 0
        size += len(words) + 1
    if len(texts) > first:
        yield first, len(texts)


def runs_of_texts(texts: list[list[bytes]], least_length: int, least_periods: int) -> list[np.ndarray]:
    """Runs of each text, with word numbers that start at 0 in each.

    The texts are searched as one array.  A number that occurs only once parts
    them, so that no run reaches into the next text."""
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    every = np.empty(int(ends[-1]), object)
    every[:] = [word for words in texts for word in (*words, None)]
    numbers = pd.factorize(every)[0].astype(np.int64)
    numbers[ends - 1] = -np.arange(1, len(texts) + 1)
    runs = find_runs(numbers, int(sizes.max()) - 1, least_length, least_periods)
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - sizes)[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The text with one period left of every run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words).decode()


def periodic_runs(text: str = "text", least_length: int = 6, least_periods: int = 4) -> Column:
    """Struct of ``n_words``, ``runs`` (start, length and period in words, by start,
    then period) and ``collapsed``, the text without the repeats.

    A run has at least ``least_length`` words and ``least_periods`` periods.  Of each,
    the first period stays, unless another run drops it."""
    if least_periods < 4:
        raise ValueError("the search needs runs of at least 4 periods")

    @F.pandas_udf("n_words long, start array<long>, length array<long>, period array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        words = [t.encode().split() if t else [] for t in texts]
        rows = []
        for a, b in blocks_of_texts(words):
            for one, runs in zip(words[a:b], runs_of_texts(words[a:b], least_length, least_periods)):
                rows.append((len(one), runs[:, 0], runs[:, 1], runs[:, 2], collapsed(one, runs)))
        return pd.DataFrame(rows, columns=["n_words", "start", "length", "period", "collapsed"])

    found = search(F.col(text))
    return F.struct(found["n_words"].alias("n_words"),
                    F.arrays_zip(found["start"].alias("start"), found["length"].alias("length"),
                                 found["period"].alias("period")).alias("runs"),
                    found["collapsed"].alias("collapsed"))
