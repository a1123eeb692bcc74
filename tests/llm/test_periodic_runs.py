"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import pytest

from bizlytics.llm.jobs import run_report
from bizlytics.llm.periodic_runs import periodic_runs, runs_of_texts


def every_run(words: list, least_length: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // least_periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            run = words[start:i + period]
            if i > start and len(run) >= max(least_length, least_periods * period) \
                    and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            i += i == start
    return sorted(found)


def made_up_text(rng: random.Random) -> list[bytes]:
    words = []
    for _ in range(rng.randrange(7)):
        letters = b"abcdefgh"[:rng.randint(1, 8)]
        piece = [bytes([rng.choice(letters)]) for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 8, 9, 12, 16, 17, 33]))]
        words += (piece * 7)[:rng.randint(1, 6 * len(piece))]
    return words


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(15):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 5))]
        found = [[tuple(run) for run in runs.tolist()] for runs in runs_of_texts(texts, 6, 4)]
        assert found == [every_run(words) for words in texts]


def test_collapsed_texts_of_odd_rows(spark):
    loop = " ".join(f"w{i % 700}" for i in range(3500))
    texts = [None, "", " \n\t", "one", "no no no no no no no", "a b a b a b", loop,
             "x y x y\nx  y x y x end", "x y x y\nx  y x y x end"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "a a a a a a", "extra")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r["doc_id"]: r["found"] for r in df.select("doc_id", periodic_runs().alias("found")).collect()}
    assert [found[i]["collapsed"] for i in range(6)] == ["", "", "", "one", "no", "a b a b a b"]
    assert found[6]["collapsed"] == " ".join(f"w{i}" for i in range(700)) and found[6]["n_words"] == 3500
    assert found[7] == found[8] and found[7]["collapsed"] == "x y end"
    assert [tuple(r) for r in found[7]["runs"]] == [(0, 9, 2)] and found[None]["collapsed"] == "a"
    report = {r["doc_id"]: r for r in run_report(df).collect()}
    assert tuple(report[7])[1:6] == (1, 0, 9, 2, 4500) and tuple(report[0])[1:6] == (0, None, None, None, None)
    assert run_report(df.limit(0)).count() == 0
