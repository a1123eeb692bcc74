"""Line dedup against exact counts, through additions and deletions."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import blake2b

import pytest

from bizlytics.llm.line_dedup import CuckooFilter, LineIndex

SPACE = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def without_frequent(texts: list, indexed: list, least: int, least_chars: int) -> list[tuple]:
    counts = Counter(k for t in indexed for k in {key(line) for line in (t or "").split("\n")})
    out = []
    for lines in [(t or "").split("\n") for t in texts]:
        kept = [line for line in lines if len(key(line)) < least_chars or counts[key(line)] < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def made_up_documents(seed: int, size: int) -> list:
    rng = random.Random(seed)
    common = ["All rights reserved", "Read more", "État", "a ", "x", "éé"]
    texts = ["\n".join(rng.choice([" ", "", "\t"]) + rng.choice([str.upper, str])(
        rng.choice([rng.choice(common), f"line {rng.randrange(60)}", f"only {rng.random()}", ""]))
        for _ in range(rng.randrange(9))) for _ in range(size)]
    return texts + [None, "", "\n\n", "read more\r", "Read more " * 20_000]


@pytest.mark.parametrize("least_chars", [1, 3])
def test_lines_after_additions_and_deletions(spark, tmp_path, least_chars):
    frame = lambda texts: spark.createDataFrame([(i % 7, t, "extra") for i, t in enumerate(texts)],
                                                "doc_id long, text string, lines string")
    index = LineIndex(spark, str(tmp_path), least_documents=10, least_chars=least_chars, shards=5)
    first, second = made_up_documents(1, 90), made_up_documents(2, 90)

    def check(indexed: list) -> None:
        found = sorted(tuple(r["lines"]) for r in index.cleaned(frame(first)).collect())
        assert found == sorted(without_frequent(first, indexed, 10, least_chars))

    index.add(frame(first), "1")
    check(first)
    index.add(frame(second), "2")
    index.add(frame(second), "2")
    check(first + second)
    index.delete(frame(second), "2")
    check(first)
    index.delete(frame(first), "1")
    assert index.counts.read().count() == 0
    assert not any(any(CuckooFilter(r["filter"]).stored()) for r in index.filters.read().collect())
    assert index.cleaned(frame(first).limit(0)).count() == 0


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    keys = [blake2b(str(i).encode(), digest_size=16).digest() for i in range(40_000)]
    held = CuckooFilter()
    held.add(keys[:6000])
    held = CuckooFilter(held.stored())
    assert held.holds(keys[:6000]).all() and held.holds(keys[6000:]).mean() < 0.01
    held.remove(keys[:3000])
    assert held.holds(keys[3000:6000]).all() and held.holds(keys[:3000]).mean() < 0.01
    held.remove(keys[3000:6000])
    assert not any(held.stored())
