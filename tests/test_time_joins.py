"""As-of and interval joins against brute force."""

from __future__ import annotations

import datetime as dt
import random

from bizlytics.operators.asof import as_of_join
from bizlytics.plans.clickstream import with_campaign

START = dt.datetime(2020, 1, 1)


def test_latest_earlier_row_equals_brute_force(spark):
    rng = random.Random(2)
    time = lambda: START + dt.timedelta(hours=rng.randrange(240))
    keys = ["a", "a", "a", "b", "c", None]
    left = [(i, rng.choice(keys), time() if i % 20 else None) for i in range(300)]
    right = [(rng.randrange(1000), rng.choice(keys[:5] + [None]), time() if i % 20 else None) for i in range(120)]
    a = spark.createDataFrame(left, "id int, k string, t timestamp_ntz")
    b = spark.createDataFrame(right, "id int, k string, t timestamp_ntz")
    for same_time in (False, True):
        found = {r["id"]: r["found"] for r in as_of_join(a, b, ["k"], "t", "t", same_time=same_time).collect()}
        assert len(found) == len(left)
        for i, k, t in left:
            earlier = [(u, -j) for j, l, u in right if k and t and l == k and u and (u < t or same_time and u == t)]
            expected = max(earlier, default=None)
            assert (found[i] and (found[i]["t"], -found[i]["id"])) == expected
    assert as_of_join(a, b.limit(0), ["k"], "t", "t").where("found is null").count() == len(left)


def test_ten_thousand_campaigns_name_the_same_winner_as_a_list(spark):
    rng = random.Random(4)
    campaigns = []
    for i in range(10_000):
        start = START.date() + dt.timedelta(days=rng.randrange(2000))
        campaigns.append((f"c{i % 700}", start, start + dt.timedelta(days=rng.randint(-1, 60))))
    table = spark.createDataFrame(campaigns, "campaign_name string, start_date date, end_date date")
    visits = spark.createDataFrame([(START + dt.timedelta(days=d),) for d in range(-5, 2100, 7)],
                                   "visit_start_time timestamp_ntz")
    joined = with_campaign(visits, table)
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()
    found = {r["visit_start_time"].date(): r["campaign_name"] for r in joined.collect()}
    for day, name in found.items():
        running = [(start, name) for name, start, end in campaigns if start <= day <= end]
        assert name == (max(running)[1] if running else None)
    short = spark.createDataFrame(campaigns[:40], table.schema)
    assert sorted(map(str, with_campaign(visits, short).select("visit_start_time", "campaign_name").collect())) == \
        sorted(map(str, with_campaign(visits, campaigns[:40]).select("visit_start_time", "campaign_name").collect()))
