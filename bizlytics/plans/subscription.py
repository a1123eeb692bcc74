"""Subscription: plan journeys, churn, upgrades and downgrades.

``subscriptions`` is a state-change log: one row per plan start, a plan holds
until the customer's next row, and (customer_id, start_date) is unique.
Questions about consecutive plans use ``lead`` over each customer's rows –
a journey is a handful of rows, so the per-customer sort is tiny.  Counts of
customers are taken after reducing to one row per customer, which avoids
several distinct-count aggregates (and the row expansion they imply).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.calendar import month_name
from bizlytics.functions.numeric import half_up_ratio
from bizlytics.operators.periods import bucket_counts
from bizlytics.operators.shares import share_of_total
from bizlytics.operators.timeline import first_time_between, state_as_of, with_next, with_position
from bizlytics.plans.sqltext import half_up_sql
from bizlytics.session import shared_dir
from bizlytics.sources.sinks import MergedTable, overwrite_table
from bizlytics.sources.tables import read_table

# The service's plans by id.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
TRIAL, BASIC, PRO_MONTHLY, ANNUAL, CHURN = 0, 1, 2, 3, 4

SNAPSHOT_DATE = dt.date(2020, 12, 31)
STARTS_SINCE = dt.date(2021, 1, 1)
REPORT_YEAR = 2020
BILLED_FROM, BILLED_TO = dt.date(2020, 1, 1), dt.date(2020, 12, 31)
RETENTION_DATE = dt.date(2021, 4, 30)
# Price of each paid plan and the months that one payment covers.
PRICES = {BASIC: ("9.90", 1), PRO_MONTHLY: ("19.90", 1), ANNUAL: ("199.00", 12)}


def plan_name(plan: Column | str) -> Column:
    col = F.col(plan) if isinstance(plan, str) else plan
    lookup = F.create_map(*[x for k, v in PLAN_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, col)


PLANS_SQL = "WITH plans(plan_id, plan_name) AS (VALUES " + ", ".join(
    f"({k}, '{v}')" for k, v in PLAN_NAMES.items()) + ")\n"


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's journey: 'plan (yyyy-MM-dd)' steps in date order, joined by ' → '."""
    subs = subscriptions(spark, data_dir).where(F.col("plan_id").isin(*PLAN_NAMES))
    step = F.struct("start_date", F.concat(plan_name("plan_id"), F.lit(" ("),
                                           F.date_format("start_date", "yyyy-MM-dd"), F.lit(")"))
                    .alias("label"))
    return subs.groupBy("customer_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(step)), lambda s: s["label"]), " → ")
        .alias("journey"))


JOURNEYS_SQL = PLANS_SQL + """
SELECT customer_id,
       string_agg(plan_name || ' (' || strftime(start_date, '%Y-%m-%d') || ')', ' → '
                  ORDER BY start_date) AS journey
FROM subscriptions JOIN plans USING (plan_id)
GROUP BY customer_id
"""


def trials_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial starts per month of the year, all years together."""
    trials = subscriptions(spark, data_dir).where(F.col("plan_id") == TRIAL)
    return (trials.groupBy(F.month("start_date").alias("month_number"))
            .agg(F.count("*").alias("number_of_trial"))
            .select("month_number", month_name(F.make_date(F.lit(2000), "month_number", F.lit(1)))
                    .alias("month"), "number_of_trial"))


TRIALS_BY_MONTH_SQL = """
SELECT CAST(month(start_date) AS INTEGER) AS month_number, monthname(min(start_date)) AS month,
       count(*) AS number_of_trial
FROM subscriptions WHERE plan_id = 0 GROUP BY 1
"""


def starts_since(spark: SparkSession, data_dir: str, since: dt.date = STARTS_SINCE) -> DataFrame:
    """Plan starts on or after ``since``, by plan."""
    subs = subscriptions(spark, data_dir).where(
        (F.col("start_date") >= F.lit(since)) & F.col("plan_id").isin(*PLAN_NAMES))
    return (subs.groupBy("plan_id").agg(F.count("*").alias("total_event"))
            .select("plan_id", plan_name("plan_id").alias("plan_name"), "total_event"))


STARTS_SINCE_SQL = PLANS_SQL + f"""
SELECT plan_id, plan_name, count(*) AS total_event
FROM subscriptions JOIN plans USING (plan_id)
WHERE start_date >= DATE '{STARTS_SINCE}' GROUP BY plan_id, plan_name
"""


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, customers who ever churned, and the churned share (1 place)."""
    per_customer = subscriptions(spark, data_dir).groupBy("customer_id").agg(
        F.max((F.col("plan_id") == CHURN).cast("int")).alias("churned"))
    return (per_customer.agg(F.count("*").alias("customer_count"),
                             F.count_if(F.col("churned") == 1).alias("churn_customers"))
            .withColumn("churn_percentage",
                        half_up_ratio(F.col("churn_customers"), F.col("customer_count"), 1, 100)))


CHURN_RATE_SQL = f"""
SELECT count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END) AS churn_customers,
       {half_up_sql('count(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END)',
                    'count(DISTINCT customer_id)', 1, 100)} AS churn_percentage
FROM subscriptions
"""


def trial_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose trial was directly followed by churn, and their share."""
    subs = with_next(subscriptions(spark, data_dir), "customer_id", "start_date", ["plan_id"])
    per_customer = subs.groupBy("customer_id").agg(
        F.max(((F.col("plan_id") == TRIAL) & (F.col("next_plan_id") == CHURN)).cast("int"))
        .alias("hit"))
    return (per_customer.agg(F.count_if(F.col("hit") == 1).alias("churn_after_trial"),
                             F.count("*").alias("customers"))
            .select("churn_after_trial",
                    half_up_ratio(F.col("churn_after_trial"), F.col("customers"), 0, 100)
                    .alias("percentage")))


TRIAL_CHURN_SQL = f"""
WITH n AS (SELECT customer_id, plan_id,
                  lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_plan
           FROM subscriptions),
c AS (SELECT count(DISTINCT customer_id) AS hits FROM n WHERE plan_id = 0 AND next_plan = 4)
SELECT hits AS churn_after_trial,
       {half_up_sql('hits', '(SELECT count(DISTINCT customer_id) FROM subscriptions)', 0, 100)}
         AS percentage
FROM c
"""


def second_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of plans customers move to as their second plan (shares to 1 place)."""
    subs = with_position(subscriptions(spark, data_dir), "customer_id", "start_date")
    counts = (subs.where(F.col("position") == 2)
              .groupBy(plan_name("plan_id").alias("plan_name"))
              .agg(F.count("*").alias("customer_count")))
    return share_of_total(counts, [], "customer_count", "percentage", 1)


SECOND_PLAN_SQL = PLANS_SQL + f"""
, s AS (SELECT customer_id, plan_id,
               row_number() OVER (PARTITION BY customer_id ORDER BY start_date) AS pos
        FROM subscriptions),
c AS (SELECT plan_name, count(*) AS customer_count FROM s LEFT JOIN plans USING (plan_id)
      WHERE pos = 2 GROUP BY plan_name)
SELECT plan_name, customer_count,
       {half_up_sql('customer_count', 'sum(customer_count) OVER ()', 1, 100)} AS percentage
FROM c
"""


def snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Customers per plan in force on ``as_of`` and their share (1 place)."""
    current = state_as_of(subscriptions(spark, data_dir), "customer_id", "start_date", "plan_id", as_of)
    counts = current.groupBy("plan_id").agg(F.count("*").alias("customer_count"))
    shared = share_of_total(counts, [], "customer_count", "percentage", 1)
    return shared.select("plan_id", plan_name("plan_id").alias("plan_name"), "customer_count",
                         "percentage")


SNAPSHOT_SQL = PLANS_SQL + f"""
, cur AS (SELECT customer_id, arg_max(plan_id, start_date) AS plan_id FROM subscriptions
          WHERE start_date <= DATE '{SNAPSHOT_DATE}' GROUP BY customer_id),
c AS (SELECT plan_id, count(*) AS customer_count FROM cur GROUP BY plan_id)
SELECT plan_id, plan_name, customer_count,
       {half_up_sql('customer_count', 'sum(customer_count) OVER ()', 1, 100)} AS percentage
FROM c LEFT JOIN plans USING (plan_id)
"""


def annual_upgrades(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Annual-plan starts up to the end of ``year`` (rows, not customers)."""
    subs = subscriptions(spark, data_dir)
    return (subs.where((F.col("plan_id") == ANNUAL) & (F.col("start_date") <= F.lit(dt.date(year, 12, 31))))
            .agg(F.count("*").alias("annual_cust")))


ANNUAL_UPGRADES_SQL = f"""
SELECT count(*) AS annual_cust FROM subscriptions
WHERE plan_id = 3 AND start_date <= DATE '{REPORT_YEAR}-12-31'
"""


def _days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_time_between(subscriptions(spark, data_dir), "customer_id", "start_date",
                              F.col("plan_id") == TRIAL, F.col("plan_id") == ANNUAL)


DAYS_TO_ANNUAL_CTE = """
WITH d AS (SELECT customer_id,
                  date_diff('day', min(CASE WHEN plan_id = 0 THEN start_date END),
                                   min(CASE WHEN plan_id = 3 THEN start_date END)) AS days
           FROM subscriptions GROUP BY customer_id
           HAVING min(CASE WHEN plan_id = 0 THEN start_date END) IS NOT NULL
              AND min(CASE WHEN plan_id = 3 THEN start_date END) IS NOT NULL)
"""


def days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from trial start to first annual plan, to a whole number."""
    return _days_to_annual(spark, data_dir).agg(
        half_up_ratio(F.sum("days"), F.count("*"), 0).alias("avg_days_to_annual"))


DAYS_TO_ANNUAL_SQL = DAYS_TO_ANNUAL_CTE + f"""
SELECT {half_up_sql('sum(days)', 'count(*)', 0)} AS avg_days_to_annual FROM d
"""


def upgrade_histogram(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    """Customers by half-open 30-day bucket of days from trial to annual plan."""
    counted = bucket_counts(_days_to_annual(spark, data_dir), "days", width, " days")
    return counted.select(F.col("bucket").alias("day_range"), F.col("rows").alias("customer_count"))


UPGRADE_HISTOGRAM_SQL = DAYS_TO_ANNUAL_CTE + """
SELECT CAST(b * 30 AS VARCHAR) || '-' || CAST(b * 30 + 30 AS VARCHAR) || ' days' AS day_range,
       count(*) AS customer_count
FROM (SELECT days // 30 AS b FROM d) GROUP BY b
"""


def downgrades(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Customers moving directly from pro monthly to basic monthly within ``year``."""
    subs = with_next(subscriptions(spark, data_dir), "customer_id", "start_date",
                     ["plan_id", "start_date"])
    hits = subs.where((F.col("plan_id") == PRO_MONTHLY) & (F.col("next_plan_id") == BASIC)
                      & (F.year("next_start_date") == year))
    return hits.agg(F.count_distinct("customer_id").alias("downgrade_count"))


DOWNGRADES_SQL = f"""
SELECT count(DISTINCT customer_id) AS downgrade_count FROM (
  SELECT customer_id, plan_id,
         lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date) AS np,
         lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS nd
  FROM subscriptions)
WHERE plan_id = 2 AND np = 1 AND year(nd) = {REPORT_YEAR}
"""


# ------------------------------------------------------------ batch upserts
CURRENT_PLAN_COLUMNS = ["customer_id", "plan_id", "plan_name", "start_date", "first_start_date"]


PLAN_CHANGE_COLUMNS = "customer_id long, plan_id int, start_date date, first_start_date date"


def latest_plans(rows: DataFrame) -> DataFrame:
    """Each customer's plan with the latest start, and the earliest start."""
    return rows.groupBy("customer_id").agg(
        F.max_by("plan_id", "start_date").alias("plan_id"), F.max("start_date").alias("latest"),
        F.min("first_start_date").alias("first_start_date")) \
        .select("customer_id", "plan_id", F.col("latest").alias("start_date"), "first_start_date")


def plan_table(spark: SparkSession, table_path: str) -> MergedTable:
    """The merged table of plans in force."""
    return MergedTable(spark, table_path, PLAN_CHANGE_COLUMNS, latest_plans)


def merge_plan_batch(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: str) -> bool:
    """Upsert one batch of plan-change rows into the current-plan table.

    Only the batch's latest plan and earliest start of each customer are
    written.  A batch id already merged is skipped.  Returns whether the batch
    was merged.
    """
    changes = batch.select("customer_id", "plan_id", "start_date", F.col("start_date").alias("first_start_date"))
    return plan_table(spark, table_path).merge(latest_plans(changes), batch_id)


def read_current_plans(spark: SparkSession, table_path: str) -> DataFrame:
    """Each customer's plan with the latest start over all batches, and the earliest start."""
    plans = plan_table(spark, table_path).read()
    return plans.select("customer_id", "plan_id", plan_name("plan_id").alias("plan_name"),
                        "start_date", "first_start_date")


CURRENT_PLAN_SQL = PLANS_SQL + """
, c AS (SELECT customer_id, arg_max(plan_id, start_date) AS plan_id, max(start_date) AS start_date,
               min(start_date) AS first_start_date
        FROM subscriptions GROUP BY customer_id)
SELECT customer_id, plan_id, plan_name, start_date, first_start_date FROM c LEFT JOIN plans USING (plan_id)
"""


def payment_rows(subs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Payments dated ``first`` to ``last`` that follow from plan starts.

    A plan is paid on its start date and on the same day of each following
    period until the customer's next plan start.  Payments before ``first`` are
    only counted, for the numbering; no rows are made for them.
    """
    spells = with_next(subs.where(F.col("start_date") <= F.lit(last)), "customer_id", "start_date", ["start_date"])
    period = F.when(F.col("plan_id") == ANNUAL, PRICES[ANNUAL][1]).otherwise(1)
    due = lambda n: F.add_months("start_date", (n * F.col("period")).cast("int"))

    def paid_until(end: Column) -> Column:
        """Payments of a plan up to and including the day ``end``."""
        months = 12 * (F.year(end) - F.year("start_date")) + F.month(end) - F.month("start_date")
        whole = F.floor(months / F.col("period")).cast("int")
        return F.when(F.col("plan_id").isin(*PRICES) & (end >= F.col("start_date")),
                      whole + (due(whole) <= end).cast("int")).otherwise(0)

    day_before = lambda date: F.date_sub(date, 1)
    final = F.least(day_before(F.col("next_start_date")), F.lit(last))
    counted = spells.withColumn("period", period).withColumns({
        "payments": paid_until(final), "before": paid_until(F.least(final, day_before(F.lit(first))))})
    earlier = Window.partitionBy("customer_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("earlier", F.coalesce(F.sum("payments").over(earlier), F.lit(0)))
    price = F.create_map(*[x for plan, (amount, _) in PRICES.items() for x in (F.lit(plan), F.lit(amount))])
    return (numbered.where("payments > before")
            .withColumn("n", F.explode(F.sequence(F.col("before"), F.col("payments") - 1)))
            .select("customer_id", "plan_id", plan_name("plan_id").alias("plan_name"),
                    due(F.col("n")).alias("payment_date"),
                    F.try_element_at(price, "plan_id").cast("decimal(5,2)").alias("amount"),
                    (F.col("earlier") + F.col("n") + 1).cast("int").alias("payment_number")))


def write_payments(spark: SparkSession, data_dir: str, out_path: str, first: dt.date = BILLED_FROM,
                   last: dt.date = BILLED_TO) -> str:
    """Replace the payment table of the days ``first`` to ``last`` below ``out_path``.

    Each span of days has its own folder, so billing it again leaves no payment twice."""
    return overwrite_table(payment_rows(subscriptions(spark, data_dir), first, last), f"{out_path}/{first}_{last}")


def payments(spark: SparkSession, data_dir: str, first: dt.date = BILLED_FROM, last: dt.date = BILLED_TO) -> DataFrame:
    """Bill every customer for a span of days: write the payment table and read it back."""
    return spark.read.parquet(write_payments(spark, data_dir, shared_dir(spark, "payments"), first, last))


PAYMENTS_SQL = PLANS_SQL + f"""
, prices(plan_id, amount, period) AS (
  VALUES {", ".join(f"({k}, CAST({a} AS DECIMAL(5,2)), {m})" for k, (a, m) in PRICES.items())}),
spells AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_start
           FROM subscriptions),
due AS (SELECT customer_id, plan_id, amount, next_start,
               CAST(start_date + to_months(CAST(n * period AS INTEGER)) AS DATE) AS payment_date
        FROM spells JOIN prices USING (plan_id), range(0, 200) months(n)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY payment_date) AS payment_number
             FROM due WHERE payment_date < coalesce(next_start, DATE '9999-12-31'))
SELECT customer_id, plan_id, plan_name, payment_date, amount, CAST(payment_number AS INTEGER) AS payment_number
FROM numbered JOIN plans USING (plan_id)
WHERE payment_date BETWEEN DATE '{BILLED_FROM}' AND DATE '{BILLED_TO}'
"""


def retention(spark: SparkSession, data_dir: str, as_of: dt.date = RETENTION_DATE) -> DataFrame:
    """Share of each monthly trial cohort on a paid plan at the end of every month up to ``as_of``.

    A paid plan adds one payer in the month it starts and takes one away in the
    month the next plan starts.  These changes are summed by cohort and month,
    so the running totals cover a handful of rows whatever the customers' number.
    """
    customer = Window.partitionBy("customer_id")
    subs = subscriptions(spark, data_dir).where(F.col("start_date") <= F.lit(as_of))
    spells = with_next(subs, "customer_id", "start_date", ["start_date"]).withColumns({
        "cohort_month": F.trunc(F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).over(customer), "month"),
        "position": F.row_number().over(customer.orderBy("start_date"))}).where("cohort_month is not null")

    def change(date: Column, payers: Column, customers: Column) -> Column:
        month = F.greatest(F.trunc(date, "month"), "cohort_month")
        return F.struct(month.alias("month"), payers.alias("payers"), customers.alias("customers"))

    pays = F.col("plan_id").isin(*PRICES).cast("int")
    changes = (spells.select("cohort_month", F.explode(F.array(
        change(F.col("start_date"), pays, (F.col("position") == 1).cast("int")),
        change(F.col("next_start_date"), F.when(F.col("next_start_date").isNotNull(), -pays).otherwise(0), F.lit(0))))
        .alias("c")).groupBy("cohort_month", "c.month")
        .agg(F.sum("c.payers").alias("payers"), F.sum("c.customers").alias("customers")))
    # the last month whose end is not after as_of
    final = F.add_months(F.trunc(F.date_add(F.lit(as_of), 1), "month"), -1)
    sizes = changes.groupBy("cohort_month").agg(F.sum("customers").alias("customers")).where(
        F.col("cohort_month") <= final)
    months = sizes.withColumn("month", F.explode(F.sequence("cohort_month", final, F.expr("interval 1 month"))))
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    return (months.join(changes.drop("customers"), ["cohort_month", "month"], "left")
            .withColumn("paying", F.sum(F.coalesce("payers", F.lit(0))).over(so_far))
            .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "customers", "paying",
                    half_up_ratio(F.col("paying"), F.col("customers"), 1, 100).alias("retained_percentage")))


RETENTION_SQL = f"""
WITH cohorts AS (SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month
                 FROM subscriptions WHERE plan_id = 0 GROUP BY customer_id),
ends AS (SELECT customer_id, cohort_month, CAST(n AS INTEGER) AS months_since,
                last_day(cohort_month + to_months(CAST(n AS INTEGER))) AS month_end
         FROM cohorts, range(0, 200) months(n)),
states AS (SELECT e.customer_id, cohort_month, months_since, arg_max(plan_id, start_date) AS plan_id
           FROM ends e JOIN subscriptions s ON s.customer_id = e.customer_id AND s.start_date <= month_end
           WHERE month_end <= DATE '{RETENTION_DATE}' GROUP BY ALL)
SELECT cohort_month, months_since, count(*) AS customers, count(*) FILTER (plan_id IN (1, 2, 3)) AS paying,
       {half_up_sql('count(*) FILTER (plan_id IN (1, 2, 3))', 'count(*)', 1, 100)} AS retained_percentage
FROM states GROUP BY cohort_month, months_since
"""


# ------------------------------------------------------------ revenue bridge
# What a year on each plan is worth; any other plan is worth nothing.
YEARLY_VALUES = {BASIC: "118.80", PRO_MONTHLY: "238.80", ANNUAL: "199.00"}
BRIDGE_FROM, BRIDGE_TO = dt.date(2020, 1, 1), dt.date(2021, 4, 1)
BRIDGE_PARTS = ["new_business", "returned", "expansion", "contraction", "churned"]


def revenue_bridge(spark: SparkSession, data_dir: str, first: dt.date = BRIDGE_FROM, last: dt.date = BRIDGE_TO) -> DataFrame:
    """Why recurring revenue differs between the ends of two months, for each month from ``first`` to ``last``.

    A customer's value changes only in months with a plan start, so only these are
    compared with the customer's last value before.  Opening and closing values are running
    sums of all changes.
    """
    value = F.lit(0).cast("decimal(18,2)")
    for plan, yearly in YEARLY_VALUES.items():
        value = F.when(F.col("plan_id") == plan, F.lit(yearly).cast("decimal(18,2)")).otherwise(value)
    starts = read_table(spark, data_dir, "subscriptions")
    ends = starts.groupBy("customer_id", F.trunc("start_date", "month").alias("month")).agg(
        F.max_by("plan_id", "start_date").alias("plan_id")).withColumn("value", value)
    before = Window.partitionBy("customer_id").orderBy("month")
    zero = F.lit(0).cast("decimal(18,2)")
    changes = ends.select(
        "month", "value", F.coalesce(F.lag("value").over(before), zero).alias("old"),
        F.coalesce(F.max("value").over(before.rowsBetween(Window.unboundedPreceding, -1)), zero).alias("best"))
    was, now = F.col("old"), F.col("value")
    kinds = {"new_business": (was == 0) & (F.col("best") == 0), "returned": (was == 0) & (F.col("best") > 0),
             "expansion": (was > 0) & (now > was), "contraction": (now > 0) & (now < was), "churned": (was > 0) & (now == 0)}
    by_month = changes.groupBy("month").agg(*[F.sum(F.when(kinds[part], F.abs(now - was))).alias(part) for part in BRIDGE_PARTS])
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    # one row per month from here on
    months = by_month.unionByName(calendar, allowMissingColumns=True).groupBy("month").agg(
        *[F.coalesce(F.sum(part), F.lit(0)).alias(part) for part in BRIDGE_PARTS])
    change = F.col("new_business") + F.col("returned") + F.col("expansion") - F.col("contraction") - F.col("churned")
    closing = F.sum(change).over(Window.orderBy("month"))
    return (months.withColumn("closing", closing).withColumn("opening", F.col("closing") - change)
            .where(F.col("month").between(F.lit(first), F.lit(last)))
            .select("month", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("opening", *BRIDGE_PARTS, "closing")]))


REVENUE_BRIDGE_SQL = f"""
WITH v AS (SELECT customer_id, start_date, CASE plan_id WHEN {BASIC} THEN 118.80 WHEN {PRO_MONTHLY} THEN 238.80
                  WHEN {ANNUAL} THEN 199.00 ELSE 0 END AS value FROM subscriptions),
m AS (SELECT CAST(unnest(generate_series(least(DATE '{BRIDGE_FROM}', (SELECT min(start_date) FROM v)) - INTERVAL 1 MONTH,
                                         DATE '{BRIDGE_TO}', INTERVAL 1 MONTH)) AS DATE) AS day),
e AS (SELECT customer_id, date_trunc('month', day) AS month,
             coalesce(arg_max(value, start_date) FILTER (start_date < date_trunc('month', day) + INTERVAL 1 MONTH), 0) AS value
      FROM v CROSS JOIN m GROUP BY 1, 2),
c AS (SELECT month, value, coalesce(lag(value) OVER w, 0) AS old,
             coalesce(max(value) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS best
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY month))
SELECT CAST(month AS DATE) AS month, CAST(sum(old) AS DECIMAL(18,2)) AS opening,
       CAST(coalesce(sum(value) FILTER (old = 0 AND best = 0), 0) AS DECIMAL(18,2)) AS new_business,
       CAST(coalesce(sum(value) FILTER (old = 0 AND best > 0), 0) AS DECIMAL(18,2)) AS returned,
       CAST(coalesce(sum(value - old) FILTER (old > 0 AND value > old), 0) AS DECIMAL(18,2)) AS expansion,
       CAST(coalesce(sum(old - value) FILTER (value > 0 AND value < old), 0) AS DECIMAL(18,2)) AS contraction,
       CAST(coalesce(sum(old) FILTER (old > 0 AND value = 0), 0) AS DECIMAL(18,2)) AS churned,
       CAST(sum(value) AS DECIMAL(18,2)) AS closing
FROM c WHERE month BETWEEN DATE '{BRIDGE_FROM}' AND DATE '{BRIDGE_TO}' GROUP BY 1
"""
