"""Weekly sales: calendar fields, shares and before/after comparisons.

``weekly_sales`` is pre-aggregated: one row per reporting unit, week and
customer slice.  ``clean_rows`` derives the calendar and demographic columns
as one projection, which every question builds on lazily; ``clean`` also
materialises it as a table partitioned by year so later reads prune years.

All shares and averages are ratios of integer sums, rounded once, exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.calendar import iso_week, parse_day_month_year, weekday_name
from bizlytics.functions.numeric import half_up_ratio
from bizlytics.functions.text import is_missing
from bizlytics.operators.compare import before_after
from bizlytics.operators.periods import missing_periods
from bizlytics.operators.shares import share_of_total
from bizlytics.plans.sqltext import half_up_sql
from bizlytics.session import shared_dir
from bizlytics.sources.sinks import overwrite_table
from bizlytics.sources.tables import read_table

CHANGE_DATE = dt.date(2020, 6, 15)
IMPACT_WEEKS = (4, 12)
LAST_WEEK = 52
DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")

# Segment codes: the digit gives the age band, the letter the demographic.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"


def _decode(code, mapping: dict[str, str]):
    expr = None
    for key, label in mapping.items():
        expr = (F.when(code == key, label) if expr is None else expr.when(code == key, label))
    return expr.otherwise(UNKNOWN)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Typed calendar fields, decoded segment and sales per transaction."""
    week = parse_day_month_year("week_date")
    missing = F.col("segment").isNull() | F.lower("segment").isin("", "null")
    segment = F.when(missing, F.lit(UNKNOWN)).otherwise(F.col("segment"))
    return (raw.withColumn("week_date", week)
            .withColumn("segment", segment)
            .select("week_date",
                    iso_week("week_date").cast("int").alias("week_number"),
                    F.month("week_date").cast("int").alias("month_number"),
                    F.year("week_date").cast("int").alias("calendar_year"),
                    "region", "platform", "segment",
                    _decode(F.substring("segment", -1, 1), AGE_BANDS).alias("age_band"),
                    _decode(F.substring("segment", 1, 1), DEMOGRAPHICS).alias("demographic"),
                    "customer_type", "transactions", "sales",
                    half_up_ratio(F.col("sales"), F.col("transactions"), 2).alias("avg_transaction")))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(read_table(spark, data_dir, "weekly_sales"))


def write_clean(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Replace the clean weekly table at ``out_path``, partitioned by year."""
    return overwrite_table(clean_sales(spark, data_dir), out_path, ["calendar_year"])


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the clean weekly table in the shared folder and read it back."""
    path = write_clean(spark, data_dir, shared_dir(spark, "weekly_clean"))
    cols = clean_sales(spark, data_dir).columns
    return spark.read.parquet(path).select(*cols)


CLEAN_CTE = f"""
WITH c0 AS (
  SELECT CAST(strptime(week_date, '%d/%m/%y') AS DATE) AS week_date, region, platform,
         CASE WHEN segment IS NULL OR lower(segment) IN ('', 'null') THEN 'unknown' ELSE segment END AS segment,
         customer_type, transactions, sales FROM weekly_sales),
clean AS (
  SELECT week_date, CAST(weekofyear(week_date) AS INTEGER) AS week_number,
         CAST(month(week_date) AS INTEGER) AS month_number,
         CAST(year(week_date) AS INTEGER) AS calendar_year, region, platform, segment,
         CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
              WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
         CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END
           AS demographic,
         customer_type, transactions, sales,
         {half_up_sql('sales', 'transactions', 2)} AS avg_transaction
  FROM c0)
"""

CLEAN_SQL = CLEAN_CTE + "SELECT * FROM clean"


def weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weekday names of the week dates."""
    return clean_sales(spark, data_dir).select(weekday_name("week_date").alias("weekday")).distinct()


WEEKDAYS_SQL = CLEAN_CTE + "SELECT DISTINCT dayname(week_date) AS weekday FROM clean"


def missing_weeks(spark: SparkSession, data_dir: str, last_week: int = LAST_WEEK) -> DataFrame:
    """Week numbers 1..last_week that occur in no year."""
    return missing_periods(spark, clean_sales(spark, data_dir), "week_number", 1, last_week)


MISSING_WEEKS_SQL = CLEAN_CTE + f"""
SELECT CAST(w AS INTEGER) AS week_number FROM range(1, {LAST_WEEK + 1}) t(w)
WHERE w NOT IN (SELECT week_number FROM clean WHERE week_number IS NOT NULL)
"""


def txns_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(spark, data_dir).groupBy("calendar_year").agg(
        F.sum("transactions").cast("long").alias("total_transactions"))


TXNS_BY_YEAR_SQL = CLEAN_CTE + """
SELECT calendar_year, CAST(sum(transactions) AS BIGINT) AS total_transactions
FROM clean GROUP BY calendar_year
"""


def region_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(spark, data_dir).groupBy("region", "month_number").agg(
        F.sum("sales").cast("long").alias("total_sales"))


REGION_MONTHS_SQL = CLEAN_CTE + """
SELECT region, month_number, CAST(sum(sales) AS BIGINT) AS total_sales
FROM clean GROUP BY region, month_number
"""


def txns_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_sales").groupBy("platform").agg(
        F.sum("transactions").cast("long").alias("total_transactions"))


TXNS_BY_PLATFORM_SQL = """
SELECT platform, CAST(sum(transactions) AS BIGINT) AS total_transactions
FROM weekly_sales GROUP BY platform
"""


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each platform's share of its month's sales."""
    sums = clean_sales(spark, data_dir).groupBy("calendar_year", "month_number", "platform").agg(
        F.sum("sales").cast("long").alias("total_sales"))
    return share_of_total(sums, ["calendar_year", "month_number"], "total_sales", "sales_percentage")


PLATFORM_SHARE_SQL = CLEAN_CTE + f"""
, s AS (SELECT calendar_year, month_number, platform, sum(sales) AS total_sales
        FROM clean GROUP BY 1, 2, 3)
SELECT calendar_year, month_number, platform, CAST(total_sales AS BIGINT) AS total_sales,
       {half_up_sql('total_sales', 'sum(total_sales) OVER (PARTITION BY calendar_year, month_number)', 2, 100)}
         AS sales_percentage
FROM s
"""


def demographic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each demographic's share of its year's sales."""
    sums = clean_sales(spark, data_dir).groupBy("calendar_year", "demographic").agg(
        F.sum("sales").cast("long").alias("total_sales"))
    return share_of_total(sums, ["calendar_year"], "total_sales", "sales_percentage")


DEMOGRAPHIC_SHARE_SQL = CLEAN_CTE + f"""
, s AS (SELECT calendar_year, demographic, sum(sales) AS total_sales FROM clean GROUP BY 1, 2)
SELECT calendar_year, demographic, CAST(total_sales AS BIGINT) AS total_sales,
       {half_up_sql('total_sales', 'sum(total_sales) OVER (PARTITION BY calendar_year)', 2, 100)}
         AS sales_percentage
FROM s
"""


def segment_share(spark: SparkSession, data_dir: str, platform: str = "Store") -> DataFrame:
    """One platform's sales by age band and demographic, as shares of that platform."""
    sums = (clean_sales(spark, data_dir).where(F.col("platform") == platform)
            .groupBy("age_band", "demographic")
            .agg(F.sum("sales").cast("long").alias("total_retail_sales")))
    return share_of_total(sums, [], "total_retail_sales", "retail_sales_percentage")


SEGMENT_SHARE_SQL = CLEAN_CTE + f"""
, s AS (SELECT age_band, demographic, sum(sales) AS total_retail_sales FROM clean
        WHERE platform = 'Store' GROUP BY 1, 2)
SELECT age_band, demographic, CAST(total_retail_sales AS BIGINT) AS total_retail_sales,
       {half_up_sql('total_retail_sales', 'sum(total_retail_sales) OVER ()', 2, 100)}
         AS retail_sales_percentage
FROM s
"""


def txn_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average transaction size per year and platform as a ratio of sums."""
    return clean_sales(spark, data_dir).groupBy("calendar_year", "platform").agg(
        half_up_ratio(F.sum("sales"), F.sum("transactions"), 0).alias("avg_transaction_size"))


TXN_SIZE_SQL = CLEAN_CTE + f"""
SELECT calendar_year, platform, {half_up_sql('sum(sales)', 'sum(transactions)', 0)} AS avg_transaction_size
FROM clean GROUP BY 1, 2
"""


def impact(spark: SparkSession, data_dir: str, pivot: dt.date = CHANGE_DATE,
           weeks: tuple[int, ...] = IMPACT_WEEKS) -> DataFrame:
    """Sales in the w weeks before ``pivot`` against the w weeks from it, for each w."""
    return before_after(clean_sales(spark, data_dir), "week_date", "sales", pivot, weeks)


def _impact_sql(pivot: dt.date, weeks: int) -> str:
    before = f"week_date >= DATE '{pivot}' - {7 * weeks} AND week_date < DATE '{pivot}'"
    after = f"week_date >= DATE '{pivot}' AND week_date < DATE '{pivot}' + {7 * weeks}"
    return f"""
SELECT {weeks} AS weeks, CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
       CAST(a - b AS BIGINT) AS sales_difference, {half_up_sql('a - b', 'b', 2, 100)} AS percentage_change
FROM (SELECT coalesce(sum(sales) FILTER (WHERE {before}), 0) AS b,
             coalesce(sum(sales) FILTER (WHERE {after}), 0) AS a FROM clean)"""


IMPACT_SQL = CLEAN_CTE + "\nUNION ALL\n".join(_impact_sql(CHANGE_DATE, w) for w in IMPACT_WEEKS)


def impact_by_year(spark: SparkSession, data_dir: str, pivot: dt.date = CHANGE_DATE,
                   weeks: tuple[int, ...] = IMPACT_WEEKS) -> DataFrame:
    """Before/after sales around the pivot's ISO week number, within each year.

    A side without rows is NULL rather than 0.
    """
    base = pivot.isocalendar()[1]
    sales = clean_sales(spark, data_dir)
    aggs = []
    for w in weeks:
        wk = F.col("week_number")
        aggs += [F.sum(F.when(wk.between(base - w, base - 1), F.col("sales"))).cast("long").alias(f"b{w}"),
                 F.sum(F.when(wk.between(base, base + w - 1), F.col("sales"))).cast("long").alias(f"a{w}")]
    per_year = sales.groupBy("calendar_year").agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(w).alias("weeks"), F.col(f"b{w}").alias("before_sales"),
                                        F.col(f"a{w}").alias("after_sales")) for w in weeks]))
    out = per_year.select("calendar_year", rows.alias("r")).select("calendar_year", "r.*")
    return out.withColumn("pct_change", half_up_ratio(F.col("after_sales") - F.col("before_sales"),
                                                      F.col("before_sales"), 2, 100))


def _impact_by_year_sql(pivot: dt.date, weeks: int) -> str:
    b = pivot.isocalendar()[1]
    return f"""
SELECT calendar_year, {weeks} AS weeks, CAST(bs AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
       {half_up_sql('a - bs', 'bs', 2, 100)} AS pct_change
FROM (SELECT calendar_year,
             sum(sales) FILTER (WHERE week_number BETWEEN {b - weeks} AND {b - 1}) AS bs,
             sum(sales) FILTER (WHERE week_number BETWEEN {b} AND {b + weeks - 1}) AS a
      FROM clean GROUP BY calendar_year)"""


IMPACT_BY_YEAR_SQL = CLEAN_CTE + "\nUNION ALL\n".join(
    _impact_by_year_sql(CHANGE_DATE, w) for w in IMPACT_WEEKS)


def impact_by_dimension(spark: SparkSession, data_dir: str, pivot: dt.date = CHANGE_DATE,
                        weeks: int = 12, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The before/after comparison for every value of each dimension."""
    sales = clean_sales(spark, data_dir)
    result = before_after(sales, "week_date", "sales", pivot, (weeks,), dimensions=dimensions)
    return result.drop("weeks")


IMPACT_BY_DIMENSION_SQL = CLEAN_CTE + ",\nw AS (SELECT * FROM clean WHERE week_date >= DATE '" + \
    f"{CHANGE_DATE}' - 84 AND week_date < DATE '{CHANGE_DATE}' + 84),\n" + \
    "u AS (" + "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, week_date, sales FROM w"
        for d in DIMENSIONS) + ")\n" + f"""
SELECT dimension, value, CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
       CAST(a - b AS BIGINT) AS sales_difference, {half_up_sql('a - b', 'b', 2, 100)} AS percentage_change
FROM (SELECT dimension, value,
             coalesce(sum(sales) FILTER (WHERE week_date < DATE '{CHANGE_DATE}'), 0) AS b,
             coalesce(sum(sales) FILTER (WHERE week_date >= DATE '{CHANGE_DATE}'), 0) AS a
      FROM u GROUP BY dimension, value)
"""


# ---------------------------------------------------------------- forecast
FORECAST_FROM = dt.date(2020, 3, 23)
FORECAST_WEEKS, YEAR_OF_WEEKS = 12, 52


def sales_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = FORECAST_FROM,
                   weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Expected sales of every region and platform in the weeks from ``as_of``, a Monday, on,
    beside what was then sold.

    The forecast looks at the same weeks one year earlier.  One week's sales are mostly chance,
    so two thirds of it are the series' mean over all these weeks, and one third the week itself.
    Weeks in which nothing at all was sold a year earlier are closed: 0.  Only rows
    dated before ``as_of`` enter it.
    """
    sales = clean_sales(spark, data_dir).where(F.col("week_date").isNotNull()).groupBy("region", "platform", "week_date").agg(
        F.sum("sales").alias("sold"))
    start = F.lit(as_of)
    history = sales.where(F.col("week_date") < start)
    coming = history.select("region", "platform").distinct().select(
        "region", "platform", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
    place = lambda first: (F.date_diff("week_date", first) / 7)
    earlier = history.select("region", "platform", place(F.date_sub(start, 7 * YEAR_OF_WEEKS)).alias("week"), F.col("sold").alias("before"))
    later = sales.where(F.col("week_date") >= start).select("region", "platform", place(start).alias("week"), F.col("sold").alias("actual"))
    series = ["region", "platform"]
    # from here on there is one row per series and coming week
    joined = coming.join(earlier, [*series, "week"], "left").join(later, [*series, "week"], "left")
    open_week = F.coalesce(F.max("before").over(Window.partitionBy("week")), F.lit(0)) > 0
    whole = Window.partitionBy(*series)
    level = F.coalesce(F.sum("before").over(whole) / F.nullif(F.count_if("open").over(whole), F.lit(0)), F.lit(0.0))
    expected = (2 * level + F.coalesce("before", F.lit(0))) / 3
    return joined.withColumn("open", open_week).select(
        *series, F.date_add(start, F.col("week") * 7).alias("week_date"),
        F.when(F.col("open"), F.greatest(expected, F.lit(0.0))).otherwise(0.0).alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
