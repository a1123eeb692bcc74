"""Interest panel: data checks, coverage and monthly leaders.

``interest_metrics`` is an interest-by-month panel with gaps, some rows
lacking their month or interest id, and ids missing from ``interest_map``.
Panel rows are those with both keys; month text 'MM-yyyy' becomes the first
day of the month.

Coverage questions reduce the panel to one row per interest (its number of
months) and, for the curve, to one row per month count – at most one row per
calendar month of the panel – before any window is applied.  Monthly top-k
uses a rank filter, which Spark pushes below the shuffle as a per-task group
limit, so only ten rows per month and task move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.calendar import parse_month_year
from bizlytics.functions.numeric import half_up_decimal_ratio, half_up_ratio
from bizlytics.operators import quality
from bizlytics.operators.clusters import nearest_group
from bizlytics.operators.ranking import leaders_with_ties, top_n, top_n_per_group
from bizlytics.plans.sqltext import half_up_sql
from bizlytics.session import shared_dir
from bizlytics.sources.sinks import write_with_quarantine
from bizlytics.sources.tables import read_table

MIN_MONTHS = 6
DETAIL_INTEREST = 1
ROLLING_FIRST = dt.date(2018, 9, 1)
ROLLING_LAST = dt.date(2019, 8, 1)
COVERAGE_SHARE = 90  # percent of interests the coverage threshold must exceed
RATIO_SCALE = 18  # decimal places kept of both sides of a ratio; doubles of this size have no more

PANEL_COLUMNS = ["month_year", "interest_id", "composition", "index_value", "ranking",
                 "percentile_ranking"]


def raw_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_metrics")


def interest_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_map")


def panel_rows(raw: DataFrame) -> DataFrame:
    """Rows with both keys, month text as the month's first day."""
    parsed = raw.withColumn("month_year", parse_month_year("month_year"))
    return parsed.where(F.col("month_year").isNotNull() & F.col("interest_id").isNotNull())


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_rows(raw_metrics(spark, data_dir))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return interest_map(spark, data_dir).select(F.col("id").alias("interest_id"), "interest_name")


PANEL_CTE = """
WITH panel AS (
  SELECT CAST(strptime(month_year, '%m-%Y') AS DATE) AS month_year, interest_id, composition,
         index_value, ranking, percentile_ranking
  FROM interest_metrics WHERE month_year IS NOT NULL AND interest_id IS NOT NULL)
"""


# ------------------------------------------------------------------ cleaning
def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned panel written to the shared folder; incomplete rows quarantined."""
    path = shared_dir(spark, "interest_clean")
    clean_path, _ = write_clean(spark, data_dir, path)
    return spark.read.parquet(clean_path).select(*PANEL_COLUMNS)


def write_clean(spark: SparkSession, data_dir: str, out_path: str) -> tuple[str, str]:
    """Write panel rows and, aside, the rows lacking a readable month or an id."""
    raw = raw_metrics(spark, data_dir)
    month = parse_month_year("month_year")
    flagged = raw.select(month.alias("month_year"), *PANEL_COLUMNS[1:],
                         F.col("month_year").alias("month_text"),
                         (month.isNotNull() & F.col("interest_id").isNotNull()).alias("__ok"))
    return write_with_quarantine(flagged, "__ok", out_path)


CLEAN_SQL = PANEL_CTE + "SELECT * FROM panel"


def monthly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month, rows without a month as their own group."""
    parsed = raw_metrics(spark, data_dir).withColumn("month_year", parse_month_year("month_year"))
    return parsed.groupBy("month_year").agg(F.count("*").alias("record_count"))


MONTHLY_ROWS_SQL = """
SELECT CAST(strptime(month_year, '%m-%Y') AS DATE) AS month_year, count(*) AS record_count
FROM interest_metrics GROUP BY 1
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every panel column in one pass."""
    return quality.null_profile(raw_metrics(spark, data_dir), PANEL_COLUMNS)


NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}_nulls" for c in PANEL_COLUMNS) + " FROM interest_metrics"


def null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_metrics(spark, data_dir)
    lacking = F.col("month_year").isNull() | F.col("interest_id").isNull()
    return (raw.agg(F.count("*").alias("total_rows"), F.count_if(lacking).alias("rows_with_nulls"))
            .withColumn("null_row_percentage",
                        half_up_ratio(F.col("rows_with_nulls"), F.col("total_rows"), 2, 100)))


NULL_SHARE_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE month_year IS NULL OR interest_id IS NULL) AS rows_with_nulls,
       {half_up_sql('count(*) FILTER (WHERE month_year IS NULL OR interest_id IS NULL)', 'count(*)', 2, 100)}
         AS null_row_percentage
FROM interest_metrics
"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct panel ids missing from the map, and map ids missing from the panel."""
    return quality.orphan_keys(panel(spark, data_dir), "interest_id", interest_map(spark, data_dir), "id",
                               "metrics_not_in_map", "map_not_in_metrics")


ORPHAN_KEYS_SQL = PANEL_CTE + """
SELECT (SELECT count(DISTINCT interest_id) FROM panel
        WHERE interest_id NOT IN (SELECT id FROM interest_map WHERE id IS NOT NULL)) AS metrics_not_in_map,
       (SELECT count(DISTINCT id) FROM interest_map
        WHERE id NOT IN (SELECT interest_id FROM panel)) AS map_not_in_metrics
"""


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten mapped interests with the most panel rows."""
    counts = panel(spark, data_dir).groupBy("interest_id").agg(F.count("*").alias("record_count"))
    named = counts.join(_names(spark, data_dir), "interest_id")
    return top_n(named.select(F.col("interest_id").alias("id"), "interest_name", "record_count"),
                 [F.desc("record_count"), F.asc("id")], 10)


RECORD_COUNTS_SQL = PANEL_CTE + """
SELECT id, interest_name, count(*) AS record_count FROM panel JOIN interest_map ON interest_id = id
GROUP BY id, interest_name ORDER BY record_count DESC, id LIMIT 10
"""


def detail(spark: SparkSession, data_dir: str, interest: int = DETAIL_INTEREST) -> DataFrame:
    """All panel rows of one interest joined with its map entry."""
    rows = panel(spark, data_dir).where(F.col("interest_id") == interest)
    entry = interest_map(spark, data_dir).where(F.col("id") == interest)
    return rows.join(entry, rows["interest_id"] == entry["id"]).drop("id")


DETAIL_SQL = PANEL_CTE + f"""
SELECT p.*, interest_name, interest_summary, created_at, last_modified
FROM panel p JOIN interest_map m ON p.interest_id = m.id WHERE p.interest_id = {DETAIL_INTEREST}
"""


def before_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows dated before the creation date of their interest."""
    created = interest_map(spark, data_dir).select(F.col("id").alias("interest_id"),
                                                   F.to_date("created_at").alias("created"))
    joined = panel(spark, data_dir).join(created, "interest_id")
    return joined.agg(F.count_if(F.col("month_year") < F.col("created")).alias("invalid_records"))


BEFORE_CREATED_SQL = PANEL_CTE + """
SELECT count(*) FILTER (WHERE month_year < CAST(created_at AS DATE)) AS invalid_records
FROM panel JOIN interest_map ON interest_id = id
"""


# ------------------------------------------------------------------ coverage
def months_per_interest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("interest_id").agg(F.count_distinct("month_year").alias("m"))


def always_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interests present in every month observed in the panel."""
    rows = panel(spark, data_dir)
    all_months = rows.agg(F.count_distinct("month_year")).scalar()
    full = months_per_interest(rows).where(F.col("m") == all_months)
    return full.join(_names(spark, data_dir), "interest_id", "left").select(
        "interest_id", "interest_name", F.col("m").alias("months_present"))


ALWAYS_PRESENT_SQL = PANEL_CTE + """
, m AS (SELECT interest_id, count(DISTINCT month_year) AS months_present FROM panel GROUP BY 1)
SELECT interest_id, interest_name, months_present FROM m LEFT JOIN interest_map ON interest_id = id
WHERE months_present = (SELECT count(DISTINCT month_year) FROM panel)
"""


def _curve(per_interest: DataFrame) -> DataFrame:
    """One row per month count with the cumulative share of interests."""
    by_m = per_interest.groupBy(F.col("m").alias("total_months")).agg(F.count("*").alias("interests"))
    # at most one row per calendar month of the panel, so a single ordered window is tiny
    w = Window.orderBy(F.desc("total_months")).rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.partitionBy()
    cum = by_m.select("total_months", "interests", F.sum("interests").over(w).alias("at_least"),
                      F.sum("interests").over(everyone).alias("all"))
    passes = F.col("at_least") * 100 > F.col("all") * COVERAGE_SHARE
    threshold = F.max(F.when(passes, F.col("total_months"))).over(everyone)
    return cum.select("total_months", "interests",
                      half_up_ratio(F.col("at_least"), F.col("all"), 2, 100).alias("cumulative_percentage"),
                      F.coalesce(F.col("total_months") == threshold, F.lit(False)).alias("is_threshold"))


def coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of interests by months present, marking the 90% threshold."""
    return _curve(months_per_interest(panel(spark, data_dir)))


CURVE_CTE = PANEL_CTE + f"""
, per AS (SELECT interest_id, count(DISTINCT month_year) AS m FROM panel GROUP BY 1),
bym AS (SELECT m AS total_months, count(*) AS interests FROM per GROUP BY 1),
cum AS (SELECT total_months, interests,
               sum(interests) OVER (ORDER BY total_months DESC) AS at_least,
               sum(interests) OVER () AS alln FROM bym),
thr AS (SELECT max(total_months) AS t FROM cum WHERE at_least * 100 > alln * {COVERAGE_SHARE})
"""

COVERAGE_CURVE_SQL = CURVE_CTE + f"""
SELECT total_months, interests, {half_up_sql('at_least', 'alln', 2, 100)} AS cumulative_percentage,
       coalesce(total_months = (SELECT t FROM thr), false) AS is_threshold
FROM cum
"""


def _with_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with their interest's month count ``m`` and the threshold ``t``."""
    rows = panel(spark, data_dir)
    per = months_per_interest(rows)
    t = _curve(per).where("is_threshold").select("total_months").scalar()
    return rows.join(per, "interest_id").withColumn("t", t)


def rows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of interests present in fewer months than the threshold."""
    return _with_coverage(spark, data_dir).agg(
        F.count_if(F.col("m") < F.col("t")).alias("removed_rows"))


ROWS_REMOVED_SQL = CURVE_CTE + """
SELECT count(*) AS removed_rows FROM panel JOIN per USING (interest_id) WHERE m < (SELECT t FROM thr)
"""


def coverage_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, rows of kept and removed interests and the removed share."""
    rows = _with_coverage(spark, data_dir)
    return (rows.groupBy("month_year").agg(F.count_if(F.col("m") >= F.col("t")).alias("kept"),
                                           F.count_if(F.col("m") < F.col("t")).alias("removed"))
            .withColumn("removed_percentage", half_up_ratio(F.col("removed"),
                                                            F.col("kept") + F.col("removed"), 2, 100)))


COVERAGE_CONTRAST_SQL = CURVE_CTE + f"""
, c AS (SELECT month_year, count(*) FILTER (WHERE m >= (SELECT t FROM thr)) AS kept,
               count(*) FILTER (WHERE m < (SELECT t FROM thr)) AS removed
        FROM panel JOIN per USING (interest_id) GROUP BY month_year)
SELECT month_year, kept, removed, {half_up_sql('removed', 'kept + removed', 2, 100)} AS removed_percentage FROM c
"""


def kept_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct interests left in each month after removing low-coverage ones."""
    rows = _with_coverage(spark, data_dir).where(F.col("m") >= F.col("t"))
    return rows.groupBy("month_year").agg(F.count_distinct("interest_id").alias("interests"))


KEPT_BY_MONTH_SQL = CURVE_CTE + """
SELECT month_year, count(DISTINCT interest_id) AS interests FROM panel JOIN per USING (interest_id)
WHERE m >= (SELECT t FROM thr) GROUP BY month_year
"""


# ------------------------------------------------------- eligible interests
def _eligible(spark: SparkSession, data_dir: str, min_months: int, measure: Column) -> DataFrame:
    """``measure`` of every interest with ``min_months`` months or more, from one grouping."""
    per_interest = panel(spark, data_dir).where(F.col("interest_id").isNotNull()).groupBy("interest_id").agg(
        F.count_distinct("month_year").alias("m"), measure)
    return per_interest.where(F.col("m") >= min_months).drop("m")


ELIGIBLE_CTE = PANEL_CTE + f"""
, el AS (SELECT * FROM panel WHERE interest_id IN
         (SELECT interest_id FROM panel GROUP BY 1 HAVING count(DISTINCT month_year) >= {MIN_MONTHS}))
"""


def peak_composition(spark: SparkSession, data_dir: str, min_months: int = MIN_MONTHS) -> DataFrame:
    """Top and bottom ten eligible interests by peak composition, with its month."""
    peaks = _eligible(spark, data_dir, min_months, F.max(
        F.struct("composition", (-F.unix_date("month_year")).alias("neg"), "month_year")).alias("p"))
    peaks = peaks.select("interest_id", F.col("p.month_year").alias("month_year"),
                         F.col("p.composition").alias("composition"))
    top = top_n(peaks, [F.desc("composition"), F.asc("interest_id")], 10).withColumn("side", F.lit("top"))
    bottom = top_n(peaks, [F.asc("composition"), F.asc("interest_id")], 10) \
        .withColumn("side", F.lit("bottom"))
    both = top.unionByName(bottom)
    return both.join(_names(spark, data_dir), "interest_id", "left").select(
        "side", "interest_id", "interest_name", "month_year", "composition")


PEAK_COMPOSITION_SQL = ELIGIBLE_CTE + """
, pk AS (SELECT interest_id, max(composition) AS composition FROM el GROUP BY 1),
pm AS (SELECT pk.interest_id, pk.composition, min(el.month_year) AS month_year
       FROM pk JOIN el ON el.interest_id = pk.interest_id AND el.composition = pk.composition
       GROUP BY 1, 2),
s AS ((SELECT 'top' AS side, * FROM pm ORDER BY composition DESC, interest_id LIMIT 10)
      UNION ALL (SELECT 'bottom', * FROM pm ORDER BY composition, interest_id LIMIT 10))
SELECT side, interest_id, interest_name, month_year, composition
FROM s LEFT JOIN interest_map ON interest_id = id
"""


def best_ranked(spark: SparkSession, data_dir: str, min_months: int = MIN_MONTHS) -> DataFrame:
    """Five eligible interests with the lowest mean ranking."""
    means = _eligible(spark, data_dir, min_months, F.avg("ranking").alias("avg_ranking"))
    best = top_n(means, [F.asc("avg_ranking"), F.asc("interest_id")], 5)
    return best.join(_names(spark, data_dir), "interest_id", "left").select(
        "interest_id", "interest_name", "avg_ranking")


BEST_RANKED_SQL = ELIGIBLE_CTE + """
, a AS (SELECT interest_id, avg(ranking) AS avg_ranking FROM el GROUP BY 1
        ORDER BY avg_ranking, interest_id LIMIT 5)
SELECT interest_id, interest_name, avg_ranking FROM a LEFT JOIN interest_map ON interest_id = id
"""


def _volatile(spark: SparkSession, data_dir: str, min_months: int) -> DataFrame:
    spread = _eligible(spark, data_dir, min_months,
                       F.stddev_samp("percentile_ranking").alias("stddev_percentile"))
    return top_n(spread.where(F.col("stddev_percentile").isNotNull()),
                 [F.desc("stddev_percentile"), F.asc("interest_id")], 5)


def volatile(spark: SparkSession, data_dir: str, min_months: int = MIN_MONTHS) -> DataFrame:
    """Five eligible interests whose percentile ranking varies most."""
    return _volatile(spark, data_dir, min_months).join(_names(spark, data_dir), "interest_id", "left") \
        .select("interest_id", "interest_name", "stddev_percentile")


VOLATILE_CTE = ELIGIBLE_CTE + """
, vol AS (SELECT interest_id, stddev_samp(percentile_ranking) AS stddev_percentile FROM el GROUP BY 1
          HAVING stddev_samp(percentile_ranking) IS NOT NULL
          ORDER BY stddev_percentile DESC, interest_id LIMIT 5)
"""

VOLATILE_SQL = VOLATILE_CTE + """
SELECT interest_id, interest_name, stddev_percentile FROM vol LEFT JOIN interest_map ON interest_id = id
"""


def volatile_extremes(spark: SparkSession, data_dir: str, min_months: int = MIN_MONTHS) -> DataFrame:
    """Lowest and highest percentile ranking of the five most volatile interests,
    each with the earliest month it occurred."""
    five = _volatile(spark, data_dir, min_months).select("interest_id")
    rows = panel(spark, data_dir).join(F.broadcast(five), "interest_id", "left_semi")  # five rows
    day = F.unix_date("month_year")
    ext = rows.groupBy("interest_id").agg(
        F.min(F.struct("percentile_ranking", day.alias("d"), "month_year")).alias("lo"),
        F.max(F.struct("percentile_ranking", (-day).alias("d"), "month_year")).alias("hi"))
    return ext.join(_names(spark, data_dir), "interest_id", "left").select(
        "interest_id", "interest_name", F.col("lo.percentile_ranking").alias("min_value"),
        F.col("lo.month_year").alias("min_month"), F.col("hi.percentile_ranking").alias("max_value"),
        F.col("hi.month_year").alias("max_month"))


VOLATILE_EXTREMES_SQL = VOLATILE_CTE + """
, r AS (SELECT * FROM panel WHERE interest_id IN (SELECT interest_id FROM vol)),
e AS (SELECT interest_id, min(percentile_ranking) AS min_value, max(percentile_ranking) AS max_value
      FROM r GROUP BY 1)
SELECT e.interest_id, interest_name, min_value,
       (SELECT min(month_year) FROM r WHERE r.interest_id = e.interest_id AND percentile_ranking = min_value)
         AS min_month,
       max_value,
       (SELECT min(month_year) FROM r WHERE r.interest_id = e.interest_id AND percentile_ranking = max_value)
         AS max_month
FROM e LEFT JOIN interest_map ON e.interest_id = id
"""


# ------------------------------------------------------------ monthly leaders
def _avg_composition(rows: DataFrame) -> DataFrame:
    """composition / index_value, exact to 2 places; rows with index 0 are skipped."""
    kept = rows.where(F.col("index_value") != 0)
    return kept.withColumn("avg_composition", half_up_decimal_ratio(
        F.col("composition"), F.col("index_value"), RATIO_SCALE, 2))


def _monthly_top(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _avg_composition(panel(spark, data_dir))
    return top_n_per_group(rows, ["month_year"], [F.desc("avg_composition"), F.asc("interest_id")], 10,
                           position="position")


def monthly_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten interests each month by composition / index value."""
    top = _monthly_top(spark, data_dir)
    return top.join(_names(spark, data_dir), "interest_id", "left").select(
        "month_year", "interest_id", "interest_name", "avg_composition", "position")


AVG_COMPOSITION_SQL = half_up_sql(
    "CAST(composition AS DECIMAL(20,6)) * 1000000", "CAST(index_value AS DECIMAL(20,6)) * 1000000", 2)

MONTHLY_TOP_CTE = PANEL_CTE + f"""
, ac AS (SELECT month_year, interest_id, {AVG_COMPOSITION_SQL} AS avg_composition
         FROM panel WHERE index_value <> 0),
top AS (SELECT month_year, interest_id, avg_composition,
               CAST(row_number() OVER (PARTITION BY month_year ORDER BY avg_composition DESC, interest_id)
                    AS INTEGER) AS position
        FROM ac QUALIFY position <= 10)
"""

MONTHLY_TOP_SQL = MONTHLY_TOP_CTE + """
SELECT month_year, interest_id, interest_name, avg_composition, position
FROM top LEFT JOIN interest_map ON interest_id = id
"""


def frequent_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest or interests appearing most often in the monthly top ten."""
    counts = _monthly_top(spark, data_dir).groupBy("interest_id").agg(F.count("*").alias("appearances"))
    best = leaders_with_ties(counts, [], "appearances")
    return best.join(_names(spark, data_dir), "interest_id", "left").select(
        "interest_id", "interest_name", "appearances")


FREQUENT_TOP_SQL = MONTHLY_TOP_CTE + """
, c AS (SELECT interest_id, count(*) AS appearances FROM top GROUP BY 1)
SELECT interest_id, interest_name, appearances FROM c LEFT JOIN interest_map ON interest_id = id
WHERE appearances = (SELECT max(appearances) FROM c)
"""


def top_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of the top ten's average composition."""
    return _monthly_top(spark, data_dir).groupBy("month_year").agg(
        F.avg("avg_composition").alias("mean_composition"))


TOP_MEAN_SQL = MONTHLY_TOP_CTE + """
SELECT month_year, avg(avg_composition) AS mean_composition FROM top GROUP BY month_year
"""


def rolling_peak(spark: SparkSession, data_dir: str, first: dt.date = ROLLING_FIRST,
                 last: dt.date = ROLLING_LAST) -> DataFrame:
    """Each month's leader, the 3-month rolling mean of the monthly maximum, and
    the leaders one and two calendar months earlier."""
    leaders = (_monthly_top(spark, data_dir).where(F.col("position") == 1)
               .join(_names(spark, data_dir), "interest_id", "left")
               .select("month_year", "interest_name", F.col("avg_composition").alias("max_composition"),
                       (F.year("month_year") * 12 + F.month("month_year")).alias("k")))
    # one row per month: the window and the look-back joins run over a handful of rows
    w = Window.orderBy("k").rangeBetween(-2, 0)
    rolled = leaders.withColumn("rolling_mean", half_up_decimal_ratio(
        F.sum(F.col("max_composition").cast("decimal(20,2)")).over(w), F.count("*").over(w), 2, 2))
    label = F.concat(F.col("interest_name"), F.lit(": "), F.format_string("%.2f", "max_composition"))
    prev = leaders.select(F.col("k").alias("pk"), label.alias("label"))
    p1 = prev.select((F.col("pk") + 1).alias("k"), F.col("label").alias("previous_1"))
    p2 = prev.select((F.col("pk") + 2).alias("k"), F.col("label").alias("previous_2"))
    out = rolled.join(p1, "k", "left").join(p2, "k", "left")
    return out.where(F.col("month_year").between(F.lit(first), F.lit(last))).select(
        "month_year", "interest_name", "max_composition", "rolling_mean", "previous_1", "previous_2")


ROLLING_PEAK_SQL = MONTHLY_TOP_CTE + f"""
, ld AS (SELECT month_year, interest_name, avg_composition AS max_composition,
                year(month_year) * 12 + month(month_year) AS k,
                interest_name || ': ' || printf('%.2f', avg_composition) AS label
         FROM top LEFT JOIN interest_map ON interest_id = id WHERE position = 1),
r AS (SELECT a.*, (SELECT {half_up_sql('sum(CAST(b.max_composition AS DECIMAL(20,2)) * 100)', 'count(*) * 100', 2)}
                   FROM ld b WHERE b.k BETWEEN a.k - 2 AND a.k) AS rolling_mean FROM ld a)
SELECT r.month_year, r.interest_name, r.max_composition, r.rolling_mean,
       p1.label AS previous_1, p2.label AS previous_2
FROM r LEFT JOIN ld p1 ON p1.k = r.k - 1 LEFT JOIN ld p2 ON p2.k = r.k - 2
WHERE r.month_year BETWEEN DATE '{ROLLING_FIRST}' AND DATE '{ROLLING_LAST}'
"""


# ---------------------------------------------------------------- segments
SEGMENTS = 5


def segments(spark: SparkSession, data_dir: str, segments: int = SEGMENTS, min_months: int = MIN_MONTHS) -> DataFrame:
    """Interests that were present in enough months, divided into at most ``segments`` groups
    that are alike in mean composition and mean ranking.

    Both means are standardised, so that they weigh the same.  Segment 1 has the highest
    mean composition.
    """
    means = panel(spark, data_dir).groupBy("interest_id").agg(
        F.count_distinct("month_year").alias("months"), F.avg("composition").alias("avg_composition"),
        F.avg("ranking").alias("avg_ranking")).where(F.col("months") >= min_months).drop("months")
    measures = ["avg_composition", "avg_ranking"]
    scale = means.agg(*[f(c).alias(f"{name}_{c}") for c in measures for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    scaled = means.withColumns({f"z_{c}": (F.col(c) - scale[f"mean_{c}"]) / scale[f"sd_{c}"] if scale[f"sd_{c}"] else F.lit(0.0)
                                for c in measures})
    divided = scaled.withColumn("group", nearest_group(scaled, "z_avg_composition", "z_avg_ranking", segments))
    order = Window.orderBy(F.desc("mean"), "group")  # one row per segment
    numbers = divided.groupBy("group").agg(F.avg("avg_composition").alias("mean")) \
        .select("group", F.row_number().over(order).alias("segment"))
    return divided.join(numbers, "group").join(_names(spark, data_dir), "interest_id", "left") \
        .select("interest_id", "interest_name", *measures, "segment")
