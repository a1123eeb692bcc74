"""Retail: revenue, baskets, products, segments and categories.

Input ``basket_lines`` holds one row per product line of a transaction;
identical rows are separate lines.  Gross revenue is ``qty × price`` before
discount and ``discount`` is a percentage shared by a transaction's lines.
``product_details`` is a fixed, small dimension; Spark broadcasts it from its
file statistics, falling back to a shuffled join if it ever grows.

All money is summed as integers (``qty × price × discount`` stays integral),
and every published ratio is rounded once, exactly, half away from zero.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.functions.numeric import half_up_ratio
from bizlytics.operators.baskets import association_rules, commonest_triple
from bizlytics.operators.percentiles import approx_percentiles, nearest_rank
from bizlytics.operators.ranking import leaders_with_ties, top_n
from bizlytics.operators.shares import share_of_total
from bizlytics.plans.sqltext import half_up_sql
from bizlytics.session import shared_dir
from bizlytics.sources.tables import read_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


# --------------------------------------------------------------------- inputs
class Sales(NamedTuple):
    """What the questions are asked of: two summaries of the lines, and the products.

    ``by_product`` has one row per product sold, with its names and its lines' summed
    measures.  ``baskets`` has one row per transaction.
    """
    by_product: DataFrame
    baskets: DataFrame
    products: DataFrame


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines with integral revenue and discount measures."""
    df = read_table(spark, data_dir, "basket_lines")
    return df.withColumns({
        "revenue": F.col("qty").cast("long") * F.col("price"),
        # discount amount × 100, kept integral until the final rounding
        "discount_x100": F.col("qty").cast("long") * F.col("price") * F.col("discount"),
    })


def product_sales(line_df: DataFrame, products: DataFrame) -> DataFrame:
    """Summed lines of every product; those of products without details are left out."""
    sums = line_df.groupBy("prod_id").agg(*[F.sum(c).alias(c) for c in ("qty", "revenue", "discount_x100")])
    names = products.select("product_id", "product_name", "category_id", "category_name", "segment_id", "segment_name")
    return sums.join(names, F.col("prod_id") == F.col("product_id"))


def transactions(line_df: DataFrame) -> DataFrame:
    """One row per transaction with its measures and the products it holds.

    The revenue is also summed for each member flag alone: NULL where no line has
    the flag.  A product is held if at least one unit was bought."""
    flag = F.col("member")
    return line_df.groupBy("txn_id").agg(
        F.sum("qty").alias("qty"),
        F.sum("revenue").alias("revenue"),
        F.sum("discount_x100").alias("discount_x100"),
        F.count_distinct("prod_id").alias("unique_products"),
        F.sum(F.when(flag, F.col("revenue"))).alias("revenue_true"),
        F.sum(F.when(~flag, F.col("revenue"))).alias("revenue_false"),
        F.sum(F.when(flag.isNull(), F.col("revenue"))).alias("revenue_null"),
        F.array_sort(F.collect_set(F.when(F.col("qty") > 0, F.col("prod_id")))).alias("held"),
    )


def question(answer: Callable[[Sales], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a question about ``Sales`` into a job over a data folder.

    The question itself stays reachable as ``job.answer``."""
    @functools.wraps(answer)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        line_df, products = lines(spark, data_dir), read_table(spark, data_dir, "product_details")
        return answer(Sales(product_sales(line_df, products), transactions(line_df), products))

    job.answer = answer
    return job


def _measures(prefix_quantity: str = "total_quantity", revenue: str = "total_revenue",
              discount: str = "total_discount"):
    return [
        F.sum("qty").cast("long").alias(prefix_quantity),
        F.sum("revenue").cast("long").alias(revenue),
        half_up_ratio(F.sum("discount_x100"), F.lit(100), 2).alias(discount),
    ]


# ----------------------------------------------------------------- the jobs
@question
def totals(sales: Sales) -> DataFrame:
    """Store-wide units, gross revenue, discount and number of transactions."""
    return sales.baskets.agg(*_measures("quantity_sold", "total_revenue", "total_discount_amount"),
                             F.count("*").alias("unique_transactions"))


TOTALS_SQL = f"""
SELECT CAST(sum(qty) AS BIGINT) AS quantity_sold,
       CAST(sum(qty * price) AS BIGINT) AS total_revenue,
       {half_up_sql('sum(qty * price * discount)', '100')} AS total_discount_amount,
       count(DISTINCT txn_id) AS unique_transactions
FROM basket_lines
"""


@question
def product_totals(sales: Sales) -> DataFrame:
    """Units, gross revenue and discount per product name."""
    return sales.by_product.groupBy("product_name").agg(
        *_measures("quantity_sold", "total_revenue", "total_discount_amount"))


PRODUCT_TOTALS_SQL = f"""
SELECT product_name, CAST(sum(qty) AS BIGINT) AS quantity_sold,
       CAST(sum(qty * b.price) AS BIGINT) AS total_revenue,
       {half_up_sql('sum(qty * b.price * discount)', '100')} AS total_discount_amount
FROM basket_lines b JOIN product_details p ON b.prod_id = p.product_id
GROUP BY product_name
"""


@question
def basket_size(sales: Sales) -> DataFrame:
    """Mean number of distinct products per transaction, to a whole number."""
    return sales.baskets.agg(half_up_ratio(F.sum("unique_products"), F.count("*"), 0)
                    .alias("avg_unique_products"))


BASKET_SIZE_SQL = f"""
SELECT {half_up_sql('sum(n)', 'count(*)', 0)} AS avg_unique_products
FROM (SELECT txn_id, count(DISTINCT prod_id) AS n FROM basket_lines GROUP BY txn_id)
"""


@question
def basket_quartiles(sales: Sales) -> DataFrame:
    """Nearest-rank quartiles of gross revenue per transaction."""
    out = nearest_rank(sales.baskets, [], "revenue", QUARTILES)
    return out.select(*[F.col(c).cast("long").alias(c) for c in QUARTILES])


BASKET_QUARTILES_SQL = """
WITH t AS (SELECT txn_id, sum(qty * price) AS revenue FROM basket_lines GROUP BY txn_id),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue) AS pos, count(*) OVER () AS n FROM t)
SELECT CAST(max(CASE WHEN pos = ceil(0.25 * n) THEN revenue END) AS BIGINT) AS p25,
       CAST(max(CASE WHEN pos = ceil(0.5 * n) THEN revenue END) AS BIGINT) AS p50,
       CAST(max(CASE WHEN pos = ceil(0.75 * n) THEN revenue END) AS BIGINT) AS p75
FROM r
"""


@question
def basket_quartiles_approx(sales: Sales) -> DataFrame:
    """Quartiles of transaction revenue from a mergeable quantile sketch."""
    out = approx_percentiles(sales.baskets, [], "revenue", QUARTILES)
    return out.select(*[F.col(c).cast("long").alias(c) for c in QUARTILES])


@question
def basket_discount(sales: Sales) -> DataFrame:
    """Mean discount amount per transaction, to a whole number."""
    return sales.baskets.agg(half_up_ratio(F.sum("discount_x100"), F.count("*") * 100, 0)
                    .alias("avg_discount"))


BASKET_DISCOUNT_SQL = f"""
SELECT {half_up_sql('sum(d)', 'count(*) * 100', 0)} AS avg_discount
FROM (SELECT txn_id, sum(qty * price * discount) AS d FROM basket_lines GROUP BY txn_id)
"""


def by_member(baskets: DataFrame) -> DataFrame:
    """Per member flag the transactions with a line of it and the revenue of those
    lines, beside the number of all transactions.

    A transaction whose lines differ in the flag counts under each of their flags."""
    flags = {"true": True, "false": False, "null": None}
    totals_row = baskets.agg(F.count("*").alias("all"), *[f(f"revenue_{name}").alias(f"{label}_{name}") for name in flags
                                                          for label, f in (("count", F.count), ("sum", F.sum))])
    rows = F.array(*[F.struct(F.lit(flag).cast("boolean").alias("member"), F.col(f"count_{name}").alias("transactions"),
                              F.col(f"sum_{name}").alias("revenue")) for name, flag in flags.items()])
    return totals_row.select("all", F.inline(rows)).where("transactions > 0")


@question
def member_split(sales: Sales) -> DataFrame:
    """Transactions by member flag and their share of all transactions."""
    return by_member(sales.baskets).select(
        "member", "transactions", half_up_ratio("transactions", "all", 2, 100).alias("percentage"))


MEMBER_SPLIT_SQL = f"""
SELECT member, count(DISTINCT txn_id) AS transactions,
       {half_up_sql('count(DISTINCT txn_id)', '(SELECT count(DISTINCT txn_id) FROM basket_lines)', 2, 100)} AS percentage
FROM basket_lines GROUP BY member
"""


@question
def member_revenue(sales: Sales) -> DataFrame:
    """Mean gross revenue per transaction of the lines with each member flag."""
    return by_member(sales.baskets).select("member", half_up_ratio("revenue", "transactions", 0).alias("avg_revenue"))


MEMBER_REVENUE_SQL = f"""
SELECT member, {half_up_sql('sum(qty * price)', 'count(DISTINCT txn_id)', 0)} AS avg_revenue
FROM basket_lines GROUP BY member
"""


@question
def top_products(sales: Sales) -> DataFrame:
    """The three products with the highest gross revenue."""
    per_product = sales.by_product.groupBy("product_name").agg(
        F.sum("revenue").cast("long").alias("total_revenue"))
    return top_n(per_product, [F.desc("total_revenue"), F.asc("product_name")], 3)


TOP_PRODUCTS_SQL = """
SELECT product_name, CAST(sum(qty * b.price) AS BIGINT) AS total_revenue
FROM basket_lines b JOIN product_details p ON b.prod_id = p.product_id
GROUP BY product_name ORDER BY total_revenue DESC, product_name LIMIT 3
"""


@question
def segment_totals(sales: Sales) -> DataFrame:
    """Units, revenue and discount per product segment."""
    return sales.by_product.groupBy("segment_id", "segment_name").agg(*_measures())


SEGMENT_TOTALS_SQL = f"""
SELECT segment_id, segment_name, CAST(sum(qty) AS BIGINT) AS total_quantity,
       CAST(sum(qty * b.price) AS BIGINT) AS total_revenue,
       {half_up_sql('sum(qty * b.price * discount)', '100')} AS total_discount
FROM basket_lines b JOIN product_details p ON b.prod_id = p.product_id
GROUP BY segment_id, segment_name
"""


@question
def category_totals(sales: Sales) -> DataFrame:
    """Units, revenue and discount per product category."""
    return sales.by_product.groupBy("category_id", "category_name").agg(*_measures())


CATEGORY_TOTALS_SQL = SEGMENT_TOTALS_SQL.replace("segment", "category")


def _leaders(sales: Sales, level: str) -> DataFrame:
    units = sales.by_product.groupBy(level, "product_name").agg(
        F.sum("qty").cast("long").alias("total_quantity_sold"))
    best = leaders_with_ties(units, [level], "total_quantity_sold")
    return best.select(level, F.col("product_name").alias("top_selling_product"),
                       "total_quantity_sold")


@question
def segment_leaders(sales: Sales) -> DataFrame:
    """Best-selling product by units in each segment, ties kept."""
    return _leaders(sales, "segment_name")


SEGMENT_LEADERS_SQL = """
WITH u AS (SELECT segment_name, product_name, CAST(sum(qty) AS BIGINT) AS total_quantity_sold
           FROM basket_lines b JOIN product_details p ON b.prod_id = p.product_id
           GROUP BY segment_name, product_name)
SELECT segment_name, product_name AS top_selling_product, total_quantity_sold
FROM u WHERE total_quantity_sold = (SELECT max(total_quantity_sold) FROM u u2
                                    WHERE u2.segment_name = u.segment_name)
"""


@question
def category_leaders(sales: Sales) -> DataFrame:
    """Best-selling product by units in each category, ties kept."""
    return _leaders(sales, "category_name")


CATEGORY_LEADERS_SQL = SEGMENT_LEADERS_SQL.replace("segment", "category")


@question
def product_share(sales: Sales) -> DataFrame:
    """Each product's share of its segment's gross revenue."""
    rev = sales.by_product.groupBy("segment_name", "product_name").agg(
        F.sum("revenue").cast("long").alias("product_revenue"))
    return share_of_total(rev, ["segment_name"], "product_revenue", "revenue_percentage")


PRODUCT_SHARE_SQL = f"""
WITH r AS (SELECT segment_name, product_name, sum(qty * b.price) AS product_revenue
           FROM basket_lines b JOIN product_details p ON b.prod_id = p.product_id
           GROUP BY segment_name, product_name)
SELECT segment_name, product_name, CAST(product_revenue AS BIGINT) AS product_revenue,
       {half_up_sql('product_revenue', 'sum(product_revenue) OVER (PARTITION BY segment_name)', 2, 100)}
         AS revenue_percentage
FROM r
"""


@question
def segment_share(sales: Sales) -> DataFrame:
    """Each segment's share of its category's gross revenue."""
    rev = sales.by_product.groupBy("category_name", "segment_name").agg(
        F.sum("revenue").cast("long").alias("segment_revenue"))
    return share_of_total(rev, ["category_name"], "segment_revenue", "revenue_percentage")


SEGMENT_SHARE_SQL = f"""
WITH r AS (SELECT category_name, segment_name, sum(qty * b.price) AS segment_revenue
           FROM basket_lines b JOIN product_details p ON b.prod_id = p.product_id
           GROUP BY category_name, segment_name)
SELECT category_name, segment_name, CAST(segment_revenue AS BIGINT) AS segment_revenue,
       {half_up_sql('segment_revenue', 'sum(segment_revenue) OVER (PARTITION BY category_name)', 2, 100)}
         AS revenue_percentage
FROM r
"""


@question
def category_share(sales: Sales) -> DataFrame:
    """Each category's share of total gross revenue."""
    rev = sales.by_product.groupBy("category_name").agg(
        F.sum("revenue").cast("long").alias("revenue"))
    return share_of_total(rev, [], "revenue", "revenue_percentage")


CATEGORY_SHARE_SQL = f"""
WITH r AS (SELECT category_name, sum(qty * b.price) AS revenue
           FROM basket_lines b JOIN product_details p ON b.prod_id = p.product_id
           GROUP BY category_name)
SELECT category_name, CAST(revenue AS BIGINT) AS revenue,
       {half_up_sql('revenue', 'sum(revenue) OVER ()', 2, 100)} AS revenue_percentage
FROM r
"""


def product_penetration(held: DataFrame, baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Share of ``baskets`` that hold each product; ``held`` has a row per txn_id and product_id."""
    bought = (held.join(products.select("product_id", "product_name"), "product_id")
              .groupBy("product_name").agg(F.count_distinct("txn_id").alias("product_txns")))
    return (bought.withColumn("total_txns", baskets.agg(F.count_distinct("txn_id")).scalar())
            .withColumn("penetration_percentage",
                        half_up_ratio(F.col("product_txns"), F.col("total_txns"), 2, 100)))


def penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all transactions that bought at least one unit of each product."""
    all_lines = lines(spark, data_dir)
    held = all_lines.where(F.col("qty") > 0).select("txn_id", F.col("prod_id").alias("product_id"))
    return product_penetration(held, all_lines, read_table(spark, data_dir, "product_details"))


penetration.answer = lambda sales: product_penetration(
    sales.baskets.select("txn_id", F.explode("held").alias("product_id")), sales.baskets, sales.products)

PENETRATION_SQL = f"""
WITH total AS (SELECT count(DISTINCT txn_id) AS total_txns FROM basket_lines),
b AS (SELECT product_name, count(DISTINCT txn_id) AS product_txns
      FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
      WHERE qty > 0 GROUP BY product_name)
SELECT product_name, product_txns, total_txns,
       {half_up_sql('product_txns', 'total_txns', 2, 100)} AS penetration_percentage
FROM b, total
"""


@question
def top_triple(sales: Sales) -> DataFrame:
    """The commonest set of three distinct products bought in one transaction."""
    # baskets that hold the same products are counted together before products get their names
    alike = sales.baskets.groupBy("held").agg(F.count("*").alias("transactions"))
    named = (alike.select("held", "transactions", F.explode("held").alias("product_id"))
             .join(sales.products.select("product_id", "product_name"), "product_id")
             .groupBy("held", "transactions").agg(F.collect_set("product_name").alias("names")))
    return commonest_triple(named, "names", "transactions", ["product_1", "product_2", "product_3"])


TOP_TRIPLE_SQL = """
WITH h AS (SELECT DISTINCT txn_id, product_name AS item
           FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id WHERE qty > 0)
SELECT a.item AS product_1, b.item AS product_2, c.item AS product_3, count(*) AS transactions
FROM h a JOIN h b ON a.txn_id = b.txn_id AND a.item < b.item
         JOIN h c ON b.txn_id = c.txn_id AND b.item < c.item
GROUP BY 1, 2, 3 ORDER BY transactions DESC, 1, 2, 3 LIMIT 1
"""


# ------------------------------------------------------------ monthly report
REPORT_MONTH = dt.date(2021, 1, 1)


def report_questions() -> dict:
    """The retail question set, in report order."""
    return {
        "retail_totals": totals,
        "retail_product_totals": product_totals,
        "retail_basket_size": basket_size,
        "retail_basket_quartiles": basket_quartiles,
        "retail_basket_discount": basket_discount,
        "retail_member_split": member_split,
        "retail_member_revenue": member_revenue,
        "retail_top_products": top_products,
        "retail_segment_totals": segment_totals,
        "retail_segment_leaders": segment_leaders,
        "retail_category_totals": category_totals,
        "retail_category_leaders": category_leaders,
        "retail_product_share": product_share,
        "retail_segment_share": segment_share,
        "retail_category_share": category_share,
        "retail_penetration": penetration,
        "retail_top_triple": top_triple,
    }


def basket_rules(spark: SparkSession, data_dir: str, min_support: float = 0.05,
                 min_confidence: float = 0.6) -> DataFrame:
    """Cross-selling rules: the product that baskets with certain products are likely to hold too."""
    bought = F.when(F.col("qty") > 0, F.col("prod_id"))
    baskets = read_table(spark, data_dir, "basket_lines").where("txn_id is not null").groupBy("txn_id").agg(
        F.collect_set(bought).alias("products"))
    return association_rules(baskets, "products", min_support, min_confidence).withColumn(
        "antecedent", F.array_join("antecedent", ","))


def month_sales(spark: SparkSession, data_dir: str, month: dt.date, out_dir: str) -> Sales:
    """Write both summaries of one month to ``out_dir`` and read them back.

    The lines of the month, selected by a filter that reaches the Parquet scan, are
    read once for each summary, however many questions follow."""
    start = dt.datetime(month.year, month.month, 1)
    end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    line_df = lines(spark, data_dir).where(
        (F.col("start_txn_time") >= F.lit(start)) & (F.col("start_txn_time") < F.lit(end)))
    products = read_table(spark, data_dir, "product_details")
    summaries = {"by_product": product_sales(line_df, products), "baskets": transactions(line_df)}
    for name, summary in summaries.items():
        summary.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return Sales(*[spark.read.schema(summary.schema).parquet(f"{out_dir}/{name}") for name, summary in summaries.items()],
                 products)


def monthly_report(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH,
                   questions: dict | None = None) -> DataFrame:
    """Every retail question for one month, as one long labelled table.

    Output: report_month, question, and answer – one JSON object per result
    row, so results of different shapes share one table that a scheduler can
    append to (for example partitioned by report_month).
    """
    sales = month_sales(spark, data_dir, month, shared_dir(spark, f"retail_report_{month:%Y%m}"))
    parts = []
    for name, job in (questions or report_questions()).items():
        result = job.answer(sales)
        parts.append(result.select(F.lit(month).alias("report_month"), F.lit(name).alias("question"),
                                   F.to_json(F.struct(*result.columns), {"ignoreNullFields": "false"}).alias("answer")))
    return functools.reduce(DataFrame.unionByName, parts)


def write_monthly_report(spark: SparkSession, data_dir: str, month: dt.date, out_path: str) -> str:
    """Replace one month's partition of the report table at ``out_path``."""
    report = monthly_report(spark, data_dir, month)
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_month").parquet(out_path))
    return out_path
