"""Typed readers for the raw tables.

Every table is one Parquet dataset named ``<data_dir>/<name>.parquet``.  The
readers declare the schema instead of inferring it, so a drifting file fails
loudly at the scan instead of deep inside a plan, and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # clickstream
    "web_events": _schema(
        ("visit_id", _S), ("cookie_id", _S), ("user_id", _L), ("page_id", _I),
        ("event_type", _I), ("sequence_number", _I), ("event_time", _TS), ("received_at", _TS)),
    "page_hierarchy": _schema(
        ("page_id", _I), ("page_name", _S), ("product_category", _S), ("product_id", _I)),
    "campaign_identifier": _schema(
        ("campaign_id", _L), ("campaign_name", _S), ("product_id", _L), ("start_date", _DATE), ("end_date", _DATE)),
    # retail
    "basket_lines": _schema(
        ("prod_id", _S), ("qty", _I), ("price", _I), ("discount", _I), ("member", _B),
        ("txn_id", _S), ("start_txn_time", _TS)),
    "product_details": _schema(
        ("product_id", _S), ("price", _I), ("product_name", _S), ("category_id", _I),
        ("segment_id", _I), ("style_id", _I), ("category_name", _S), ("segment_name", _S),
        ("style_name", _S)),
    # delivery
    "customer_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("pizza_id", _I), ("exclusions", _S),
        ("extras", _S), ("order_time", _TS)),
    "runner_orders": _schema(
        ("order_id", _L), ("runner_id", _L), ("pickup_time", _S), ("distance", _S),
        ("duration", _S), ("cancellation", _S)),
    "runners": _schema(("runner_id", _L), ("registration_date", _DATE)),
    "pizza_names": _schema(("pizza_id", _L), ("pizza_name", _S)),
    "pizza_recipes": _schema(("pizza_id", _L), ("toppings", _S)),
    # ledger
    "customer_transactions": _schema(
        ("customer_id", _L), ("txn_date", _DATE), ("txn_type", _S), ("txn_amount", _I)),
    "customer_nodes": _schema(
        ("customer_id", _L), ("region_id", _I), ("node_id", _I), ("start_date", _DATE),
        ("end_date", _DATE)),
    # subscription
    "subscriptions": _schema(("customer_id", _L), ("plan_id", _I), ("start_date", _DATE)),
    # weekly sales
    "weekly_sales": _schema(
        ("week_date", _S), ("region", _S), ("platform", _S), ("segment", _S),
        ("customer_type", _S), ("transactions", _L), ("sales", _L)),
    # interest panel
    "interest_metrics": _schema(
        ("month_year", _S), ("interest_id", _L), ("composition", _D), ("index_value", _D),
        ("ranking", _I), ("percentile_ranking", _D)),
    "interest_map": _schema(
        ("id", _L), ("interest_name", _S), ("interest_summary", _S), ("created_at", _TS),
        ("last_modified", _TS)),
    # order tables used by the loyalty domain
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
        ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
        ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS)),
    "part": _schema(
        ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
        ("p_retailprice", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_pattern(path: str) -> str:
    """``path`` in a form that file streams take, whether it is a file or a folder of files.

    Streams refuse the path of a single file, but take a pattern that matches it."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"
