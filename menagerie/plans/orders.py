"""Global ranks and group sizes over the shared orders table: the rank and group-size operators
at table scale, where no key, value or group fits in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menagerie.operators.grouping import group_size
from menagerie.operators.ranking import competition_rank, ordinal_rank
from menagerie.sources.tables import scan_table, table_path


def _orders(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return scan_table(spark, table_path(source_dir, "orders")).select(*columns)


def run_orders_price_ordinal_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order ranked by total price, highest first, distinct ranks."""
    orders = _orders(spark, source_dir, "o_orderkey", "o_totalprice")
    # The order key is unique, so it also serves as the stable tie-breaking row id.
    return ordinal_rank(orders, "o_totalprice", "o_orderkey", "price_rank", row_id="o_orderkey")


def run_orders_price_competition_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order competition-ranked by total price, NULL first."""
    orders = _orders(spark, source_dir, "o_orderkey", "o_totalprice")
    return competition_rank(orders, "o_totalprice", "price_rank", nulls="first")


def run_orders_status_group_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with the number of orders sharing its status."""
    orders = _orders(spark, source_dir, "o_orderkey", "o_orderstatus")
    return group_size(orders, "o_orderstatus", "status_count")


ORDERS_PRICE_ORDINAL_RANK_SQL = """
SELECT o_orderkey, o_totalprice,
  CASE WHEN o_totalprice IS NULL THEN NULL
       ELSE ROW_NUMBER() OVER (PARTITION BY o_totalprice IS NULL ORDER BY o_totalprice DESC, o_orderkey) END
    AS price_rank
FROM orders
"""

ORDERS_PRICE_COMPETITION_RANK_SQL = """
SELECT o_orderkey, o_totalprice, RANK() OVER (ORDER BY o_totalprice DESC NULLS FIRST) AS price_rank
FROM orders
"""

ORDERS_STATUS_GROUP_SIZE_SQL = """
SELECT o_orderkey, o_orderstatus, COUNT(*) OVER (PARTITION BY o_orderstatus) AS status_count
FROM orders
"""
