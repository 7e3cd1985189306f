"""Jobs written as SQL text over the landed tables registered as temporary views.

SQL and DataFrame code reach the same Catalyst plans; teams that keep report
queries as SQL can register the tables and run them with ``spark.sql``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lograft.sources.tables import read_table

YEARLY_SALES_SPARK_SQL = """
SELECT c.theyear, count(DISTINCT o.ordernumber) AS orders, sum(d.amount) AS total_amount
FROM (SELECT DISTINCT * FROM stock_orders) o
JOIN (SELECT DISTINCT * FROM stock_details) d ON o.ordernumber = d.ordernumber
JOIN calendar_days c ON o.dateid = c.dateid
GROUP BY c.theyear"""


def register_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Register each landed table as a temporary view under its own name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def sales_yearly_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and total amount per calendar year, as SQL text."""
    register_tables(spark, data_dir, ["stock_orders", "stock_details", "calendar_days"])
    return spark.sql(YEARLY_SALES_SPARK_SQL)
