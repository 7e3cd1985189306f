"""Order sales jobs: yearly totals over orders, order lines and a calendar.

Exact repeated rows of orders and lines are copies and count once.  The
calendar is a small dimension (one row per day) and is broadcast after a size
check; orders and lines are joined on the order number with a shuffle join,
which adaptive execution splits when one order number is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    orders = read_table(spark, data_dir, "stock_orders").distinct()
    lines = read_table(spark, data_dir, "stock_details").distinct()
    calendar = read_table(spark, data_dir, "calendar_days")
    return orders, lines, calendar


def _dated_lines(orders: DataFrame, lines: DataFrame, calendar: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    cal = calendar.select("dateid", "theyear")
    dated = orders.select("ordernumber", "dateid").join(cal, "dateid", "inner")
    return dated.join(lines.select("ordernumber", "number", "price", "amount", *more), "ordernumber", "inner")


def yearly_orders_and_amount(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    return (_dated_lines(orders, lines, calendar).groupBy("theyear")
            .agg(F.count_distinct("ordernumber").alias("orders"),
                 F.sum("amount").alias("total_amount")))


def sales_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and total amount per calendar year."""
    return yearly_orders_and_amount(*_inputs(spark, data_dir))


def yearly_max_line(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    return (_dated_lines(orders, lines, calendar).groupBy("theyear")
            .agg(F.max(F.col("price") * F.col("number")).alias("max_line"),
                 F.sum("amount").alias("total_amount")))


def sales_yearly_max_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single line value (price * number) and total amount per calendar year."""
    return yearly_max_line(*_inputs(spark, data_dir))


def yearly_leaders(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar year the order and the item with the largest total amount, compared to the cent.

    Orders and items without any amount cannot lead; ties go to the smaller number or id.
    """
    dated = _dated_lines(orders, lines.withColumnRenamed("itemid", "item"), calendar, ["item"])

    def leader(kind: str, name: str, amount: str) -> DataFrame:
        totals = dated.groupBy("theyear", kind).agg(F.sum("amount").alias("total"))
        led = F.struct((-F.round("total", 2)).alias("order"), F.col(kind).alias("id"), F.col("total"))
        best = F.min(F.when(F.col("total").isNotNull(), led))
        return totals.groupBy("theyear").agg(best.alias("best")).select(
            "theyear", F.col("best.id").alias(name), F.col("best.total").alias(amount))

    return leader("ordernumber", "top_order", "order_amount").join(leader("item", "top_item", "item_amount"), "theyear")


def pairs_in_baskets(lines: DataFrame) -> DataFrame:
    """Both directions of every two items that share an order, with support, confidence and lift.

    An item counts once per order.  Lines without order number or item belong to no basket.  Each pair is
    counted in one direction and mirrored afterwards.
    """
    baskets = lines.select("ordernumber", "itemid").where("ordernumber is not null and itemid is not null").distinct()
    sizes = baskets.groupBy("itemid").agg(F.count(F.lit(1)).alias("baskets"))
    every = baskets.agg(F.count_distinct("ordernumber")).scalar()
    one, other = baskets.alias("one"), baskets.withColumnRenamed("itemid", "other_itemid").alias("other")
    pairs = one.join(other, "ordernumber").where("itemid < other_itemid").groupBy("itemid", "other_itemid").agg(
        F.count(F.lit(1)).alias("orders_together"))
    counted = pairs.join(sizes, "itemid").join(
        sizes.select(F.col("itemid").alias("other_itemid"), F.col("baskets").alias("other_baskets")), "other_itemid")
    lift = F.col("orders_together") * every / (F.col("baskets").cast("double") * F.col("other_baskets"))

    def direction(item: str, other: str, total: str) -> Column:
        return F.struct(F.col(item).alias("itemid"), F.col(other).alias("other_itemid"), "orders_together",
                        (F.col("orders_together") / F.col(total)).alias("confidence"), lift.alias("lift"))

    return counted.select(F.inline(F.array(direction("itemid", "other_itemid", "baskets"),
                                           direction("other_itemid", "itemid", "other_baskets"))))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two items are ordered together, and how much likelier one makes the other."""
    return pairs_in_baskets(read_table(spark, data_dir, "stock_details"))


def sales_yearly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest order and the best-selling item of each calendar year, by amount."""
    return yearly_leaders(*_inputs(spark, data_dir))


def _calendar_sales(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar left-joined to orders and lines: every calendar year survives.

    The calendar is the preserved side, so orders are pre-joined to lines and
    the (small) calendar is joined last; per-year sums are taken after a
    partial aggregate per date so the final left join carries few rows.
    """
    per_date = (orders.select("ordernumber", "dateid").where(F.col("dateid").isNotNull())
                .join(lines.select("ordernumber", "number", "amount"), "ordernumber", "left")
                .groupBy("dateid")
                .agg(F.sum(F.coalesce("number", F.lit(0))).alias("qty"),
                     F.sum(F.coalesce("amount", F.lit(0.0))).alias("amt"),
                     F.max(F.coalesce("amount", F.lit(0.0))).alias("max_amt")))
    return calendar.select("dateid", "theyear").join(per_date, "dateid", "left")


def calendar_totals(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    return (_calendar_sales(orders, lines, calendar).groupBy("theyear")
            .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total_qty"),
                 F.coalesce(F.sum("amt"), F.lit(0.0)).alias("total_amount")))


def sales_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and amount per calendar year, 0 for years without sales."""
    return calendar_totals(*_inputs(spark, data_dir))


def calendar_max(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    return (_calendar_sales(orders, lines, calendar).groupBy("theyear")
            .agg(F.max(F.coalesce("max_amt", F.lit(0.0))).alias("max_amount")))


def sales_calendar_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest line amount per calendar year, null amounts and empty years taken as 0."""
    return calendar_max(*_inputs(spark, data_dir))


def lines_with_headers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct order line with its order header (location, date), null without one.

    Repeated header rows are identical copies, so one header per order number
    remains after removing copies and each line is kept exactly once.
    """
    headers = orders.dropDuplicates(["ordernumber"]).select("ordernumber", "locationid", "dateid")
    return lines.join(headers, "ordernumber", "left").select(
        "ordernumber", "rownum", "itemid", "number", "price", "amount", "locationid", "dateid")


def join_shuffle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct order line with its order header's location and date."""
    orders = read_table(spark, data_dir, "stock_orders")
    lines = read_table(spark, data_dir, "stock_details").distinct()
    return lines_with_headers(orders, lines)


def cogroup_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order number: sorted header dates and sorted line numbers side by side.

    Each side is collected per key with a partial aggregate before the full
    outer join, so a key's rows are combined map-side.
    """
    left = orders.groupBy("ordernumber").agg(
        F.array_sort(F.collect_list(F.struct(F.col("dateid").isNotNull().alias("nn"),
                                             F.col("dateid").alias("d")))).alias("h"))
    left = left.select("ordernumber", F.transform("h", lambda s: s["d"]).alias("header_dates"))
    right = lines.groupBy("ordernumber").agg(F.array_sort(F.collect_list("rownum")).alias("line_rownums"))
    both = left.join(right, "ordernumber", "full")
    return both.select("ordernumber",
                       F.coalesce("header_dates", F.array().cast("array<string>")).alias("header_dates"),
                       F.coalesce("line_rownums", F.array().cast("array<int>")).alias("line_rownums"))


def cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order number, its header dates and its line numbers side by side."""
    return cogroup_orders(read_table(spark, data_dir, "stock_orders"),
                          read_table(spark, data_dir, "stock_details"))


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers whose number has no line; repeats of a kept header stay."""
    numbers = lines.select("ordernumber").where(F.col("ordernumber").isNotNull()).distinct()
    return orders.join(numbers, "ordernumber", "left_anti").select("ordernumber", "locationid", "dateid")


def set_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers that have no order lines."""
    return orders_without_lines(read_table(spark, data_dir, "stock_orders"),
                                read_table(spark, data_dir, "stock_details"))


def lines_in_order(lines: DataFrame) -> DataFrame:
    """Each order's lines as an array sorted by rownum, itemid, amount (nulls first)."""
    return (lines.groupBy("ordernumber")
            .agg(F.array_sort(F.collect_list(F.struct("rownum", "itemid", "amount"))).alias("lines")))


def sort_secondary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's lines as an array sorted by line number."""
    return lines_in_order(read_table(spark, data_dir, "stock_details"))


def sum_of_bucket_maxima(df: DataFrame, key: str, value: str, bucket: F.Column) -> DataFrame:
    """Per key, the sum over buckets of each bucket's maximum value (floored at 0).

    Mirrors ``aggregateByKey(0)(max, +)`` with an explicit bucket column in
    place of physical partitions, so the result does not depend on how the
    input happens to be split.
    """
    per_bucket = (df.select(F.col(key).alias("key"), bucket.alias("bucket"), F.col(value).alias("v"))
                  .groupBy("key", "bucket").agg(F.greatest(F.lit(0), F.max("v")).alias("m")))
    return per_bucket.groupBy("key").agg(F.sum("m").alias("total"))


def agg_two_level(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """Per item: sum over order-number buckets of the largest quantity in each bucket."""
    lines = read_table(spark, data_dir, "stock_details")
    bucket = F.pmod(F.xxhash64("ordernumber"), F.lit(buckets))
    return (sum_of_bucket_maxima(lines.where(F.col("number").isNotNull()), "itemid", "number", bucket)
            .select(F.col("key").alias("itemid"), F.col("total").cast("bigint").alias("sum_of_max_number")))


# Reference SQL (DuckDB dialect) over the landed tables as views.

_DATED_LINES_SQL = """
WITH o AS (SELECT DISTINCT * FROM stock_orders), l AS (SELECT DISTINCT * FROM stock_details),
j AS (SELECT o.ordernumber, c.theyear, l.number, l.price, l.amount
      FROM o JOIN l ON o.ordernumber = l.ordernumber JOIN calendar_days c ON o.dateid = c.dateid)
"""

SALES_YEARLY_SQL = _DATED_LINES_SQL + """
SELECT theyear, count(DISTINCT ordernumber) AS orders, sum(amount) AS total_amount FROM j GROUP BY 1"""

SALES_YEARLY_MAX_LINE_SQL = _DATED_LINES_SQL + """
SELECT theyear, max(price * number) AS max_line, sum(amount) AS total_amount FROM j GROUP BY 1"""

_CALENDAR_SALES_SQL = """
WITH o AS (SELECT DISTINCT * FROM stock_orders), l AS (SELECT DISTINCT * FROM stock_details),
j AS (SELECT c.theyear, l.number, l.amount FROM calendar_days c
      LEFT JOIN o ON o.dateid = c.dateid LEFT JOIN l ON l.ordernumber = o.ordernumber)
"""

SALES_CALENDAR_TOTALS_SQL = _CALENDAR_SALES_SQL + """
SELECT theyear, sum(coalesce(number, 0))::BIGINT AS total_qty, sum(coalesce(amount, 0))::DOUBLE AS total_amount
FROM j GROUP BY 1"""

SALES_CALENDAR_MAX_SQL = _CALENDAR_SALES_SQL + """
SELECT theyear, max(coalesce(amount, 0))::DOUBLE AS max_amount FROM j GROUP BY 1"""

JOIN_SHUFFLE_LOOKUP_SQL = """
WITH l AS (SELECT DISTINCT * FROM stock_details),
h AS (SELECT DISTINCT ON (ordernumber) ordernumber, locationid, dateid FROM stock_orders)
SELECT l.ordernumber, l.rownum, l.itemid, l.number, l.price, l.amount, h.locationid, h.dateid
FROM l LEFT JOIN h ON h.ordernumber = l.ordernumber"""

COGROUP_SQL = """
WITH k AS (SELECT ordernumber FROM stock_orders UNION SELECT ordernumber FROM stock_details),
h AS (SELECT ordernumber, list(dateid ORDER BY dateid NULLS FIRST) AS header_dates FROM stock_orders GROUP BY 1),
r AS (SELECT ordernumber, list(rownum ORDER BY rownum NULLS FIRST) AS line_rownums FROM stock_details GROUP BY 1)
SELECT k.ordernumber, coalesce(h.header_dates, []::VARCHAR[]) AS header_dates,
       coalesce(r.line_rownums, []::INTEGER[]) AS line_rownums
FROM k LEFT JOIN h ON h.ordernumber = k.ordernumber LEFT JOIN r ON r.ordernumber = k.ordernumber"""

SET_SUBTRACT_SQL = """
SELECT * FROM stock_orders o
WHERE NOT EXISTS (SELECT 1 FROM stock_details d WHERE d.ordernumber = o.ordernumber)"""

SORT_SECONDARY_SQL = """
SELECT ordernumber,
       list({'rownum': rownum, 'itemid': itemid, 'amount': amount}
            ORDER BY rownum NULLS FIRST, itemid NULLS FIRST, amount NULLS FIRST) AS lines
FROM stock_details GROUP BY 1"""

SALES_YEARLY_LEADERS_SQL = """
WITH j AS (
  SELECT theyear, o.ordernumber, itemid, amount
  FROM (SELECT DISTINCT * FROM stock_orders) o JOIN calendar_days USING (dateid)
  JOIN (SELECT DISTINCT * FROM stock_details) d ON d.ordernumber = o.ordernumber),
a AS (SELECT theyear, ordernumber, sum(amount) AS s FROM j GROUP BY ALL),
b AS (SELECT theyear, itemid, sum(amount) AS s FROM j GROUP BY ALL),
a1 AS (SELECT DISTINCT ON (theyear) * FROM a WHERE s IS NOT NULL ORDER BY theyear, round(s, 2) DESC, ordernumber),
b1 AS (SELECT DISTINCT ON (theyear) * FROM b WHERE s IS NOT NULL ORDER BY theyear, round(s, 2) DESC, itemid)
SELECT y.theyear, a1.ordernumber AS top_order, a1.s AS order_amount, b1.itemid AS top_item, b1.s AS item_amount
FROM (SELECT DISTINCT theyear FROM j) y LEFT JOIN a1 USING (theyear) LEFT JOIN b1 USING (theyear)"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT ordernumber, itemid FROM stock_details WHERE ordernumber IS NOT NULL AND itemid IS NOT NULL),
n AS (SELECT itemid, count(*) AS baskets FROM b GROUP BY itemid),
p AS (SELECT x.itemid, y.itemid AS other_itemid, count(*) AS orders_together
      FROM b x JOIN b y ON x.ordernumber = y.ordernumber AND x.itemid <> y.itemid GROUP BY ALL)
SELECT p.itemid, p.other_itemid, orders_together, orders_together / n.baskets AS confidence,
       orders_together * (SELECT count(DISTINCT ordernumber) FROM b) / (n.baskets::DOUBLE * o.baskets) AS lift
FROM p JOIN n ON n.itemid = p.itemid JOIN n o ON o.itemid = p.other_itemid"""
