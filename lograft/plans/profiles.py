"""User profile and click-count changelog jobs.

``user_profiles`` records upsert a user's region (null value deletes the
user); ``user_clicks`` records upsert a user's click count.  Records are
ordered per user by (ts, partition, offset); copies of a record count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.text import to_long_strict
from lograft.functions.times import epoch_millis_to_ts
from lograft.operators.changelog import filtered_values, latest, merge_upserts, regroup_deltas
from lograft.operators.scan import previous
from lograft.sources.records import topic_records

ORDER = ["ts", "partition", "offset"]
HOUR = 3600


def _hour_bucket() -> F.Column:
    s = F.unix_seconds("ts")
    return s - F.pmod(s, F.lit(HOUR))


def profile_changes(spark: SparkSession, data_dir: str, copies: bool = False) -> DataFrame:
    """Profile changelog: user, region, profile_time, order columns and the deletion flag."""
    return profile_rows(topic_records(spark, data_dir, "user_profiles", keyed=True, copies=copies))


def profile_rows(recs: DataFrame) -> DataFrame:
    """Keyed profile records as changelog rows."""
    deleted = F.col("value").isNull()
    return recs.select(
        F.col("key").alias("user"), "ts", "partition", "offset",
        deleted.alias("deleted"),
        F.when(~deleted, F.get_json_object("value", "$.region")).alias("region"),
        F.when(~deleted, epoch_millis_to_ts(F.get_json_object("value", "$.timestamp").try_cast("bigint")))
        .alias("profile_time"))


def click_changes(spark: SparkSession, data_dir: str, copies: bool = False) -> DataFrame:
    """Click-count changelog: user, clicks (null when not an integer), order columns, deletion flag."""
    recs = topic_records(spark, data_dir, "user_clicks", keyed=True, copies=copies)
    return recs.select(F.col("key").alias("user"), "ts", "partition", "offset",
                       F.col("value").isNull().alias("deleted"), to_long_strict("value").alias("clicks"))


def current_profiles(changes: DataFrame) -> DataFrame:
    snap = latest(changes, "user", ORDER, ["region", "profile_time", "ts"])
    return snap.select("user", "region", "profile_time", F.col("ts").alias("updated_at"))


def table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile per live user."""
    return current_profiles(profile_changes(spark, data_dir, copies=True))


def upsert_profiles(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge profile changes into a stored profile table, which remembers order and deletions; read it with ``live``."""
    return merge_upserts(stored, changes, "user", ORDER, ["region", "profile_time"])


def table_filter(spark: SparkSession, data_dir: str, regions: tuple[str, ...] = ("north", "south")) -> DataFrame:
    """Each profile record with its region kept only when in ``regions`` (else a deletion)."""
    ch = profile_changes(spark, data_dir)
    return ch.select("partition", "offset", "user",
                     filtered_values(F.col("region"), F.col("region").isin(list(regions))).alias("region"))


def profile_change_stream(changes: DataFrame) -> DataFrame:
    """Each record with the region it replaces and the region it sets."""
    with_old = previous(changes.withColumn("__bucket", _hour_bucket()), ["user"], ORDER, "__bucket",
                        "region", "old_region")
    return with_old.select("partition", "offset", "user", "ts", "old_region",
                           F.col("region").alias("new_region"))


def table_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile change with the region it replaces and the region it sets."""
    return profile_change_stream(profile_changes(spark, data_dir))


def users_per_region(changes: DataFrame) -> DataFrame:
    """Final users per region, listing every region that ever held a user (0 when emptied)."""
    ever = changes.where(F.col("region").isNotNull()).select("region").distinct()
    now = (current_profiles(changes).where(F.col("region").isNotNull())
           .groupBy("region").agg(F.count(F.lit(1)).alias("n")))
    return ever.join(now, "region", "left").select("region", F.coalesce("n", F.lit(0)).cast("bigint").alias("users"))


def table_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users currently in each region, listing regions that emptied with zero."""
    return users_per_region(profile_changes(spark, data_dir, copies=True))


def count_updates_by_region(changes: DataFrame) -> DataFrame:
    """The count updates a regrouped changelog emits: (order columns, region, delta)."""
    d = regroup_deltas(changes.withColumn("__bucket", _hour_bucket()).withColumn("one", F.lit(1)),
                       "user", ORDER, "__bucket", "region", "one")
    return d.select(*ORDER, "user", "step", "region", F.col("sign").alias("delta"))


def region_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile record's retraction from its user's old region and addition to the new one."""
    return count_updates_by_region(profile_changes(spark, data_dir)).select(
        "partition", "offset", "user", "step", "region", "delta")


def current_clicks(changes: DataFrame) -> DataFrame:
    return latest(changes, "user", ORDER, ["clicks"])


def clicks_per_cohort(changes: DataFrame) -> DataFrame:
    """Current total clicks per user cohort (first four characters of the user id).

    A regrouped reduce: the adder adds a user's new count to its cohort and the
    subtractor removes its old one, so cohorts that lose every user remain at 0.
    """
    ch = (changes.withColumn("cohort", F.when(~F.col("deleted"), F.substr("user", F.lit(1), F.lit(4))))
          .withColumn("__bucket", _hour_bucket()))
    d = regroup_deltas(ch, "user", ORDER, "__bucket", "cohort", "clicks")
    return d.groupBy("cohort").agg(
        F.sum(F.col("sign") * F.coalesce(F.col("clicks"), F.lit(0))).cast("bigint").alias("total_clicks"))


def table_group_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current total clicks per user cohort, kept with an adder and a subtractor as users' counts change."""
    return clicks_per_cohort(click_changes(spark, data_dir))


def region_profile_stats(changes: DataFrame) -> DataFrame:
    """Per region: live users and the mean of the profile times they have (initializer 0, adder, subtractor)."""
    ch = (changes.withColumn("ms", F.unix_millis("profile_time"))
          .withColumn("__bucket", _hour_bucket()))
    d = regroup_deltas(ch, "user", ORDER, "__bucket", "region", "ms")
    agg = d.groupBy("region").agg(F.sum("sign").cast("bigint").alias("users"),
                                  F.sum(F.when(F.col("ms").isNotNull(), F.col("sign"))).alias("timed"),
                                  F.sum((F.col("sign") * F.col("ms")).cast("decimal(28,0)")).alias("total_ms"))
    mean = F.when(F.col("timed") > 0, F.timestamp_millis((F.col("total_ms") / F.col("timed")).cast("bigint")))
    return agg.select("region", "users", mean.alias("mean_profile_time"))


def table_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live users and mean profile time per region, kept with initializer, adder and subtractor."""
    return region_profile_stats(profile_changes(spark, data_dir))


def join_tables(profiles: DataFrame, clicks: DataFrame, how: str) -> DataFrame:
    """Join the current profile and click tables on user (``inner``, ``left`` or ``full``)."""
    return (profiles.select("user", "region").join(clicks.select("user", "clicks"), "user", how)
            .select("user", "region", "clicks"))


def _profile_and_click_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table_latest(spark, data_dir), current_clicks(click_changes(spark, data_dir, copies=True))


def join_table_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users live in both the profile table and the click-count table, with region and clicks."""
    return join_tables(*_profile_and_click_tables(spark, data_dir), "inner")


def join_table_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live profile with its user's current click count, when there is one."""
    return join_tables(*_profile_and_click_tables(spark, data_dir), "left")


def join_table_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users live in either table, with whichever side is present."""
    return join_tables(*_profile_and_click_tables(spark, data_dir), "full")


def key_range_read(table: DataFrame, key: str, low: str, high: str) -> DataFrame:
    """Rows with ``low <= key <= high`` (inclusive, binary string order) plus the table size."""
    size = table.count()
    return (table.where(F.col(key).between(low, high))
            .withColumn("live_users", F.lit(size).cast("bigint")))


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A key-range read of the current profile table, with the table's size."""
    return key_range_read(table_latest(spark, data_dir).select("user", "region"), "user", "u000", "u001~")


# Reference SQL (DuckDB dialect) over the landed tables as views.

_PROFILE_CHANGES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (partition, "offset") key AS "user", ts, partition, "offset", value IS NULL AS deleted,
         json_extract_string(value, '$.region') AS region,
         make_timestamp(TRY_CAST(json_extract_string(value, '$.timestamp') AS BIGINT) * 1000) AS profile_time
  FROM topic_log WHERE topic = 'user_profiles' AND key IS NOT NULL
), snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY ts DESC, partition DESC, "offset" DESC) AS rn
                 FROM p) WHERE rn = 1 AND NOT deleted
), c AS (
  SELECT DISTINCT ON (partition, "offset") key AS "user", ts, partition, "offset", value IS NULL AS deleted,
         CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS clicks
  FROM topic_log WHERE topic = 'user_clicks' AND key IS NOT NULL
), csnap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY ts DESC, partition DESC, "offset" DESC) AS rn
                 FROM c) WHERE rn = 1 AND NOT deleted
)
"""

TABLE_LATEST_SQL = _PROFILE_CHANGES_SQL + """
SELECT "user", region, profile_time, ts AS updated_at FROM snap"""

TABLE_FILTER_SQL = _PROFILE_CHANGES_SQL + """
SELECT partition, "offset", "user", CASE WHEN region IN ('north', 'south') THEN region END AS region FROM p"""

TABLE_TO_STREAM_SQL = _PROFILE_CHANGES_SQL + """
SELECT partition, "offset", "user", ts,
       lag(region) OVER (PARTITION BY "user" ORDER BY ts, partition, "offset") AS old_region, region AS new_region
FROM p"""

TABLE_GROUP_COUNT_SQL = _PROFILE_CHANGES_SQL + """
SELECT e.region, coalesce(n.users, 0) AS users
FROM (SELECT DISTINCT region FROM p WHERE region IS NOT NULL) e
LEFT JOIN (SELECT region, count(*) AS users FROM snap WHERE region IS NOT NULL GROUP BY 1) n ON n.region = e.region"""

JOIN_TABLE_INNER_SQL = _PROFILE_CHANGES_SQL + """
SELECT s."user", s.region, c.clicks FROM snap s JOIN csnap c ON c."user" = s."user\""""

JOIN_TABLE_LEFT_SQL = _PROFILE_CHANGES_SQL + """
SELECT s."user", s.region, c.clicks FROM snap s LEFT JOIN csnap c ON c."user" = s."user\""""

JOIN_TABLE_OUTER_SQL = _PROFILE_CHANGES_SQL + """
SELECT coalesce(s."user", c."user") AS "user", s.region, c.clicks FROM snap s FULL JOIN csnap c ON c."user" = s."user\""""

REGION_COUNT_UPDATES_SQL = _PROFILE_CHANGES_SQL + """
, ordered AS (SELECT *, lag(region) OVER (PARTITION BY "user" ORDER BY ts, partition, "offset") AS old_region FROM p)
SELECT partition, "offset", "user", 0 AS step, old_region AS region, -1 AS delta FROM ordered WHERE old_region IS NOT NULL
UNION ALL
SELECT partition, "offset", "user", 1 AS step, region, 1 AS delta FROM ordered WHERE region IS NOT NULL"""

STATE_LOOKUP_SQL = _PROFILE_CHANGES_SQL + """
SELECT "user", region, (SELECT count(*) FROM snap) AS live_users FROM snap
WHERE "user" >= 'u000' AND "user" <= 'u001~'"""

TABLE_GROUP_REDUCE_SQL = _PROFILE_CHANGES_SQL + """
, g AS (SELECT *, CASE WHEN NOT deleted THEN left("user", 4) END AS cohort FROM c),
o AS (SELECT *, lag(cohort) OVER w AS old_cohort, lag(clicks) OVER w AS old_clicks FROM g
      WINDOW w AS (PARTITION BY "user" ORDER BY ts, partition, "offset")),
d AS (SELECT old_cohort AS cohort, -coalesce(old_clicks, 0) AS v FROM o WHERE old_cohort IS NOT NULL
      UNION ALL SELECT cohort, coalesce(clicks, 0) FROM o WHERE cohort IS NOT NULL)
SELECT cohort, sum(v)::BIGINT AS total_clicks FROM d GROUP BY cohort"""

TABLE_GROUP_AGGREGATE_SQL = _PROFILE_CHANGES_SQL + """
, o AS (SELECT *, epoch_ms(profile_time) AS ms, lag(region) OVER w AS old_region, lag(epoch_ms(profile_time)) OVER w AS old_ms
        FROM p WINDOW w AS (PARTITION BY "user" ORDER BY ts, partition, "offset")),
d AS (SELECT old_region AS region, -1 AS sign, -old_ms AS ms FROM o WHERE old_region IS NOT NULL
      UNION ALL SELECT region, 1, ms FROM o WHERE region IS NOT NULL)
SELECT region, sum(sign)::BIGINT AS users,
       CASE WHEN sum(sign) FILTER (ms IS NOT NULL) > 0
            THEN make_timestamp(CAST(sum(ms) // sum(sign) FILTER (ms IS NOT NULL) AS BIGINT) * 1000) END
         AS mean_profile_time
FROM d GROUP BY region"""
