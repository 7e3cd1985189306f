"""Meal-rating jobs: latest rating per user and meal (ties kept), mean per meal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.sources.tables import SCHEMAS, read_table

RATING_COLUMNS = ["user_id", "meal_id", "rating", "review_time"]
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Rows at the latest review time of each (user, meal); distinct tied rows are all kept.

    The latest time per pair is a partial-then-final aggregate, and rows are
    matched back to it with an equi-join; when one pair is hot, adaptive
    execution splits its side of the join instead of one task sorting all of
    the pair's rows.
    """
    rows = (ratings.where(F.col("user_id").isNotNull() & F.col("meal_id").isNotNull()
                          & F.col("review_time").isNotNull())
            .select(*RATING_COLUMNS).distinct())
    latest = rows.groupBy("user_id", "meal_id").agg(F.max("review_time").alias("review_time"))
    return rows.join(latest, ["user_id", "meal_id", "review_time"], "left_semi").select(*RATING_COLUMNS)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each meal, all ties kept."""
    return latest_per_pair(read_table(spark, data_dir, "meal_ratings"))


def write_ratings_json(ratings: DataFrame, out_dir: str) -> None:
    """Save ratings as JSON lines (null fields kept as explicit nulls)."""
    ratings.write.mode("errorifexists").option("ignoreNullFields", "false").json(out_dir)


def read_ratings_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-line ratings under the declared schema."""
    return spark.read.schema(SCHEMAS["meal_ratings"]).json(path)


def mean_rating_per_meal(latest: DataFrame) -> DataFrame:
    """Count and mean of ratings whose trimmed text is a decimal number, per meal."""
    text = F.trim("rating")
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return (latest.select("meal_id", value.alias("r")).where(F.col("r").isNotNull())
            .groupBy("meal_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("r").alias("mean_rating")))


def agg_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of numeric latest ratings per meal."""
    return mean_rating_per_meal(latest_ratings(spark, data_dir))


# Reference SQL (DuckDB dialect) over the landed tables as views.

LATEST_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT user_id, meal_id, rating, review_time FROM meal_ratings
           WHERE user_id IS NOT NULL AND meal_id IS NOT NULL AND review_time IS NOT NULL)
SELECT user_id, meal_id, rating, review_time FROM r
WHERE review_time = (SELECT max(review_time) FROM r r2 WHERE r2.user_id = r.user_id AND r2.meal_id = r.meal_id)"""

AGG_MEAN_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, meal_id, rating, review_time FROM meal_ratings
           WHERE user_id IS NOT NULL AND meal_id IS NOT NULL AND review_time IS NOT NULL),
l AS (SELECT * FROM r WHERE review_time = (SELECT max(review_time) FROM r r2
                                            WHERE r2.user_id = r.user_id AND r2.meal_id = r.meal_id))
SELECT meal_id, count(*) AS ratings, avg(CAST(trim(rating) AS DOUBLE)) AS mean_rating
FROM l WHERE regexp_full_match(trim(rating), '{DECIMAL_TEXT[1:-1]}') GROUP BY 1"""
