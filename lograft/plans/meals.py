"""Meals that users have not rated yet and are likely to rate highly, by a factorization of all ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.operators.scan import row_index
from lograft.plans.ratings import DECIMAL_TEXT, latest_ratings
from lograft.session import work_dir

RANK, PENALTY, ROUNDS = 8, 0.5, 8


def numeric_ratings(latest: DataFrame) -> DataFrame:
    """``(user_id, meal_id, rating)`` with decimal ratings; tied ones of a user and meal are averaged."""
    text = F.trim("rating")
    return latest.where(text.rlike(DECIMAL_TEXT)).groupBy("user_id", "meal_id").agg(
        F.avg(text.try_cast("double")).alias("rating"))


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _numbered(ratings: DataFrame, column: str, folder: str) -> DataFrame:
    """Each distinct id with a whole number, as the factorization needs."""
    ids = ratings.select(column).distinct().repartitionByRange(column).withColumn("range", F.spark_partition_id())
    numbers = row_index(_stored(ids, folder, f"{column}-ranges"), [column], "range", f"{column}_number")
    return _stored(numbers.select(column, F.col(f"{column}_number").cast("int")), folder, column)


def _fit(ratings: DataFrame, mean: float):
    """Factors of users and meals for what ratings differ from their mean."""
    als = ALS(rank=RANK, regParam=PENALTY, maxIter=ROUNDS, seed=7, userCol="user_id_number", itemCol="meal_id_number",
              ratingCol="above", coldStartStrategy="drop", checkpointInterval=4)
    return als.fit(ratings.withColumn("above", F.col("rating") - mean))


def _with_numbers(ratings: DataFrame, folder: str) -> DataFrame:
    for column in ("user_id", "meal_id"):
        ratings = ratings.join(_numbered(ratings, column, folder), column)
    return _stored(ratings, folder, "ratings")


def held_out_error(ratings: DataFrame) -> DataFrame:
    """Error of the predictions for a tenth of the ratings, learned from the others, beside that of their mean.

    One row: ``pairs``, ``rmse`` and ``mean_rmse``, over pairs whose user and meal the model knows.
    """
    ratings = _with_numbers(ratings, work_dir(ratings.sparkSession, "meals"))
    held = F.pmod(F.xxhash64("user_id", "meal_id"), F.lit(10)) == 0
    mean = ratings.where(~held).agg(F.avg("rating")).first()[0]
    found = _fit(ratings.where(~held), mean).transform(ratings.where(held))
    return found.agg(F.count(F.lit(1)).alias("pairs"),
                     F.sqrt(F.avg((F.col("prediction") + mean - F.col("rating")) ** 2)).alias("rmse"),
                     F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("mean_rmse"))


def recommend(ratings: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` meals with the highest predicted rating that each user has not rated.

    A user who has rated n meals is offered n + ``count`` at least, so enough are left.  Users with
    about equally many ratings are served together.
    """
    spark, folder = ratings.sparkSession, work_dir(ratings.sparkSession, "meals")
    ratings = _with_numbers(ratings, folder)
    mean = ratings.agg(F.avg("rating")).first()[0]
    columns = "user_id string, rank int, meal_id string, predicted_rating double"
    if mean is None:
        return spark.createDataFrame([], columns)
    model = _fit(ratings, mean)
    sizes = _stored(ratings.groupBy("user_id_number").agg(
        F.ceil(F.log2(F.count(F.lit(1)) + 1)).cast("int").alias("size")), folder, "sizes")
    offers = None
    for size in sorted(row["size"] for row in sizes.select("size").distinct().collect()):
        users = sizes.where(F.col("size") == size).select("user_id_number")
        found = model.recommendForUserSubset(users, 2 ** size + count)
        offers = found if offers is None else offers.unionByName(found)
    offers = offers.select("user_id_number", F.inline("recommendations")).join(
        ratings.select("user_id_number", "meal_id_number"), ["user_id_number", "meal_id_number"], "left_anti")
    for column in ("user_id", "meal_id"):
        offers = offers.join(spark.read.parquet(f"{folder}/{column}"), f"{column}_number")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("predicted_rating"), "meal_id"))
    return offers.withColumn("predicted_rating", F.col("rating").cast("double") + mean).withColumn("rank", rank).where(
        F.col("rank") <= count).select("user_id", "rank", "meal_id", "predicted_rating")


def meal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten meals for every user, from everyone's latest ratings."""
    return recommend(numeric_ratings(latest_ratings(spark, data_dir)))
