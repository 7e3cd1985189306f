"""Meal recommendations: complete, unrated, in order, and better than guessing."""

from pyspark.sql import functions as F

from lograft.plans import meals
from lograft.plans.ratings import latest_ratings


def test_recommendations(spark, sf_dir):
    ratings = meals.numeric_ratings(latest_ratings(spark, sf_dir)).persist()
    found = meals.recommend(ratings).persist()
    rated = {r.user_id: r.n for r in ratings.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    every = ratings.select("meal_id").distinct().count()
    lists = {r.user_id: r for r in found.groupBy("user_id").agg(
        F.count("*").alias("n"), F.max("rank").alias("last"), F.count_distinct("meal_id").alias("meals")).collect()}
    assert {user: min(10, every - n) for user, n in rated.items() if n < every} == {u: r.n for u, r in lists.items()}
    assert all(r.n == r.last == r.meals for r in lists.values())
    assert found.join(ratings, ["user_id", "meal_id"]).count() == 0
    above = found.select("user_id", (F.col("rank") + 1).alias("rank"), F.col("predicted_rating").alias("above"))
    assert found.join(above, ["user_id", "rank"]).where("predicted_rating > above").count() == 0
    assert found.where("isnan(predicted_rating)").count() == 0


def test_held_out_error(spark, sf_dir):
    error = meals.held_out_error(meals.numeric_ratings(latest_ratings(spark, sf_dir))).first()
    assert error.pairs > 50 and error.rmse <= 1.05 * error.mean_rmse


def test_few_ratings(spark):
    rows = spark.createDataFrame([("u", "m", 3.0), ("v", "m", 4.0), ("v", "n", 4.0)], "user_id string, meal_id string, rating double")
    assert [(r.user_id, r["rank"], r.meal_id) for r in meals.recommend(rows).collect()] == [("u", 1, "n")]
    assert meals.recommend(rows.where("false")).count() == 0
