"""Video ranking: where viewers end up who keep following the lists of related videos.

A viewer goes on to any related video with equal chance, or, now and then and
after a video without links, to any video at all.  A video's score is the
share of time spent there.  Scores are improved step by step; every step is one
join and one partial sum per video, stored in the shared folder.  All sides of
the joins grow with the videos, so they are shuffled: broadcast, they would
pass through the driver again in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.plans.landing import video_metadata_clean
from lograft.session import work_dir

#: Share of steps that follow a link.
FOLLOWED = 0.85


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def next_scores(scores: DataFrame, links: DataFrame, anywhere: float) -> DataFrame:
    """Scores after one more step, in which every video gets ``anywhere`` besides what its links bring."""
    share = scores.where("links_out > 0").select("video_id", (F.col("score") / F.col("links_out")).alias("moved"))
    moved = links.join(share.hint("merge"), "video_id").select(F.col("to").alias("video_id"), "moved")
    known = scores.select("video_id", "links_out", "links_in", F.col("score").alias("before"))
    return known.unionByName(moved, allowMissingColumns=True).groupBy("video_id").agg(
        F.max("links_out").alias("links_out"), F.max("links_in").alias("links_in"),
        (F.lit(anywhere) + FOLLOWED * F.coalesce(F.sum("moved"), F.lit(0.0))).alias("score"), F.max("before").alias("before"))


def video_scores(clean: DataFrame, change: float = 1e-5) -> DataFrame:
    """``(video_id, score, links_in)`` for every video of cleaned metadata lines.

    A video links once to each listed id that is a video, itself included.  Steps go on until no
    score changes by more than the share ``change``.
    """
    folder = work_dir(clean.sparkSession, "video-scores")
    fields = F.split("value", "\t")
    lines = clean.select(F.get(fields, 0).alias("video_id"), F.get(fields, 9).alias("related"))
    lines = _stored(lines, f"{folder}/lines")
    videos = lines.select("video_id").distinct()
    links = lines.select("video_id", F.explode(F.split("related", "&")).alias("to")).distinct().join(
        videos.withColumnRenamed("video_id", "to").hint("merge"), "to", "left_semi")
    links = _stored(links, f"{folder}/links")
    out = links.groupBy("video_id").agg(F.count(F.lit(1)).alias("links_out"))
    into = links.groupBy(F.col("to").alias("video_id")).agg(F.count(F.lit(1)).alias("links_in"))
    videos = _stored(videos.join(out.hint("merge"), "video_id", "left").join(into.hint("merge"), "video_id", "left").fillna(0), f"{folder}/videos")

    count = max(videos.count(), 1)
    scores = videos.withColumn("score", F.lit(1 / count)).withColumn("before", F.lit(0.0))
    # Laid out by video once, so that no step moves the links again.
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = links.repartition(parts, "video_id").sortWithinPartitions("video_id").persist()
    step = 0
    try:
        while True:
            # Two numbers: what is spent at videos without links, and the largest change of a score.
            lost, changed = scores.agg(F.sum(F.when(F.col("links_out") == 0, F.col("score"))),
                                       F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()
            if changed is None or changed <= change:
                return scores.select("video_id", "score", "links_in")
            anywhere = (1 - FOLLOWED + FOLLOWED * (lost or 0.0)) / count
            scores = _stored(next_scores(scores, links, anywhere), f"{folder}/step-{step}")
            step += 1
    finally:
        links.unpersist()


def video_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video's score by the related-video lists, and how many videos link to it."""
    return video_scores(video_metadata_clean(spark, data_dir))
