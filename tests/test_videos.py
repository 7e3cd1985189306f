"""Video scores against the plain solution of their equations."""

import contextlib
import io

import numpy as np

from lograft.plans import videos


def _solution(links):
    """Scores by solving the linear equations of all videos at once."""
    names = sorted(links)
    n = len(names)
    moves = np.full((n, n), 1 / n)
    for column, name in enumerate(names):
        to = {x for x in links[name] if x in links}
        if to:
            moves[:, column] = [(x in to) / len(to) for x in names]
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_scores_solve_the_equations(spark):
    links = {"a": ["b", "c", "c", "gone"], "b": ["a"], "c": [], "d": ["d", "a"], "E": ["a", "b", "c"], "e": ["E"]}
    rows = [("\t".join([name, *"12345678", "&".join(to)]),) for name, to in links.items()]
    rows += [rows[0], ("\t".join(["a", *"12345678"]),)]  # a repeated line, and one without related videos
    found = {r.video_id: r for r in videos.video_scores(spark.createDataFrame(rows, "value string")).collect()}
    expected = _solution(links)
    assert found.keys() == expected.keys()
    assert all(abs(found[v].score / score - 1) < 1e-4 for v, score in expected.items())
    assert {v: r.links_in for v, r in found.items()} == {"a": 3, "b": 2, "c": 2, "d": 1, "E": 1, "e": 0}


def test_no_videos(spark):
    assert videos.video_scores(spark.createDataFrame([], "value string")).count() == 0


def test_scores_of_a_table(spark, tiny_dir):
    scores = [r.score for r in videos.video_rank(spark, tiny_dir).collect()]
    assert scores and abs(sum(scores) - 1) < 1e-6


def test_steps_send_no_table_through_the_driver(spark):
    scores = spark.range(3).selectExpr("string(id) video_id", "1L links_out", "1L links_in", "1 / 3D score")
    links = spark.range(3).selectExpr("string(id) video_id", "string((id + 1) % 3) to")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        videos.next_scores(scores, links, 0.05).explain()
    assert "Broadcast" not in plan.getvalue()
