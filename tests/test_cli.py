import os

from reelstat.__main__ import main
from reelstat.jobs import available_jobs


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"top_profit_per_year", "genre_top_raters", "ratings_stream_ingest"} <= set(jobs)
    assert len(jobs) >= 60


def test_run_writes_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "report")
    assert main(["run", "genre_rating_summary", "--data", sf_small, "--out", out, "--out-format", "csv"]) == 0
    assert spark.read.csv(out).count() > 0


def test_join_writes_json_lines(spark, scratch):
    left, right, out = (os.path.join(scratch, name) for name in ("left", "right", "joined"))
    spark.createDataFrame([("1,Drama",), ("2,Comedy",)], "value string").write.text(left)
    spark.createDataFrame([("7,1,4.5",), ("8,3,2.0",)], "value string").write.text(right)
    assert main(["join", left, "0", right, "1", "--out", out]) == 0
    assert [(r.key, r.left, r.right) for r in spark.read.json(out).collect()] == [("1", ["Drama"], ["7", "4.5"])]
