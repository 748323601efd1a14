"""Event flags on line-item tables built here, including exact copies and one
event holding most of the lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators.events import (any_line, distinct_values, every_line, first_line, flag_lines, nulls_last,
                                      with_line_id)
from blotter.operators.linkage import best_per_event


def _lines(spark):
    # Event "hot" holds 2,000 exact copies of its best line plus other lines.
    hot = [("hot", 1, 5, "X")] * 2000 + [("hot", 2, 3, None), ("hot", 3, 3, "Y"), ("hot", 4, None, "Y")]
    small = [("a", 10, 2, "X"), ("a", 11, 1, "X"), ("b", 20, None, None), ("b", 21, None, "Z")]
    return spark.createDataFrame(hot + small, "event string, row_no int, rank int, value string")


def test_first_line_marks_exactly_one_line(spark):
    df = with_line_id(_lines(spark))
    out = flag_lines(df, "event", first_line([nulls_last("rank"), F.col("rank"), F.col("row_no")], "first"))
    got = {(r["event"], r["row_no"]): r["n"] for r in
           out.filter("first = 1").groupBy("event", "row_no").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {("hot", 2): 1, ("a", 11): 1, ("b", 20): 1}
    assert out.count() == df.count()


def test_first_line_skips_events_with_a_null(spark):
    df = with_line_id(_lines(spark))
    out = flag_lines(df, "event", first_line([F.col("rank"), F.col("row_no")], "first", skip_event_if_null="rank"))
    marked = sorted((r["event"], r["row_no"]) for r in out.filter("first = 1").collect())
    assert marked == [("a", 11)]


def test_copies_of_the_best_line_mark_one_copy(spark):
    df = with_line_id(_lines(spark).filter("row_no = 1"))
    out = flag_lines(df, "event", first_line([F.col("rank"), F.col("row_no")], "first"))
    assert out.filter("first = 1").count() == 1 and out.count() == 2000


def test_any_all_and_distinct_counts(spark):
    df = _lines(spark)
    is_y = F.col("value") == "Y"
    out = flag_lines(df, "event", any_line(is_y, "any_y"), every_line(is_y, "all_y"), distinct_values("value", "n_values"))
    got = {r["event"]: (r["any_y"], r["all_y"], r["n_values"]) for r in out.collect()}
    assert got == {"hot": (1, 0, 3), "a": (0, 0, 1), "b": (0, 0, 2)}


def test_best_per_event_takes_smallest_key(spark):
    pairs = spark.createDataFrame(
        [("e", "s1", 50.0, 10.0), ("e", "s2", 20.0, 5.0), ("e", "s3", 20.0, 30.0), ("f", "s4", 1.0, 1.0)],
        "event_id string, stop_id string, dist_m double, minutes_before double")
    best = best_per_event(pairs, "event_id", [F.col("dist_m"), -F.col("minutes_before"), F.col("stop_id")])
    assert sorted((r["event_id"], r["stop_id"]) for r in best.collect()) == [("e", "s3"), ("f", "s4")]
    assert set(best.columns) == set(pairs.columns)


def test_exact_median_with_one_group_holding_most_rows(spark):
    import random
    import statistics

    from blotter.operators.stats import exact_median

    rng = random.Random(7)
    rows = [("big", rng.random() * 100) for _ in range(5001)] + [("big", 50.0)] * 300
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", 4.0), ("nulls", None), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    want = {g: statistics.median([v for k, v in rows if k == g and v is not None]) for g in ("big", "even", "one")}
    assert set(got) == set(want)
    for g, v in want.items():
        assert abs(got[g] - v) < 1e-12


