"""The distributed global row number against Python sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from salesforge.operators.ranking import global_row_number


def test_global_row_number_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(f"k{i:05d}", rng.choice([None, 1.5, 2.0, 3.25, rng.random()])) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, score double").repartition(13)
    order = [F.col("score").desc_nulls_last(), F.col("key").asc()]
    got = {r.key: r.rank for r in global_row_number(df, order, "rank").collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(expected)}


def test_global_row_number_of_empty_input(spark):
    df = spark.createDataFrame([], "key string")
    assert global_row_number(df, [F.col("key")]).count() == 0


def test_lag_by_position_matches_window_lag(spark):
    from pyspark.sql import Window

    from salesforge.operators.ranking import lag_by_position

    rng = random.Random(3)
    # Made-up rows: one hot key, a NULL key group, repeated identical rows.
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.randint(1, 12), f"r{i:04d}", rng.random()) for i in range(800)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "k string, m int, rid string, v double").repartition(9)
    order = [F.col("m").asc(), F.col("rid").asc()]
    got = sorted(lag_by_position(df, ["k"], order, "v", "prev").collect(), key=lambda r: (str(r.k), r.m, r.rid, r.prev or -1))
    w = Window.partitionBy("k").orderBy("m", "rid")
    want = sorted(df.withColumn("prev", F.lag("v").over(w)).collect(), key=lambda r: (str(r.k), r.m, r.rid, r.prev or -1))
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_lag_of_hot_keys_matches_window(spark):
    from pyspark.sql import Window

    from salesforge.operators.ranking import lag_by_position

    rng = random.Random(11)
    # Made-up rows where "hot" and the NULL key each hold far more than 5%.
    rows = [(rng.choice(["hot"] * 6 + [None] * 3 + [f"k{j}" for j in range(30)]), rng.randint(1, 24), f"r{i:04d}", float(i)) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, m int, rid string, v double").repartition(6)
    order = [F.col("m").asc(), F.col("rid").asc()]
    got = {r.rid: r.prev for r in lag_by_position(df, ["k"], order, "v", "prev").collect()}
    w = Window.partitionBy("k").orderBy("m", "rid")
    want = {r.rid: r.prev for r in df.withColumn("prev", F.lag("v").over(w)).collect()}
    assert got == want
