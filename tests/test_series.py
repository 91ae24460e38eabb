"""Skew-safe series helpers agree with plain single-task computations."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from plantline.operators import gaps as G
from plantline.operators import series as S
from plantline.session import read_table
from tests.helpers import data_folder


def test_bucketed_previous_equals_plain_window(spark):
    r = read_table(spark, data_folder("sf0.01"), "sensor_readings").where(F.col("time").isNotNull())
    cols = ["entity", "source_file", "line_no", "time"]
    small = S.with_previous(r.select(*cols), ["entity"], "time", ["source_file", "line_no"], ["time"], rows_per_bucket=37)
    w = Window.partitionBy("entity").orderBy("time", "source_file", "line_no")
    plain = r.select(*cols, F.lag("time").over(w).alias("prev_time"), (F.row_number().over(w) > 1).alias("has_prev"))

    def key(df):
        return sorted(tuple(x) for x in df.select(*cols, "prev_time", "has_prev").collect())

    assert key(small) == key(plain)


def test_whole_table_as_one_series(spark):
    r = read_table(spark, data_folder("sf0.001"), "sensor_readings").where(F.col("time").isNotNull())
    a = G.time_deltas(r.select("entity", "source_file", "line_no", "time"), by=(), rows_per_bucket=25)
    w = Window.orderBy("time", "source_file", "line_no")
    b = r.select((F.col("time") - F.lag("time").over(w)) * 1000).collect()
    assert sorted(x[0] for x in a.select("delta_ns").collect() if x[0] is not None) == sorted(
        x[0] for x in b if x[0] is not None
    )


def lower_median(values):
    v = sorted(values)
    return v[(len(v) + 1) // 2 - 1]


def test_lower_median_is_exact(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        n = rnd.choice([1, 2, 3, 10, 500, 2001])
        for _ in range(n):
            rows.append((f"g{g}", rnd.choice([rnd.randint(0, 50), rnd.randint(0, 10**9)])))
    rows.append((None, 5))
    rows.append(("g0", None))
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: (r.n, r.median) for r in S.lower_median(df, ["k"], "v", accuracy=100).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        want[k] = (len(vals), lower_median(vals))
    assert got == want


def test_narrowed_brackets_give_the_same_median(spark):
    rnd = random.Random(11)
    rows = [("big", rnd.randint(0, 10_000)) for _ in range(3000)] + [("tiny", 4), ("tiny", 9)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.median for r in S.lower_median(df, ["k"], "v", accuracy=100, max_band=50, grid=20).collect()}
    assert got == {"big": lower_median([v for k, v in rows if k == "big"]), "tiny": 4}


def test_preceding_total(spark):
    rows = [("a", i, i % 7) for i in range(1, 60)] + [("b", i, 1) for i in range(0, 5)]
    df = spark.createDataFrame(rows, "f string, pos long, b long")
    out = {(r.f, r.pos): r.preceding for r in S.preceding_total(df, ["f"], ["pos"], "b", rows_per_bucket=8).collect()}
    for f, pos, _ in rows:
        assert out[(f, pos)] == sum(b for ff, p, b in rows if ff == f and p < pos)


def test_pieces_stay_even_with_wrong_and_equal_times(spark):
    # made-up times: one is far off, and a third are equal
    rows = [(0 if i % 3 else i, i) for i in range(20_000)] + [(10**15, -1)]
    df = spark.createDataFrame(rows, "time long, line_no long").repartition(7)
    sizes = [r["count"] for r in S.in_pieces(df, ["time", "line_no"], 1000).groupBy("_bucket").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) <= 2000
