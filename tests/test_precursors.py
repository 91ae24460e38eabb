import datetime as dt

from plantline.operators import precursors as P
from plantline.plans import precursors as jobs
from tests.helpers import data_folder


def ts(h, m=0, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def test_worked_example(spark):
    events = spark.createDataFrame(
        [
            ("M1", ts(0), ts(0, 10), "jam"),
            ("M1", ts(2), ts(2, 5), "leak"),
            ("M1", ts(5), ts(5, 30), "jam"),
        ],
        "entity string, time timestamp, `end` timestamp, value string",
    )
    preds = spark.createDataFrame(
        [
            ("m1", ts(0, 10), "pre"),
            ("m1", ts(1, 0, 30), "pre"),
            ("m1", ts(2), "pre"),
            ("m1", ts(3), "normal"),
            ("M2", ts(1), "pre"),
        ],
        "entity string, time timestamp, value string",
    )
    rows = P.precursor_analysis(events, preds, bucket_micros=600_000_000).collect()
    got = sorted(((r.entity, r.pred_time, r.event_time, r.minutes_before, r.event) for r in rows), key=str)
    assert got == sorted(
        [
            ("M1", ts(0, 10), None, None, None),
            ("M1", ts(1, 0, 30), ts(2), 59.5, "leak"),
            ("M1", ts(2), ts(2), 0.0, "leak"),
            ("M1", None, ts(5), None, "jam"),
            ("M2", ts(1), None, None, None),
        ],
        key=str,
    )
    stats = P.lead_time_stats(P.precursor_analysis(events, preds)).collect()
    assert len(stats) == 4
    leak = [r for r in stats if r.event == "leak"][0]
    assert (leak.max_minutes_before, leak.min_minutes_before, leak.avg_minutes_before) == (59.5, 0.0, 29.75)


def test_bucket_width_does_not_change_result(spark):
    folder = data_folder("sf0.001")
    events = spark.read.parquet(f"{folder}/machine_events.parquet")
    preds = spark.read.parquet(f"{folder}/model_predictions.parquet")
    a = P.precursor_analysis(events, preds, bucket_micros=3_600_000_000)
    b = P.precursor_analysis(events, preds, bucket_micros=60_000_000)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_lead_time_by_entity_counts(spark):
    folder = data_folder("sf0.01")
    by = jobs.lead_time_by_entity(spark, folder).collect()
    detail = jobs.precursor_analysis(spark, folder).collect()
    matched = [r for r in detail if r.pred_time is not None and r.event_time is not None]
    lonely = [r for r in detail if r.event_time is None]
    assert sum(r.false_alarms for r in by) == len(lonely)
    assert sum(r.predictions for r in by) >= len(lonely)
    assert sum(r.intervals for r in by) >= sum(r.detected for r in by) > 0
    assert len(matched) > 0


def test_few_blocks_cover_exactly_the_range(spark):
    ranges = [(a, b) for a in range(-9, 12, 2) for b in range(a, 19, 3)] + [(0, 0), (19_000, 22_651), (-1, 0)]
    df = spark.createDataFrame(ranges, "a long, b long").select("a", "b", P.time_blocks("a", "b").alias("blocks"))
    for a, b, blocks in df.collect():
        covered = [i for n, k in blocks for i in range(k << n, (k + 1) << n)]
        assert sorted(covered) == list(range(a, b + 1))
        assert len(blocks) <= 2 * (b - a + 1).bit_length()


def test_warnings_in_an_interval_of_years(spark):
    # made-up events ten years apart
    day = dt.timedelta(days=1)
    events = spark.createDataFrame(
        [("m", ts(0), ts(1), "jam"), ("m", ts(0) + 3650 * day, ts(1) + 3650 * day, "leak")],
        "entity string, time timestamp, `end` timestamp, value string",
    )
    inside = [ts(1, 0, 1), ts(5) + 7 * day, ts(2) + 2048 * day, ts(0) + 3650 * day]
    outside = [ts(1), ts(0, 0, 1) + 3650 * day]
    preds = spark.createDataFrame([("M", t, "pre") for t in inside + outside], "entity string, time timestamp, value string")
    rows = P.precursor_analysis(events, preds).collect()
    assert sorted(r.pred_time for r in rows if r.event == "leak") == sorted(inside)
    assert sorted(r.pred_time for r in rows if r.event is None) == sorted(outside)
