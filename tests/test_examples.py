"""Small worked examples of the cleaning functions and table operators."""

import datetime as dt

import pytest

from plantline.functions import cells as C
from plantline.operators import gaps as G
from plantline.operators import mapping as M
from plantline.operators import readings as R
from plantline.plans import plc_logs, tag_files
from plantline.sources import delimited as D
from plantline.sources import lines as L


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_decimal_comma_numbers(spark):
    df = one_col(spark, ["12,5", "-3", "1,5E+02", "1E+05", "abc", " 1", None, "3."])
    got = [r[0] for r in df.select(C.decimal_comma_number("c")).collect()]
    assert got == [12.5, -3.0, 150.0, 100000.0, None, None, None, None]


def test_day_first_paris_times(spark):
    df = one_col(spark, ["27.10.2019 02:30:00", "31.03.2019 02:30:00", "31.09.2023 10:00:00", "1.10.2023 10:00:00"])
    got = [r[0] for r in df.select(C.parse_day_first_time("c")).collect()]
    assert got == [dt.datetime(2019, 10, 27, 0, 30), dt.datetime(2019, 3, 31, 1, 30), None, None]


def test_month_first_amsterdam_times(spark):
    df = one_col(spark, ["10/15/2023 7:09:30", "1/5/2023 17:09:30", "time", "13/1/2023 1:00:00"])
    got = [r[0] for r in df.select(C.parse_month_first_time("c")).collect()]
    assert got == [dt.datetime(2023, 10, 15, 5, 9, 30), dt.datetime(2023, 1, 5, 16, 9, 30), None, None]


def test_replace_pairs_apply_in_order(spark):
    df = one_col(spark, ["ab", "x.y"])
    got = [r[0] for r in df.select(C.replace_literals("c", [("a", "b"), ("b", "c"), (".", "|")])).collect()]
    assert got == ["cc", "x|y"]


def test_entity_name_normalisation(spark):
    df = one_col(spark, ["DRYER/COOLER 2", "granulator 1"])
    got = df.select(C.capitalize_first("c"), C.path_safe_name("c")).collect()
    assert [tuple(r) for r in got] == [("Dryer/cooler 2", "dryer_cooler 2"), ("Granulator 1", "granulator 1")]


def test_strip_quotes(spark):
    df = one_col(spark, ['""1.5""', '"a "b""', "x"])
    got = df.select(C.strip_quotes("c"), C.strip_quotes("c", once=True)).collect()
    assert [tuple(r) for r in got] == [("1.5", '"1.5"'), ('a "b', 'a "b"'), ("x", "x")]


def test_nullify_tokens(spark):
    df = one_col(spark, ["null", "", "NULL", " null", "1"])
    assert [r[0] for r in df.select(C.nullify_tokens("c")).collect()] == [None, None, "NULL", " null", "1"]


def test_quote_aware_split(spark):
    df = one_col(spark, ['"a;b";"2";3', "", 'x;;"q""r"'])
    got = [r[0] for r in df.select(C.split_quoted("c", ";", '"')).collect()]
    assert got == [["a;b", "2", "3"], [""], ["x", "", 'q"r']]


def test_tag_from_file_name(spark):
    df = one_col(spark, ["a/X_SOL_AN_Flow_Values.csv", "b/FIC-101.PV.csv", "c/X_SOL_AN_Bad.csv", "plain"])
    got = [r[0] for r in df.select(tag_files.tag_from_name("c")).collect()]
    assert got == ["Flow", "FIC-101.PV", None, "plain"]


def test_numeric_readings_only(spark):
    # made-up export lines for the test
    lines = spark.createDataFrame(
        [("t/T1.csv", 0, "timestamp,value"), ("t/T1.csv", 1, '2023-01-01T00:00:00Z,"1.5"'),
         ("t/T1.csv", 2, "2023-01-01T00:01:00Z,Bad"), ("t/T1.csv", 3, "2023-01-01T00:02:00Z,"),
         ("t/T1.csv", 4, "nonsense,2")],
        "file_path string, line_no long, line string",
    )
    got = [(r.line_no, r.value) for r in tag_files.readings(lines).collect()]
    assert got == [(1, 1.5)]


def test_entity_lookup_from_file_names(spark):
    emap = spark.createDataFrame(
        [("Line_Temp", "OVEN/a", 1), ("LINE_TEMP", "oven/B", 0)], "fichier string, plc string, line_no long"
    )
    lookup = M.build_entity_map(emap)
    files = one_col(spark, ["LINE_temp_0.csv", "other_0.csv", "nounderscore.csv"]).withColumnRenamed("c", "filename")
    got = [r.entity for r in M.attach_entity(files, lookup).orderBy("filename").collect()]
    assert got == ["Oven/a", None, None]


def test_shared_tag_gives_a_row_per_mapping(spark):
    smap = spark.createDataFrame(
        [("e1", "s1", "t1"), ("e2", "s2", "t1"), ("e1", "s1", "t1")], "entity string, signal string, tag string"
    )
    r = spark.createDataFrame([("t1", 1.0), ("t2", 2.0)], "tag string, value double")
    got = sorted((x.entity, x.signal) for x in M.attach_entity_signal(r, smap).collect())
    assert got == [("e1", "s1"), ("e2", "s2")]
    dup = M.validate_signal_map(smap).collect()
    assert [(d.entity, d.tag, d.rows, d.signals) for d in dup] == [("e1", "t1", 2, ["s1"])]
    with pytest.raises(ValueError):
        M.validate_signal_map(smap, strict=True)
    with pytest.raises(ValueError):
        M.validate_signal_map(smap.withColumnRenamed("tag", "tags"))


def readings_frame(spark, rows):
    return spark.createDataFrame(
        rows, "time long, signal string, entity string, value double, batch long, source_file string, line_no long"
    )


def test_gap_of_the_worked_example(spark):
    secs = [0, 1, 2, 3, 13, 14, 23]
    r = readings_frame(spark, [(s * 1_000_000, "x", "m", 1.0, 1, "f", i) for i, s in enumerate(secs)])
    d = G.time_deltas(r)
    gaps = G.find_gaps(d, G.gap_threshold(d)).collect()
    assert [(g.time, g.threshold_ns) for g in gaps] == [(13_000_000, 10_000_000_000)]


def test_replication_wraps_once(spark):
    r = readings_frame(spark, [(t, "x", "m", 1.0, 1, "f", i) for i, t in enumerate([100, 110, 120, 130])])
    out = R.replicate_entity(r, ["c1", "c2", "c3"], shift_micros=15).collect()
    got = {}
    for row in sorted(out, key=lambda x: (x.entity, x.line_no)):
        got.setdefault(row.entity, []).append(row.time)
    assert got == {"c1": [115, 125, 105, 115], "c2": [130, 110, 120, 130], "c3": [115, 125, 135, 145]}


def test_pivot_takes_first_value_in_file_order(spark):
    r = readings_frame(spark, [(1, "temp_zone1", "m", None, 1, "f", 1), (1, "temp_zone1", "m", 2.0, 1, "f", 2),
                               (1, "other", "m", 9.0, 1, "f", 3), (2, None, "m", 9.0, 1, "f", 4)])
    got = {r.time: r.temp_zone1 for r in R.pivot_signals(r).collect()}
    assert got == {1: None, 2: None}


def test_dedup_is_idempotent_and_keeps_first(spark):
    r = readings_frame(spark, [(1, "s", "m", 5.0, 1, "f", 2), (1, "s", "m", 6.0, 1, "f", 1),
                               (None, None, "m", 1.0, 1, "f", 3), (None, None, "m", 2.0, 1, "f", 4)])
    once = R.deduplicate_readings(r)
    twice = R.deduplicate_readings(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert sorted((x.value, x.line_no) for x in once.collect()) == [(1.0, 3), (6.0, 1)]
    rep = R.duplicate_report(r).collect()[0]
    assert (rep.rows_before, rep.rows_after) == (4, 2)


def test_coverage_uses_file_order(spark):
    # made-up PLC log lines for the test
    lines = spark.createDataFrame(
        [("x/Htc/Htc_a_1.csv", 0, '"VarName";"TimeString";"VarValue";"Validity";"Time_ms"'),
         ("x/Htc/Htc_a_1.csv", 1, '"s";"01.10.2023 10:00:00";1,5;1;2'),
         ("x/Htc/Htc_a_1.csv", 2, '"s";"01.10.2023 12:00:00";2;1;2'),
         ("x/Htc/Htc_a_1.csv", 3, '"s";"01.10.2023 11:00:00";3;1;2'),
         ("x/Htc/Htc_a_1.csv", 4, '"$RT_OFF$";"01.10.2023 11:00:00";0;1;2'),
         ("x/Htc/Htc_a_1.csv", 5, '"s";"01.10.2023 11:00:00";#Error;1;2'),
         ("x/Htc/Htc_a_1.csv", 6, ""),
         ("x/Htc/nomap_1.csv", 0, '"VarName";"TimeString";"VarValue";"Validity";"Time_ms"'),
         ("x/Htc/nomap_1.csv", 1, '"s";"01.10.2023 11:00:00";1;1;2')],
        "file_path string, line_no long, line string",
    )
    emap = spark.createDataFrame([("Htc_a", "M1", 1)], "fichier string, plc string, line_no long")
    res = plc_logs.ingest(lines, M.build_entity_map(emap))
    cov = plc_logs.signal_coverage(res.rows).collect()
    assert [(c.signal, c.start, c.end, c["count"]) for c in cov] == [
        ("s", dt.datetime(2023, 10, 1, 8), dt.datetime(2023, 10, 1, 9), 3)
    ]
    reasons = sorted((r.line_no, r.reason) for r in res.rejected.collect())
    assert reasons == [(1, "unmapped_file"), (5, "bad_value"), (6, "field_count")]
    statuses = res.classified.groupBy("status").count().collect()
    assert sum(s["count"] for s in statuses) == 7


def test_quarantine_by_width(spark):
    dialect = D.Dialect(sep=",", header=False, header_names=("a", "b", "c"))
    lines = spark.createDataFrame(
        [("f", i, t) for i, t in enumerate(["1,2,3", "4,5", "6,7,8,9", "", "x,1,2"])],
        "file_path string, line_no long, line string",
    )
    good, bad = D.quarantine(lines, {"a": "int", "b": "int", "c": "int"}, dialect)
    assert [tuple(r) for r in good.collect()] == [("f", 0, 1, 2, 3)]
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [
        (1, "field_count"), (2, "field_count"), (3, "field_count"), (4, "bad_value")
    ]


def test_type_inference_of_the_five_row_file(spark):
    text = [
        "double,string,datetime,long,short",
        "-10,text1,1959-01-01T00:00:00.0Z,,1",
        "1,text2,1959-01-20T08:00:00Z,3,0",
        "2.945,,1959-01-31T00:00:00.0Z,4,-2",
        "3,text3,,-10,-1",
        ",31days,2019-08-01T23:59:35Z,-1234,",
    ]
    lines = spark.createDataFrame([("h.csv", i, t) for i, t in enumerate(text)], "file_path string, line_no long, line string")
    dialect = D.Dialect(sep=",", header=True, time_format="yyyy-MM-dd'T'HH:mm:ss[.S]X", zone="UTC")
    got = {r.column: r.type for r in D.infer_column_types(lines, dialect).collect()}
    # integers leave a float column as it is; else the widest integer type wins
    assert got == {"double": "float", "string": "string", "datetime": "timestamp", "long": "smallint", "short": "smallint"}


def test_read_lines_numbers_every_file(spark, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/tree/Htc", exist_ok=True)
    with open(f"{scratch_dir}/tree/Htc/a_1.csv", "w") as f:
        f.write("h\n1\n\n3\n")
    with open(f"{scratch_dir}/tree/Htc/b+c_2.csv", "w") as f:
        f.write("h\nx\n")
    got = sorted((r.file_path.split("/")[-1], r.line_no, r.line) for r in L.read_lines(spark, f"{scratch_dir}/tree").collect())
    assert got == [("a_1.csv", 0, "h"), ("a_1.csv", 1, "1"), ("a_1.csv", 2, ""), ("a_1.csv", 3, "3"),
                   ("b+c_2.csv", 0, "h"), ("b+c_2.csv", 1, "x")]


def test_fill_gaps_interpolates_inside_gaps(spark):
    secs = [0, 1, 2, 3, 13, 14]
    vals = [0.0, 1.0, 2.0, 3.0, 13.0, 14.0]
    r = readings_frame(spark, [(s * 1_000_000, "x", "m", v, 1, "f", i) for i, (s, v) in enumerate(zip(secs, vals))])
    out = sorted((row.time, row.value, row.filled) for row in G.fill_gaps(r).collect())
    stand_ins = [(t, v) for t, v, filled in out if filled]
    assert [t for t, _ in stand_ins] == [s * 1_000_000 for s in range(4, 13)]
    assert all(abs(v - t / 1_000_000) < 1e-9 for t, v in stand_ins)
    assert sum(1 for *_, filled in out if not filled) == len(secs)


def test_a_long_gap_is_filled_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(G, "STAND_INS_AT_ONCE", 7)
    secs = [*range(12), 112]
    r = readings_frame(spark, [(s * 1_000_000, "x", "m", float(s), 1, "f", i) for i, s in enumerate(secs)])
    out = sorted((row.time, row.value) for row in G.fill_gaps(r).collect() if row.filled)
    assert [t for t, _ in out] == [s * 1_000_000 for s in range(12, 112)]
    assert all(abs(v - t / 1_000_000) < 1e-9 for t, v in out)


def test_machines_are_summed_up_without_sorting(spark):
    # made-up rows: file order is not time order, one line has no number, one row no time
    rows = [
        (5, "x", "m", 1.0, 1, "b", 1), (9, "x", "m", 1.0, 1, "a", 2), (None, "x", "m", 1.0, 1, "a", 1),
        (3, "x", "m", 1.0, 1, "b", 10), (7, "x", "n", 1.0, 1, "a", None), (8, "x", "n", 1.0, 1, "a", 3),
        (None, "x", "o", 1.0, 1, "c", 1),
    ]
    r = readings_frame(spark, rows)
    stats = R.entity_stats(r)
    assert sorted(tuple(x) for x in stats.collect()) == [("m", 4, 9, 3), ("n", 2, 7, 8), ("o", 1, None, None)]
    assert tuple(R.busiest_entity(r).first()) == ("m", 4)
    # only the sums per file, the second of two pairs of aggregations, compare names
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan.splitlines()[-3] + plan.splitlines()[-2]


def test_scores_follow_the_counts(spark):
    from plantline.plans import precursors as jobs
    from tests.helpers import data_folder

    folder = data_folder("sf0.01")
    counts = {r.entity: r for r in jobs.lead_time_by_entity(spark, folder).collect()}
    scores = {r.entity: r for r in jobs.prediction_event_scores(spark, folder).collect()}
    assert set(scores) == set(counts) | {None}
    for e, c in counts.items():
        s = scores[e]
        if c.predictions:
            assert abs(s.precision - (c.predictions - c.false_alarms) / c.predictions) < 1e-12
        if c.intervals:
            assert abs(s.recall - c.detected / c.intervals) < 1e-12
    total = scores[None]
    assert total.predictions == sum(c.predictions for c in counts.values())


def test_read_lines_across_many_splits(spark, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/big", exist_ok=True)
    text = [f"line {i:05d}" for i in range(20000)]
    with open(f"{scratch_dir}/big/a.csv", "w") as f:
        f.write("\n".join(text) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = L.read_lines(spark, f"{scratch_dir}/big")
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(text))
