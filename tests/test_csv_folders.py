"""Made-up CSV files of several layouts, and signals around made-up events."""

import datetime as dt
import os

import pytest

from plantline.plans import csv_folders, plant_series

FILES = [("a", ";", True), ("b", ",", False), ("c", ",", True), ("d", ",", True), ("e", ",", True)]
LINES = {
    "a": ['﻿"when";value;"note;s";n', "2023-09-01T10:00:00Z;1.5;x;7", "2023-09-01T11:00:00Z;2;;70000", "short;1", "bad;2;y;8"],
    "b": ["1.5,true", "2,false", ",maybe"],
    "c": ["only,header"],
    "d": ["same,SAME", "1,2"],
}


def test_files_load_with_inferred_types(spark, scratch_dir):
    spark.createDataFrame(FILES, "file_path string, separator string, has_header boolean").write.parquet(
        os.path.join(scratch_dir, "csv_files.parquet")
    )
    rows = [(f, i, line) for f, lines in LINES.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_path string, line_no long, line string").write.parquet(
        os.path.join(scratch_dir, "csv_file_lines.parquet")
    )
    report = {r["file_path"]: tuple(r)[1:] for r in csv_folders.csv_folder_report(spark, scratch_dir).collect()}
    assert report == {
        "a": ("loaded", 4, 2, 2), "b": ("loaded", 2, 2, 1), "c": ("header_only", 2, 0, 0),
        "d": ("bad_header", 2, 0, 1), "e": ("empty", 0, 0, 0),
    }
    cells = {(r["file_path"], r["line_no"], r["column"]): r for r in csv_folders.load_csv_folder(spark, scratch_dir).collect()}
    assert len(cells) == 12
    assert cells["a", 2, "n"]["int_value"] == 70000 and cells["a", 2, "n"]["type"] == "int"
    assert tuple(cells["a", 2, "note;s"])[4:] == ("string", None, None, None, None, None)
    assert cells["b", 1, "Column_1"]["num_value"] == 2.0 and cells["b", 0, "Column_2"]["bool_value"] is True
    reasons = {(r["file_path"], r["line_no"]): r["reason"] for r in csv_folders.rejected_csv_lines(spark, scratch_dir).collect()}
    assert reasons == {("a", 3): "field_count", ("a", 4): "bad_value", ("b", 2): "bad_value", ("d", 1): "bad_header"}
    kinds = {(f, c): r["type"] for (f, _, c), r in cells.items()}
    assert kinds["a", "value"] == kinds["b", "Column_1"] == "float"  # whole numbers beside decimals


def test_files_of_a_folder_are_joined(spark, scratch_dir):
    # made-up folders; the first file in path order has an unusable header
    made = {
        ("x/0.csv", ",", True): ["A,a", "9,9"],
        ("x/1.csv", ";", True): ['\ufeffA;"b,c"', '1;"p;q"', "2", "3;", 'x"y;4'],
        ("x/2.csv", ",", False): ["5,6", "7,8,9"],
        ("x/3.csv", ",", True): ['A,"B,c"', "1,1"],
        ("x/4.csv", ",", True): [],
        ("x/5.csv", ",", True): ['A,"b,c"'],
        ("x/y/1.csv", ",", False): ["no,header"],
    }
    files = spark.createDataFrame(list(made), "file_path string, separator string, has_header boolean")
    rows = [(f, i, line) for (f, _, _), lines in made.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    joined = csv_folders.run_join_job(lines, files, ["B,C", "none"], scratch_dir)
    assert joined.rows.columns == ["folder", "position", "file_path", "line_no", "b,c", "none"]
    assert sorted(map(tuple, joined.rows.collect())) == [
        ("x", 1, "x/1.csv", 1, "p;q", None), ("x", 2, "x/1.csv", 3, None, None),
        ("x", 3, "x/1.csv", 4, "4", None), ("x", 4, "x/2.csv", 0, "6", None),
    ]
    assert [(r.file_path, r.names, r.header) for r in joined.other_headers.where("file_path <> 'x/0.csv'").collect()] == [
        ("x/3.csv", ["A", "B,c"], ["A", "b,c"])
    ]
    assert {(r.file_path, r.line_no) for r in joined.rejected.collect()} == {("x/1.csv", 2), ("x/2.csv", 1)}
    written = [r[0] for r in spark.read.text(f"{scratch_dir}/folders").collect()]
    assert written == ['A,"b,c"', "1,p;q", "3,", '"x""y",4', "5,6"]
    with pytest.raises(ValueError, match="clash"):
        csv_folders.join_files(lines, files, ["FOLDER"])


def test_signals_before_events(spark, scratch_dir):
    hour = 3_600_000_000
    noon = int(dt.datetime(2023, 9, 1, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    readings = [(noon - h * hour, "temp", "M1", float(h), 1, "f", h) for h in range(-2, 9)]
    spark.createDataFrame(
        readings, "time long, signal string, entity string, value double, batch long, source_file string, line_no long"
    ).write.parquet(os.path.join(scratch_dir, "sensor_readings.parquet"))
    spark.createDataFrame([("m1", noon, "stop"), ("M1", noon, "stop")], "entity string, at long, value string").selectExpr(
        "entity", "timestamp_micros(at) time", "value"
    ).write.parquet(os.path.join(scratch_dir, "machine_events.parquet"))
    (row,) = plant_series.signals_before_events(spark, scratch_dir).collect()
    assert tuple(row) == ("stop", "temp", 1, 6, 3.5, 3.0)
