"""Column selection, derived columns, filters, sources and the text writer."""

import os

import pytest
from pyspark.sql import functions as F

from plantline.operators import columns as K
from plantline.sources import files as SF


@pytest.fixture()
def base(spark):
    return spark.createDataFrame(
        [("a", 1, 1.5), ("b", 2, None)], "String1 string, Int1 int, Double1 double"
    )


def test_select_by_name_and_position(base):
    assert K.select_columns(base, ["int1", 0]).columns == ["Int1", "String1"]
    assert K.select_columns(base, ["nope"], missing="null").collect()[0][0] is None
    with pytest.raises(ValueError):
        K.select_columns(base, ["nope"])
    with pytest.raises(ValueError):
        K.select_columns(base, [-1])


def test_derived_columns(base):
    out = K.add_derived_columns(base, {"Entity_Signal": F.concat("String1", F.lit("_x"))})
    assert out.columns[-1] == "Entity_Signal"
    again = K.add_derived_columns(out, {"Entity_Signal": F.lit("y")}, source=base.columns)
    assert again.columns == out.columns and again.collect()[0].Entity_Signal == "y"
    with pytest.raises(ValueError):
        K.add_derived_columns(base, {"double1": F.lit(1)})
    with pytest.raises(ValueError):
        K.add_derived_columns(base, {"": F.lit(1)})


def test_filters_and_report(spark, base):
    assert K.keep_signals(base, "String1", ["a", "A"]).count() == 1
    assert K.filter_label(base, "String1", "B", ignore_case=True).count() == 1
    assert K.filter_label(base, "String1", "B").count() == 0
    assert K.filter_after(base, "Int1", 1).count() == 1
    rep = K.ordered_report(base, ["Double1"], n=1).collect()
    assert rep[0].Double1 is None


def test_union_of_files_checks_headers(spark):
    lines = spark.createDataFrame(
        [("f1", 0, "a,b"), ("f1", 1, "1,2"), ("f2", 0, "﻿a,b"), ("f2", 1, "3,4")],
        "file_path string, line_no long, line string",
    )
    assert [r.line for r in SF.union_files(lines).collect()] == ["1,2", "3,4"]
    bad = lines.union(spark.createDataFrame([("f3", 0, "b,a")], lines.schema))
    with pytest.raises(ValueError, match="f3"):
        SF.union_files(bad)
    with pytest.raises(ValueError):
        SF.union_frames([("x", lines), ("y", lines.select("line"))])


def test_number_rows_and_parquet_scan(spark, scratch_dir):
    df = spark.createDataFrame([("m", 3), ("m", 1), ("n", 2)], "e string, t int")
    got = sorted(tuple(r) for r in K.number_rows(df, ["e"], ["t"]).collect())
    assert got == [("m", 1, 1), ("m", 3, 2), ("n", 2, 1)]
    path = os.path.join(scratch_dir, "p")
    df.write.parquet(path)
    assert SF.scan_parquet(spark, path).where(F.col("t") > 1).count() == 2
