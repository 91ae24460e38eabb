"""Raw cells keep their text unless their column is numeric."""

import os

import pytest

from plantline.functions.cells import split_quoted
from plantline.sources.delimited import scan_delimited

HEADER = '"VarName";"TimeString";"VarValue";"Validity";"Time_ms"'


def split(spark, lines, **dialect):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    return [r[0] for r in df.orderBy("i").select(split_quoted("line", **dialect)).collect()]


def test_signal_named_like_a_number_keeps_its_name(spark):
    lines = [("a.csv", 0, HEADER), ("a.csv", 1, '"12";"05.09.2023 10:00:00";3;1;4,5')]
    row = scan_delimited(spark.createDataFrame(lines, "file_path string, line_no long, line string")).first()
    assert (row["VarName"], row["VarValue"], row["Time_ms"]) == ("12", 3.0, 4.5)


def test_quoted_fields_split_by_parity(spark):
    # made-up lines; the last two have an odd number of quotes
    got = split(spark, ['"a;b";c;;"d""e";', "", ";", 'x"y;z"w;1', 'a;"b;c', 'a";b;c'])
    assert got == [["a;b", "c", "", 'd"e', ""], [""], ["", ""], ['x"y;z"w', "1"], ['a;"b', "c"], ['a"', "b", "c"]]
    assert split(spark, ["a|b|"], sep="|") == [["a", "b", ""]]


def test_line_of_many_quoted_fields(spark):
    (fields,) = split(spark, [";".join(f'"field {i}"' for i in range(20_000))])
    assert len(fields) == 20_000 and fields[-1] == "field 19999"


@pytest.mark.parametrize("quote", ["'", '"'])
def test_other_quotes(spark, quote):
    assert split(spark, [f"{quote}a,b{quote},c"], sep=",", quote=quote) == [["a,b", "c"]]
