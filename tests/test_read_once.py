"""Incremental jobs read each batch a fixed, small number of times."""

from plantline.functions.cells import split_quoted
from plantline.streaming import  readings


def counted(spark, df):
    """The same rows, and a counter of how many were read in all."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_lines_split_alike_with_and_without_quoted_separators(spark):
    # made-up lines with separators inside quotes and doubled quotes
    lines = {'"a";b;': ["a", "b", ""], '"a;b";c': ["a;b", "c"], '"q""r";1': ['q"r', "1"], "": [""]}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.line: r.fields for r in df.select("line", split_quoted("line").alias("fields")).collect()}
    assert got == lines
