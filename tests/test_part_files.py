"""Written part files of sources whose paths look alike."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plantline.functions.cells import plain_number_text
from plantline.plans.part_files import write_and_read_parts, write_split_parts
from plantline.session import read_table


def test_parts_hold_the_sources_lines(spark, scratch_dir):
    # made-up files: a mark before the header, outer spaces, blank lines, and no data at all
    made = {
        "x/a.csv": ["\ufeffname;v", *(f" line {i} é " if i % 5 else "" for i in range(200))],
        "only_header.csv": ["name;v"],
    }
    rows = [(path, i, line) for path, lines in made.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string").repartition(3)
    got = write_and_read_parts(lines, os.path.join(scratch_dir, "parts"), max_bytes=300).collect()
    for path, own in made.items():
        parts = defaultdict(dict)
        for r in got:
            if r.source == path:
                parts[r.part][r.position] = r.line
        whole = {n: [p[i] for i in range(len(p))] for n, p in sorted(parts.items())}
        assert list(whole) == list(range(1, len(whole) + 1)) and all(p[0] == "name;v" for p in whole.values())
        assert [line for p in whole.values() for line in p[1:]] == own[1:]
        mark = 3 if own[0][0] == "\ufeff" else 0
        sizes = {r.part: r.part_bytes for r in got if r.source == path}
        assert sizes == {n: mark + sum(len(line.encode()) + 1 for line in p) for n, p in whole.items()}


def test_numbers_in_plain_notation(spark):
    values = {78.0: "78.0", -1.5e-7: "-0.00000015", 1e20: "100000000000000000000.0", 123456789.25: "123456789.25",
              2e-3: "0.002", 0.0: "0.0", -12345678.0: "-12345678.0", 5e-4: "0.0005"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r[0]: r[1] for r in df.select("v", plain_number_text(F.col("v"))).collect()} == values
