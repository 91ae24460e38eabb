"""Trees of made-up PLC exports with different columns."""

import csv
import datetime as dt
import glob
import os

import pytest

from plantline.plans import plc_trees
from plantline.session import read_table
from plantline.sources.lines import read_tree
from tests.helpers import data_folder, duckdb_rows

FILES = {
    "s/run1/Htc/Htc_Oven_1.csv": [
        '\ufeff"Remark";"VarName";"Extra";"TimeString";"VarValue"',
        '"a, ""b""";"12";"12";"31.03.2024 02:30:00";1,5',
        '"short";"x"', "", '"late";"$RT_OFF$";;"01.04.2024 00:00:00";',
        '"r";"p;q";"E";"29.10.2023 02:15:00";3', '"r";"x";"e";"31.02.2024 00:00:00";3', '"r";"x";"e";"01.03.2024 00:00:00";n/a',
    ],
    "s/run1/Htc/htc_oven_2.csv": ['"VARVALUE";"TIMESTRING";"VARNAME";"UNIT"', '7;"01.09.2023 10:00:00";"12";"12"'],
    "s/run2/Htc/Htc_Other_3.csv": ['"VarName";"TimeString";"VarValue"', '"x";"01.09.2023 10:00:00";1'],
    "s/run2/Alarms/Htc_Oven_4.csv.old": ["ignored"],
    "s/run2/htc/htc-oven.csv": ['"VarName"', '"x"'],
}


@pytest.fixture()
def tree(scratch_dir):
    for path, lines in FILES.items():
        path = os.path.join(scratch_dir, "tree+1", path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.writelines(line + "\n" for line in lines)
    return os.path.join(scratch_dir, "tree+1")


def test_tree_job(spark, tree, scratch_dir):
    emap = spark.createDataFrame([("Htc_Oven", "OVEN/1", 1)], "fichier string, plc string, line_no long")
    out = os.path.join(scratch_dir, "out")
    rows = plc_trees.run_tree_job(spark, tree, emap, out)
    assert rows.columns == ["file_path", "line_no", *plc_trees.KNOWN_COLUMNS, "Extra", "Entity_Signal", "Entity"]
    got = {(r.file_path[-5], r.line_no): r for r in rows.collect()}
    assert set(got) == {("1", 1), ("1", 5), ("2", 1)}
    first, second, other = got["1", 1], got["1", 5], got["2", 1]
    assert (first.VarName, first.Extra, first.Remark, first.VarValue, first.Unit) == ("12", "12", 'a, ""b""'.replace('""', '"'), 1.5, None)
    assert first.TimeString == dt.datetime(2024, 3, 31, 1, 30) and second.TimeString == dt.datetime(2023, 10, 29, 0, 15)
    assert (second.VarName, second.Entity_Signal, other.Unit, other.Entity) == ("p;q", "Oven/1_p;q", "12", "Oven/1")
    rejected = {(r.file_path[-5], int(r.line_no)): r.reason for r in spark.read.option("header", True).csv(f"{out}/rejected").collect()}
    assert rejected == {("1", 2): "field_count", ("1", 3): "field_count", ("1", 6): "bad_time", ("1", 7): "bad_value", ("3", 1): "unmapped_file"}
    written = {}
    for path in glob.glob(f"{out}/rows/machine=Oven_1/export=run1/file=*/part-*"):
        with open(path, encoding="utf-8", newline="") as f:
            written[os.path.basename(os.path.dirname(path))[5:16].lower()] = list(csv.reader(f))
    assert written == {
        "htc_oven_1.": [["Remark", "VarName", "Extra", "TimeString", "VarValue", "Entity_Signal", "Entity"],
                        ['a, "b"', "12", "12", "2024-03-31T01:30:00Z", "1.5", "Oven/1_12", "Oven/1"],
                        ["r", "p;q", "E", "2023-10-29T00:15:00Z", "3.0", "Oven/1_p;q", "Oven/1"]],
        "htc_oven_2.": [["VARVALUE", "TIMESTRING", "VARNAME", "UNIT", "Entity_Signal", "Entity"],
                        ["7.0", "2023-09-01T08:00:00Z", "12", "12", "Oven/1_12", "Oven/1"]],
    }


def test_tree_paths_are_below_the_root(spark, tree):
    lines = read_tree(spark, tree, ".csv")
    assert {r[0] for r in lines.select("file_path").distinct().collect()} == {p for p in FILES if p.endswith(".csv")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_order_does_not_matter(spark, scale):
    """Kept rows equal a plain reading of every file by its own header."""
    folder = data_folder(scale)
    got = {(r.file_path, r.line_no): r.asDict() for r in plc_trees.load_plc_tree(spark, folder).collect()}
    stems = {}
    for r in read_table(spark, folder, "entity_map").orderBy("line_no").collect():
        stems[r.fichier.lower()] = r.plc
    _, lines = duckdb_rows(folder, "SELECT file_path, line_no, line FROM plc_tree_lines ORDER BY 1, 2")
    headers, kept = {}, {}
    for path, line_no, line in lines:
        name = path.rsplit("/", 1)[1]
        if "Htc" not in path or not path.endswith(".csv") or path.endswith("_signal.csv") or name.rpartition("_")[0].lower() not in stems:
            continue
        fields = next(csv.reader([line.removeprefix("\ufeff")], delimiter=";"), [""])
        if line_no == 0:
            headers[path] = [f.lower() for f in fields]
        elif len(fields) == len(headers[path]):
            cells = dict(zip(headers[path], fields))
            numbers = [cells.get(c, "").replace(",", ".") for c in ("varvalue", "validity", "time_ms")]
            try:
                values = [float(n) if n else None for n in numbers]
                dt.datetime.strptime(cells["timestring"], "%d.%m.%Y %H:%M:%S")
            except ValueError:
                continue
            if cells["varname"] not in ("$RT_OFF$", "$RT_DIS$"):
                kept[path, line_no] = [cells["varname"] or None, *values, *(cells.get(c) or None for c in ("unit", "operator", "remark"))]
    columns = ["VarName", "VarValue", "Validity", "Time_ms", "Unit", "Operator", "Remark"]
    assert {k: [r[c] for c in columns] for k, r in got.items()} == kept and kept
