from plantline.llm.line_dedup import remove_widespread_lines

SCHEMA = "doc_id long, text string, source string"
NOTICE = "All rights reserved by everyone."


def cleaned(spark, rows, **options):
    found = remove_widespread_lines(spark.createDataFrame(rows, SCHEMA), **options).collect()
    return {r["doc_id"]: (r["text"], r["lines_removed"]) for r in found}


def test_only_the_first_occurrence_of_a_widespread_line_stays(spark):
    rows = [(i, f"own {i}\n  {NOTICE}\n\nend {i}", f"site{i}") for i in range(12)]
    rows += [(20, "own line\nown line", "site1"), (21, "own line", "site2")]
    got = cleaned(spark, rows)
    assert got[0] == (rows[0][1], 0)
    assert all(got[i] == (f"own {i}\n\nend {i}", 1) for i in range(1, 12))
    assert got[20] == ("own line\nown line", 0) and got[21] == ("own line", 0)


def test_threshold_is_exact(spark):
    rows = [(i, f"nine\n{i}", f"site{i % 9}") for i in range(40)] + [(i + 40, f"ten\n{i + 40}", f"site{i % 10}") for i in range(40)]
    got = cleaned(spark, rows)
    assert all(got[i][1] == 0 for i in range(41))
    assert all(got[i][1] == 1 for i in range(41, 80))


def test_odd_rows(spark):
    rows = [(i, NOTICE, f"site{i}") for i in range(12)]
    rows += [(None, NOTICE, None), (90, None, "a"), (91, "", "a"), (92, "\n \n", None)]
    got = cleaned(spark, rows)
    assert got[90] == (None, 0) and got[91] == ("", 0) and got[92] == ("\n \n", 0)
    # a null id comes first
    assert got[None] == (NOTICE, 0) and got[0] == ("", 1)


def test_repeated_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, NOTICE, "a", 5, "x")] * 3, SCHEMA + ", lines_removed int, line string")
    got = remove_widespread_lines(docs)
    assert got.columns == ["doc_id", "text", "source", "line", "lines_removed"]
    assert [tuple(r) for r in got.collect()] == [(1, NOTICE, "a", "x", 0)] * 3
    assert remove_widespread_lines(docs.where("false")).count() == 0
