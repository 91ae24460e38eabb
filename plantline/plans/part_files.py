"""Exports written as part files of bounded size, and read back from them.

Tools that take the exports often limit the size of a file. Every part starts with
its source's header and can be used alone; without their headers, a source's parts
joined are its data lines again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.plans.wide_history import kiln_lines, prepare
from plantline.session import materialize, new_work_folder, read_table, use_utc
from plantline.sinks.files import DEFAULT_MAX_BYTES, read_parts, split_parts, write_parts


def write_and_read_parts(lines: DataFrame, out: str, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Write the files of a line table as parts under ``out``; returns what the parts hold."""
    write_parts(lines, split_parts(lines, max_bytes), out)
    return read_parts(lines, out)


def write_split_parts(spark: SparkSession, folder: str, max_bytes: int = 65536) -> DataFrame:
    """PLC logs by file and prepared history by kiln, as the written parts hold them."""
    use_utc(spark)
    out = new_work_folder(spark, "parts")
    history, _ = prepare(read_table(spark, folder, "history_lines"))
    sets = {"plc": read_table(spark, folder, "plc_log_lines"), "history": materialize(kiln_lines(history))}
    first, second = (
        write_and_read_parts(lines, os.path.join(out, name), max_bytes).select(F.lit(name).alias("file_set"), "*")
        for name, lines in sets.items()
    )
    return first.unionByName(second)
