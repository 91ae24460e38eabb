"""Bounded samples of labelled documents to fit small classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def sample_per_label(rows: DataFrame, label: str, most: int, key: str = "text") -> DataFrame:
    """About ``most`` rows of each value of ``label``, or all where it has fewer.

    Adds ``weight``, the number of rows that one sampled row stands for. A hash
    of the row's ``key`` picks it, so the same table always gives the same
    sample. Rows without a label or key are left out.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    shares = (
        rows.groupBy(label).count()
        .select(label, F.least(F.lit(1.0), most / F.col("count")).alias("share"))
    )
    place = F.pmod(F.xxhash64(key, F.lit(label)), F.lit(BUCKETS)) / BUCKETS
    return (
        rows.join(F.broadcast(shares), label)  # one row a label
        .where(place < F.col("share"))
        .withColumn("weight", 1 / F.col("share"))
        .drop("share")
    )
