"""Nearest-string matching by edit distance.

For every source string the match is the candidate at the least Levenshtein
distance (in Unicode characters); ties go to the candidate ranked first. The
answer is exact: every candidate is considered, none is dropped or capped.

Large candidate lists are searched in blocks: every block of sources meets every
chunk of candidates in one task, which rules most pairs out by their signatures
before it computes a distance (``near_texts``). Memory is bounded by the two block
sizes, and the number of tasks grows with the number of pairs.

Short candidate lists go through a fold instead:

Candidates are packed into arrays of at most ``chunk_size`` strings, sorted by
rank. Each source meets each chunk once, as one row, and a fold over the
chunk keeps the best candidate so far; the edit distance is computed with a
bound one below the best distance found, and candidates whose length alone
puts them out of reach are skipped, so the fold prunes most of the work.
Pairs of strings never become rows. Chunk arrays are broadcast when the
whole candidate list is small enough; otherwise sources are salted and the
chunk arrays replicated per salt, so every task gets a bounded share of the
sources.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.operators.near_texts import nearest_texts
from plantline.operators.series import join_null_safe
from plantline.session import materialize

# Distance reported when there is nothing to match.
NO_MATCH_DISTANCE = 2147483647

DEFAULT_CHUNK_SIZE = 20_000
DEFAULT_BROADCAST_CANDIDATES = 500_000
DEFAULT_SALTS = 64

# Candidate lists longer than this are searched in blocks.
DEFAULT_INDEX_CANDIDATES = 5_000

_NOTHING = [pa.array([], pa.int32()), pa.array([], pa.int64()), pa.array([], pa.string())]

# Sources that meet a chunk of candidates in one task.
SOURCES_AT_ONCE = 2_000

# Most tasks that the blocks are dealt to; each then takes several in turn.
MOST_TASKS = 2_000


def _search_blocks(src: DataFrame, arrays: DataFrame, group: list[str], chunks: Column) -> DataFrame:
    """Best candidate of every source in each chunk of its group: ``source, _best``."""
    sources = src.where(F.col("_skey").isNotNull())
    sizes = sources.groupBy(*group).count().agg(F.max("count"), F.count(F.lit(1))).first()
    shares = max(1, math.ceil((sizes[0] or 0) / SOURCES_AT_ONCE))
    spread = sources.select("*", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("_chunk")).withColumn(
        "_share", F.pmod(F.xxhash64("_skey"), F.lit(shares)).cast("int")
    )
    copies = arrays.select("*", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("_share"))
    keys = [*group, "_chunk", "_share"]
    schema = T.StructType(
        [*[src.schema[c] for c in [*group, "source"]], T.StructField("d", T.IntegerType()),
         T.StructField("rank", T.LongType()), T.StructField("text", T.StringType())]
    )

    def search(own: pa.Table, chunk: pa.Table) -> pa.Table:
        if not own.num_rows or not chunk.num_rows:
            return pa.table([pa.array([], f.type) for f in own.select([*group, "source"]).schema] + _NOTHING, names=schema.names)
        cands = pa.concat_arrays([c.flatten() for c in chunk["_cands"].chunks])
        places, distances = nearest_texts(own["_skey"].to_pylist(), pc.struct_field(cands, "key").to_pylist())
        found = [pc.struct_field(cands, name).take(pa.array(places)) for name in ("rank", "text")]
        return pa.table([*own.select([*group, "source"]).columns, pa.array(distances, pa.int32()), *found], names=schema.names)

    # few bytes but much work: a fixed number of tasks is not merged into fewer
    tasks = min(MOST_TASKS, shares * max(1, sizes[1]) * 2)
    best = (
        spread.repartition(tasks, *keys).groupBy(*keys)
        .cogroup(copies.repartition(tasks, *keys).groupBy(*keys))
        .applyInArrow(search, schema)
    )
    return best.select(*group, "source", F.struct("d", "rank", "text").alias("_best"))


def _fold(source_key: Column, cands: Column) -> Column:
    """Best (distance, rank, text) of a source over one sorted candidate array."""
    init = F.struct(
        F.lit(NO_MATCH_DISTANCE).alias("d"),
        F.lit(None).cast("bigint").alias("rank"),
        F.lit(None).cast("string").alias("text"),
    )

    def step(acc: Column, x: Column) -> Column:
        reach = F.abs(F.length(x["key"]) - F.length(source_key)) >= acc["d"]
        d = F.call_function("levenshtein", source_key, x["key"], acc["d"] - F.lit(1))
        better = (~reach) & (d >= 0) & (d < acc["d"])
        return F.when(
            better, F.struct(d.alias("d"), x["rank"].alias("rank"), x["text"].alias("text"))
        ).otherwise(acc)

    return F.aggregate(cands, init, step)


def _search_by_fold(
    src: DataFrame, arrays: DataFrame, group: list[str], chunks: Column, by_broadcast: bool, salts: int
) -> DataFrame:
    """The same for a short list of candidates, without leaving the JVM."""
    spread = src.where(F.col("_skey").isNotNull()).select(
        "*", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("_chunk")
    )
    if by_broadcast:
        joined = join_null_safe(spread, F.broadcast(arrays), [*group, "_chunk"])
    else:
        salted = spread.withColumn("_salt", F.pmod(F.xxhash64("_skey"), F.lit(salts)))
        copies = arrays.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
        joined = join_null_safe(salted, copies, [*group, "_chunk", "_salt"])
    return joined.select(*group, "source", _fold(F.col("_skey"), F.col("_cands")).alias("_best"))


def nearest(
    sources: DataFrame,
    source_col: str,
    candidates: DataFrame,
    candidate_col: str,
    rank_col: str,
    ignore_case: bool = True,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    broadcast_candidates: int = DEFAULT_BROADCAST_CANDIDATES,
    salts: int = DEFAULT_SALTS,
    group_col: str | None = None,
    index_candidates: int = DEFAULT_INDEX_CANDIDATES,
) -> DataFrame:
    """Nearest candidate of every distinct source value.

    ``candidates`` holds one row per distinct candidate text with its rank
    (smaller wins ties). Returns ``source, match, distance``; a NULL source or
    an empty candidate list gives ``('', 2147483647)``. Texts are compared in
    lower case when ``ignore_case``; the match keeps its original text.

    With ``group_col`` (present in both inputs), sources are matched only to
    candidates of their own group, and the result keeps the group column:
    several independent searches then share one pass.
    """
    norm = F.lower if ignore_case else (lambda c: c)
    group = [group_col] if group_col else []
    cands = candidates.where(F.col(candidate_col).isNotNull()).select(
        *group,
        F.col(rank_col).cast("bigint").alias("rank"),
        norm(F.col(candidate_col)).alias("key"),
        F.col(candidate_col).alias("text"),
    )
    # candidate counts per group: a handful of rows, used to size the chunks
    counts = {tuple(r[:-1]): r[-1] for r in cands.groupBy(*group).count().collect()}
    total = sum(counts.values())
    chunks_of = {g: max(1, math.ceil(n / chunk_size)) for g, n in counts.items()}
    if group_col:
        chunks = F.lit(1)
        for g, c in chunks_of.items():
            chunks = F.when(F.col(group_col).eqNullSafe(F.lit(g[0])), F.lit(c)).otherwise(chunks)
    else:
        chunks = F.lit(chunks_of.get((), 1))
    arrays = (
        cands.withColumn("_chunk", F.pmod(F.xxhash64("text"), chunks).cast("int"))
        .groupBy(*group, "_chunk")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "key", "text"))).alias("_cands"))
    )
    src = sources.select(*group, F.col(source_col).alias("source")).distinct()
    src = src.select(*group, "source", norm(F.col("source")).alias("_skey"))
    if total > index_candidates:
        best = _search_blocks(src, arrays, group, chunks)
    else:
        best = _search_by_fold(src, arrays, group, chunks, total <= broadcast_candidates, salts)
    best_of = F.struct(
        F.col("_best.d").alias("d"), F.col("_best.rank").alias("rank"), F.col("_best.text").alias("text")
    )
    per_source = best.groupBy(*group, "source").agg(F.min(best_of).alias("_m"))
    if total > index_candidates:  # searched once, however often the result is read
        per_source = materialize(per_source)
    out = join_null_safe(src, per_source, [*group, "source"], "left")
    return out.select(
        *group,
        "source",
        F.coalesce(F.col("_m.text"), F.lit("")).alias("match"),
        F.coalesce(F.col("_m.d"), F.lit(NO_MATCH_DISTANCE)).cast("int").alias("distance"),
    )


def ranked_candidates(df: DataFrame, text: Column, order_col: str = "line_no") -> DataFrame:
    """Distinct non-NULL texts ranked by the smallest ``order_col`` they
    appear at: ``text, rank``."""
    return (
        df.select(text.alias("text"), F.col(order_col).alias("_o"))
        .where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("_o").alias("rank"))
    )


def match_catalogs(
    catalog: DataFrame,
    left: tuple[str, str] = ("left_tag", "left_description"),
    right: tuple[str, str] = ("right_tag", "right_description"),
    order_col: str = "line_no",
    sep: str = " - ",
    ignore_case: bool = True,
    **kwargs,
) -> DataFrame:
    """Match two tag catalogs both ways, by tag, by description and by
    ``tag - description``, each kind independently.

    Returns one row per source row and direction: ``direction, line_no,
    source_tag, source_description`` and per kind the match and its distance.
    The six searches (two directions, three kinds) run as one grouped search.
    """

    def both(tag: str, descr: str) -> Column:
        return F.concat(F.col(tag), F.lit(sep), F.col(descr))

    directions = (("left_to_right", left, right), ("right_to_left", right, left))
    kinds = ("tag", "description", "both")

    def texts(tag: str, descr: str) -> list[Column]:
        return [F.col(tag), F.col(descr), both(tag, descr)]

    source_rows = []
    candidate_rows = []
    for direction, (st, sd), (ct, cd) in directions:
        for kind, s_text, c_text in zip(kinds, texts(st, sd), texts(ct, cd)):
            g = F.lit(f"{direction}/{kind}").alias("_group")
            source_rows.append(catalog.select(g, s_text.alias("_source")))
            candidate_rows.append(catalog.select(g, c_text.alias("_text"), F.col(order_col).alias("_o")))
    sources = _union(source_rows)
    ranked = (
        _union(candidate_rows)
        .where(F.col("_text").isNotNull())
        .groupBy("_group", "_text")
        .agg(F.min("_o").alias("_rank"))
    )
    best = nearest(
        sources, "_source", ranked, "_text", "_rank", ignore_case, group_col="_group", **kwargs
    )

    out = None
    names = {"tag": ("match_tag", "tag_distance"), "description": ("match_description", "descr_distance"),
             "both": ("match_both", "both_distance")}
    for direction, (st, sd), _ in directions:
        result = catalog.select(
            F.lit(direction).alias("direction"),
            F.col(order_col).alias("line_no"),
            F.col(st).alias("source_tag"),
            F.col(sd).alias("source_description"),
            both(st, sd).alias("_source_both"),
        )
        for kind, source in zip(kinds, ("source_tag", "source_description", "_source_both")):
            m, d = names[kind]
            found = best.where(F.col("_group") == f"{direction}/{kind}").select(
                F.col("source").alias(source), F.col("match").alias(m), F.col("distance").alias(d)
            )
            result = join_null_safe(result, found, [source], "left")
        result = result.select(
            "direction",
            "line_no",
            "source_tag",
            "source_description",
            F.coalesce("match_tag", F.lit("")).alias("match_tag"),
            F.coalesce("tag_distance", F.lit(NO_MATCH_DISTANCE)).alias("tag_distance"),
            F.coalesce("match_description", F.lit("")).alias("match_description"),
            F.coalesce("descr_distance", F.lit(NO_MATCH_DISTANCE)).alias("descr_distance"),
            F.coalesce("match_both", F.lit("")).alias("match_both"),
            F.coalesce("both_distance", F.lit(NO_MATCH_DISTANCE)).alias("both_distance"),
        )
        out = result if out is None else out.unionByName(result)
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
