"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates that reach it, and that repeat no
document more often than allowed, entropy balancing takes those closest to "every document once".
They have the form ``min(cap, exp(tilt * size))`` with one tilt per source, the root of the convex
dual's gradient, which Newton's method finds. Each source is solved in a task of its own, over the
number of documents of each size, so the work is spread over the cluster and no task holds documents.
The rates then become whole copies, with the rounding error of one document carried to the next.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.common import WORD, row_key, stored

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
#: Documents of one source that are rounded in one group.
GROUP_ROWS = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """`place, source, source_size, documents, target` from `source, size`.

    Sources in code-point order, null last, weigh `weights` in turn and share all words. A target
    ends at `max_copies` times the source's size; what it cannot take goes to the others by weight.
    With sources in order of size per weight, the full ones come first, so one running sum finds them.
    The window holds one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("place", place).withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)].cast("double"))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    most = F.col("source_size") * F.lit(float(max_copies))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", left / weight_left).withColumn("full", F.col("level") * F.col("weight") >= most)
    level = F.min(F.when(~F.col("full"), F.struct(most / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    target = F.when(F.col("full"), most).otherwise(level * F.col("weight"))
    return totals.select("place", "source", "source_size", "documents", target.alias("target"))


def tilt(size: np.ndarray, documents: np.ndarray, target: float, max_copies: int = MAX_COPIES) -> float:
    """The tilt at which `sum(documents * size * min(cap, exp(tilt * size)))` is `target`.

    Newton steps on the convex dual, kept inside a bracket of the root: the cap makes the gradient
    flat in places, where a plain step could leave it.
    """
    mean = size.mean()
    x, words, log_cap = size / mean, documents * size, math.log(max_copies)
    low, high = -1.0, log_cap / x.min()
    if words @ np.exp(np.minimum(high * x, log_cap)) <= target:
        return high / mean
    while words @ np.exp(np.minimum(low * x, log_cap)) > target:
        low *= 2
    at = 0.0 if low < 0.0 < high else (low + high) / 2
    for _ in range(200):
        rate = np.exp(np.minimum(at * x, log_cap))
        gradient = words @ rate - target
        if abs(gradient) <= 1e-9 * target:
            break
        low, high = (low, at) if gradient > 0 else (at, high)
        slope = (words * x * rate)[at * x < log_cap].sum()
        at = at - gradient / slope if slope > 0 else low
        if not low < at < high:
            at = (low + high) / 2
    return at / mean


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows[rows["size"] > 0].sort_values("size")
    if rows.empty or rows["target"].iloc[0] <= 0:
        return pd.DataFrame({"place": [], "tilt": []})
    found = tilt(rows["size"].to_numpy(float), rows["n"].to_numpy(float), rows["target"].iloc[0])
    return pd.DataFrame({"place": [rows["place"].iloc[0]], "tilt": [found]})


def copies(size: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Whole copies for documents in falling order of size: each takes the copies next to its rate
    that bring the running total of words nearest to what the rates ask for."""
    whole = np.floor(rate + 1e-9)
    owed = 0.0
    more = np.zeros(len(size), bool)
    for i, (words, part) in enumerate(zip(size.tolist(), np.maximum(rate - whole, 0.0).tolist(), strict=True)):
        owed += words * part
        if part > 1e-9 and owed >= words / 2:
            owed -= words
            more[i] = True
    return whole.astype(np.int64) + more


def _round(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "mark", "doc_id"], ascending=[False, True, True], kind="stable")
    return rows.assign(copies=copies(rows["size"].to_numpy(), rows["rate"].to_numpy()))[["doc_id", "place", "size", "copies"]]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """`docs` (doc_id, source, text, ...) to `doc_id, source, size, source_size, target, copies`.

    Size is the number of words; a document without words is taken once and adds nothing. A rerun
    gives the same copies, as nothing is drawn at random. Null sources are one source; a null doc_id
    counts as -1. Rows that
    repeat a doc_id are documents of their own and may get different copies.
    """
    sizes = stored(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights), "targets")
    same = F.col("h.source").eqNullSafe(F.col("t.source"))
    by_size = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    by_size = by_size.alias("h").join(targets.alias("t"), same).select("place", "size", "n", "target")
    tilts = by_size.groupBy("place").applyInPandas(_solve, "place int, tilt double")
    targets = stored(targets.join(tilts, "place", "left"), "tilts")

    rate = F.when(F.col("size") > 0, F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("tilt") * F.col("size")))).otherwise(1.0)
    mark = F.xxhash64("doc_id")
    group = F.pmod(mark, F.ceil(F.col("documents") / GROUP_ROWS))
    rated = sizes.alias("h").join(targets.alias("t"), same).select("doc_id", "place", "size", rate.alias("rate"), mark.alias("mark"), group.alias("part"))
    rounded = rated.groupBy("place", "part").applyInPandas(_round, "doc_id bigint, place int, size bigint, copies bigint")
    return rounded.join(targets, "place").select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of `docs` as often as the mix takes it, with the columns of `docs`.

    Rows are known by their id, source and text together, so ids may be null or repeat. Rows equal in
    all three share what the mix takes of them: each gets its even part, and some get one more.
    """
    taken = mix_sources(docs.select(row_key().alias("doc_id"), "source", "text"))
    taken = taken.groupBy("doc_id").agg(F.sum("copies").alias("total"), F.count("*").alias("rows")).where("total > 0")
    one_more = (F.monotonically_increasing_id() % F.col("taken.rows")) < F.col("taken.total") % F.col("taken.rows")
    times = F.floor(F.col("taken.total") / F.col("taken.rows")) + one_more.cast("int")
    both = docs.alias("row").join(taken.alias("taken"), row_key("row.") == F.col("taken.doc_id"))
    whole = F.struct(*[F.col(f"row.`{name}`") for name in docs.columns])
    return both.select(whole.alias("row"), F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select("row.*")
