"""Exact global ranks, percentiles, quantiles and running sums without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. These helpers
keep the work spread out:

1. ``ordered_positions`` range-partitions the rows on the sort key (Spark samples
   the key to pick balanced boundaries, as its own global sort does), numbers the
   rows inside each range with an ordinary partitioned window, and adds the row
   count and weight of all earlier ranges. The table of per-range totals has one
   row per range, so it is broadcast.
2. ``value_rank_stats`` first counts each distinct value (a map-side combined
   aggregate, so a value carried by a third of the rows costs nothing extra) and
   runs ``ordered_positions`` over the distinct values. Every tie-aware rank is
   a function of the cumulative counts of the distinct values.
3. Results are joined back on the value; adaptive execution broadcasts the
   distinct-value table when it is small and splits skewed keys when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.session import checkpointed


def _partition_count(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    weight: str | None = None,
    position_col: str = "_position",
    running_col: str = "_running",
    ranges: int | None = None,
) -> DataFrame:
    """Add the 1-based global row position under ``order`` and, with ``weight``, the running sum.

    ``order`` must be a total order (end it with a unique key) when positions of
    tied rows matter. The running sum includes the current row. The totals of
    all rows and all weight come along as ``_rows_total`` and ``_weight_total``.
    """
    n = ranges or _partition_count(df)
    # Saved, as a second evaluation would sample other boundaries than the first.
    ranged = checkpointed(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range").orderBy(*order)
    numbered = ranged.withColumn("_pos_in_range", F.row_number().over(within))
    if weight is not None:
        numbered = numbered.withColumn(
            "_run_in_range",
            F.sum(F.col(weight)).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    totals = numbered.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_range_rows"),
        *([F.sum(F.col(weight)).alias("_range_weight")] if weight is not None else []),
    )
    # One row per range: the prefix sum runs over at most ``n`` rows.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_range_rows").over(everything).alias("_rows_total"),
        *(
            [
                F.sum("_range_weight").over(before).alias("_weight_before"),
                F.sum("_range_weight").over(everything).alias("_weight_total"),
            ]
            if weight is not None
            else []
        ),
    )
    out = numbered.join(F.broadcast(offsets), "_range", "inner").withColumn(
        position_col, F.col("_rows_before") + F.col("_pos_in_range")
    )
    drop = ["_range", "_pos_in_range", "_rows_before"]
    if weight is not None:
        out = out.withColumn(
            running_col, F.coalesce(F.col("_weight_before"), F.lit(0)) + F.col("_run_in_range")
        )
        drop += ["_run_in_range", "_weight_before"]
    return out.drop(*drop)


def value_rank_stats(
    df: DataFrame, value: str, descending: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Per distinct non-NULL ``value`` (within each group of ``by``): tie-aware rank statistics.

    Columns: ``_dense`` (dense rank), ``_n_less`` (rows strictly before the value
    in the order), ``_n_leq`` (rows up to and including it) and ``_n`` (non-NULL
    rows of the group). Order is ascending unless ``descending``.
    """
    by = list(by)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    key = F.col(value).desc() if descending else F.col(value).asc()
    order = [F.col(b).asc_nulls_first() for b in by] + [key]
    positioned = ordered_positions(counts, order, weight="_cnt", position_col="_gdense", running_col="_gleq")
    if not by:
        return positioned.select(
            value,
            F.col("_gdense").cast("int").alias("_dense"),
            (F.col("_gleq") - F.col("_cnt")).alias("_n_less"),
            F.col("_gleq").alias("_n_leq"),
            F.col("_weight_total").alias("_n"),
        )
    # Positions run across groups in group order; subtract each group's starting offsets.
    offsets = positioned.groupBy(*by).agg(
        (F.min("_gdense") - 1).alias("_dense_off"),
        F.min(F.col("_gleq") - F.col("_cnt")).alias("_rows_off"),
        F.sum("_cnt").alias("_n"),
    )
    offsets = offsets.select(*[F.col(b).alias(f"_off_by{i}") for i, b in enumerate(by)], "_dense_off", "_rows_off", "_n")
    cond = [F.col(b).eqNullSafe(F.col(f"_off_by{i}")) for i, b in enumerate(by)]
    joined = positioned.join(offsets, cond, "inner")
    return joined.select(
        *[F.col(b) for b in by],
        F.col(value),
        (F.col("_gdense") - F.col("_dense_off")).cast("int").alias("_dense"),
        (F.col("_gleq") - F.col("_cnt") - F.col("_rows_off")).alias("_n_less"),
        (F.col("_gleq") - F.col("_rows_off")).alias("_n_leq"),
        F.col("_n"),
    )


def with_rank_stats(
    df: DataFrame,
    value: str,
    descending: bool = False,
    by: Sequence[str] = (),
    prefix: str = "",
    base: DataFrame | None = None,
) -> DataFrame:
    """Join ``value_rank_stats`` onto every row; rows with NULL ``value`` get NULL statistics.

    The statistics are computed over ``base`` (default ``df``). Pass the same
    ``base`` when attaching several rankings in a row so that each ranking reads
    the base once, keeping the plan linear instead of doubling it per ranking.
    A ``value`` that is computed (a sum of doubles, say) must come from a saved
    table: the statistics are joined back on equality. With ``prefix`` the columns are named ``<prefix>_dense`` and so on.
    """
    by = list(by)
    source = df if base is None else base
    stats = value_rank_stats(source, value, descending, by).select(
        *[F.col(b).alias(f"_rs_by{i}") for i, b in enumerate(by)],
        F.col(value).alias("_rs_value"),
        *[F.col(c).alias(prefix + c) for c in ("_dense", "_n_less", "_n_leq", "_n")],
    )
    cond = [F.col(b).eqNullSafe(F.col(f"_rs_by{i}")) for i, b in enumerate(by)] + [F.col(value) == F.col("_rs_value")]
    joined = df.join(stats, cond, "left")
    return joined.drop(*[f"_rs_by{i}" for i in range(len(by))], "_rs_value")


def with_rank_stats_many(df: DataFrame, values: Sequence[str], prefixes: Sequence[str]) -> DataFrame:
    """Attach ascending rank statistics of several numeric columns, ranked in one grouped pass.

    The columns are unpivoted into (measure, value) rows and ranked with
    ``by=measure``, so one ranking job serves all of them; each measure's
    statistics are then joined back on its value, named ``<prefix>_dense`` etc.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("_m"), F.col(v).cast("double").alias("_v")) for i, v in enumerate(values)])
        ).alias("_x")
    ).select("_x._m", "_x._v")
    stats = value_rank_stats(long, "_v", by=["_m"])
    out = df
    for i, (value, prefix) in enumerate(zip(values, prefixes)):
        part = stats.where(F.col("_m") == i).select(
            F.col("_v").alias(f"_rs{i}_v"),
            *[F.col(c).alias(prefix + c) for c in ("_dense", "_n_less", "_n_leq", "_n")],
        )
        out = out.join(part, F.col(value).cast("double") == F.col(f"_rs{i}_v"), "left").drop(f"_rs{i}_v")
    return out


def average_rank_pct(n_less: Column, n_leq: Column, n: Column) -> Column:
    """pandas ``rank(pct=True)``: mean of the 1-based ranks tied rows occupy, over n."""
    return ((n_less + 1 + n_leq) / F.lit(2.0)) / n


def percent_rank_of(n_less: Column, n: Column) -> Column:
    """SQL ``percent_rank``: (rank - 1) / (n - 1), 0 when n is 1."""
    return F.when(n <= 1, F.lit(0.0)).otherwise(n_less.cast("double") / (n - 1))


def cume_dist_of(n_leq: Column, n: Column) -> Column:
    """SQL ``cume_dist``: share of rows ordered at or before this one."""
    return n_leq.cast("double") / n


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float]) -> DataFrame:
    """One row with column ``q_<i>`` per quantile: linear interpolation at q*(n-1), as numpy does.

    Only the distinct values whose cumulative range covers the needed order
    statistics are kept, so the final aggregate sees at most two rows per quantile.
    """
    stats = value_rank_stats(df, value)
    aggs = []
    for i, q in enumerate(qs):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        covers_lo = (F.col("_n_less") <= lo) & (lo < F.col("_n_leq"))
        covers_hi = (F.col("_n_less") <= hi) & (hi < F.col("_n_leq"))
        stats = stats.withColumn(f"_lo_{i}", F.when(covers_lo, F.col(value).cast("double")))
        stats = stats.withColumn(f"_hi_{i}", F.when(covers_hi, F.col(value).cast("double")))
        stats = stats.withColumn(f"_frac_{i}", pos - lo)
        aggs += [
            F.max(f"_lo_{i}").alias(f"_lo_{i}"),
            F.max(f"_hi_{i}").alias(f"_hi_{i}"),
            F.max(f"_frac_{i}").alias(f"_frac_{i}"),
        ]
    needed = None
    for i in range(len(qs)):
        cond = F.col(f"_lo_{i}").isNotNull() | F.col(f"_hi_{i}").isNotNull()
        needed = cond if needed is None else (needed | cond)
    picked = stats.where(needed).agg(*aggs)
    return picked.select(
        *[
            (F.col(f"_lo_{i}") + (F.col(f"_hi_{i}") - F.col(f"_lo_{i}")) * F.col(f"_frac_{i}")).alias(f"q_{i}")
            for i in range(len(qs))
        ]
    )


def observed_quantile_rows(df: DataFrame, value: str, qs: Sequence[float]) -> DataFrame:
    """Per q: the smallest observed value v with at least q of the non-NULL values <= v.

    Returns rows (q, value); a q with no data gives no row.
    """
    stats = value_rank_stats(df, value)
    out = None
    for q in qs:
        need = observed_rank_needed(F.col("_n"), q)
        part = (
            stats.where((F.col("_n_leq") >= need) & (F.col("_n_less") < need))
            .select(F.lit(float(q)).alias("q"), F.col(value).cast("double").alias("value"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def observed_rank_needed(n: Column, q: float) -> Column:
    """ceil(q * n), at least 1; a tiny tolerance keeps 0.95 * 20 at 19 despite binary rounding."""
    need = F.ceil(n * F.lit(float(q)) - F.lit(1e-9))
    return F.when(need < 1, F.lit(1)).otherwise(need)


def grouped_observed_quantile(
    df: DataFrame, keys: Sequence[str], value: str, q: float, out_col: str
) -> DataFrame:
    """Per group of ``keys``: the smallest non-NULL ``value`` with at least q of the group's values <= it.

    Rows are first reduced to (group, distinct value, count), so a window per
    group runs over distinct values only, never over the raw rows.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    grp = Window.partitionBy(*[F.col(k) for k in keys])
    cum = grp.orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counts.withColumn("_n_leq", F.sum("_cnt").over(cum))
        .withColumn("_n", F.sum("_cnt").over(grp))
        .withColumn("_need", observed_rank_needed(F.col("_n"), q))
    )
    picked = ranked.where((F.col("_n_leq") >= F.col("_need")) & (F.col("_n_leq") - F.col("_cnt") < F.col("_need")))
    return picked.select(*keys, F.col(value).cast("double").alias(out_col))
