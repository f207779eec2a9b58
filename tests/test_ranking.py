"""The distributed rank helpers agree with brute force on ties, NULLs and groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimwise.functions.ranking import (
    average_rank_pct,
    cume_dist_of,
    exact_quantiles,
    grouped_observed_quantile,
    observed_quantile_rows,
    ordered_positions,
    percent_rank_of,
    with_rank_stats,
)

VALUES = [1.0, 2.0, 2.0, 3.0, None, 7.5, 7.5, 7.5, -4.0, 0.0, 2.0, 10.0]


@pytest.fixture()
def values(spark):
    return spark.createDataFrame([(i, v, "g" + str(i % 3)) for i, v in enumerate(VALUES)], "id int, v double, g string")


def test_rank_statistics_match_pandas(values):
    ranked = with_rank_stats(values, "v", prefix="_r").select(
        "id",
        "v",
        average_rank_pct(F.col("_r_n_less"), F.col("_r_n_leq"), F.col("_r_n")).alias("avg_pct"),
        percent_rank_of(F.col("_r_n_less"), F.col("_r_n")).alias("pr"),
        cume_dist_of(F.col("_r_n_leq"), F.col("_r_n")).alias("cd"),
        F.col("_r_dense").alias("dense"),
    ).toPandas().set_index("id").sort_index()
    s = pd.Series(VALUES, dtype="float64")
    n = s.notna().sum()
    assert np.allclose(ranked["avg_pct"].dropna(), s.rank(pct=True).dropna())
    assert np.allclose(ranked["pr"].dropna(), ((s.rank(method="min") - 1) / (n - 1)).dropna())
    assert np.allclose(ranked["cd"].dropna(), (s.rank(method="max") / n).dropna())
    assert list(ranked["dense"].dropna().astype(int)) == list(s.rank(method="dense").dropna().astype(int))
    assert ranked.loc[4].isna()[["avg_pct", "pr", "cd"]].all()


def test_grouped_ranks_match_pandas(values):
    ranked = with_rank_stats(values, "v", descending=True, by=["g"], prefix="_r").select("id", "_r_dense").toPandas()
    pdf = pd.DataFrame({"id": range(len(VALUES)), "v": VALUES, "g": ["g" + str(i % 3) for i in range(len(VALUES))]})
    pdf["dense"] = pdf.groupby("g")["v"].rank(method="dense", ascending=False)
    merged = ranked.merge(pdf, on="id").dropna(subset=["v"])
    assert list(merged["_r_dense"].astype(int)) == list(merged["dense"].astype(int))


def test_exact_quantiles_match_numpy(values):
    got = exact_quantiles(values, "v", [0.0, 0.25, 0.5, 0.9, 1.0]).first()
    clean = [v for v in VALUES if v is not None]
    for i, q in enumerate([0.0, 0.25, 0.5, 0.9, 1.0]):
        assert got[i] == pytest.approx(float(np.quantile(clean, q)))


def test_observed_quantiles(values):
    rows = {r.q: r.value for r in observed_quantile_rows(values, "v", [0.5, 0.95]).collect()}
    clean = sorted(v for v in VALUES if v is not None)
    assert rows[0.5] == clean[int(np.ceil(0.5 * len(clean))) - 1]
    assert rows[0.95] == clean[int(np.ceil(0.95 * len(clean))) - 1]
    grouped = grouped_observed_quantile(values, ["g"], "v", 0.5, "m").collect()
    assert len(grouped) == 3


def test_ordered_positions_running_sum(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(200)], "id int, w double")
    out = ordered_positions(df, [F.col("w").desc(), F.col("id").asc()], weight="w", position_col="k", running_col="run", ranges=5)
    pdf = out.toPandas().sort_values("k")
    ref = pd.DataFrame({"id": range(200), "w": [float(i % 7) for i in range(200)]}).sort_values(["w", "id"], ascending=[False, True])
    assert list(pdf["id"]) == list(ref["id"])
    assert np.allclose(pdf["run"], ref["w"].cumsum())
    assert (pdf["_rows_total"] == 200).all()


def test_positions_and_running_sums_of_many_rows(spark):
    """So many rows that Spark only samples them to choose the ranges."""
    n = 400_000
    rows = spark.range(n, numPartitions=7).select("id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("w"))
    order = [F.col("w").desc(), F.col("id").asc()]
    got = ordered_positions(rows, order, weight="w", position_col="k", running_col="run", ranges=9).select("id", "w", "k", "run", "_weight_total")
    pdf = got.toPandas().sort_values(["w", "id"], ascending=[False, True])
    assert (pdf["k"].to_numpy() == np.arange(1, n + 1)).all()
    assert (pdf["run"].to_numpy() == pdf["w"].cumsum().to_numpy()).all()
    assert (pdf["_weight_total"] == pdf["w"].sum()).all()


def test_many_measures_in_one_pass(spark):
    from claimwise.functions.ranking import with_rank_stats_many

    rows = [(i, float(i % 4), None if i % 5 == 0 else float(-i)) for i in range(30)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    many = with_rank_stats_many(df, ["a", "b"], ["_a", "_b"]).select("id", "_a_n_leq", "_b_n_leq", "_b_n").orderBy("id").collect()
    one_a = with_rank_stats(df, "a", prefix="_a").select("id", "_a_n_leq").orderBy("id").collect()
    one_b = with_rank_stats(df, "b", prefix="_b").select("id", "_b_n_leq", "_b_n").orderBy("id").collect()
    assert [(r.id, r._a_n_leq) for r in many] == [(r.id, r._a_n_leq) for r in one_a]
    assert [(r.id, r._b_n_leq, r._b_n) for r in many] == [(r.id, r._b_n_leq, r._b_n) for r in one_b]
