"""Operators on small tables built here, with odd rows (nulls, NaN, ties, repeats)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabinsight.functions.dates import parse_date
from tabinsight.functions.hashing import hash_bucket
from tabinsight.functions.numeric import round_measure
from tabinsight.operators import correlation as corr
from tabinsight.operators import features as fe
from tabinsight.operators import profile as prof
from tabinsight.operators import quality as qual
from tabinsight.operators import segments as seg
from tabinsight.operators.ranking import rank_rows, with_positions


def test_correlation_drops_incomplete_pairs_and_constant_is_null(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (4.0, 8.0, 5.0), (10.0, 9.0, 5.0)], "a double, b double, k double"
    )
    rows = {r.feature: r for r in corr.target_correlations(df, "a", ["b", "k"]).collect()}
    assert rows["b"].n_pairs == 4
    assert rows["b"].r == pytest.approx(0.775091, abs=1e-6)
    assert rows["k"].r is None


def test_correlation_ignores_nan(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, float("nan")), (3.0, 3.0), (4.0, 4.5)], "y double, x double")
    r = corr.target_correlations(df, "y", ["x"]).first()
    assert r.n_pairs == 3
    assert r.r == pytest.approx(np.corrcoef([1, 3, 4], [1, 3, 4.5])[0, 1])


def test_top_correlations_ties_keep_column_order(spark):
    df = spark.createDataFrame([(1.0, 1.0, -1.0, 0.0), (2.0, 2.0, -2.0, 0.0), (3.0, 3.0, -3.0, 0.0)], "y double, p double, q double, c double")
    top = corr.top_correlations(df, "y", ["p", "q", "c"], 3).orderBy("rank").collect()
    assert [r.feature for r in top] == ["p", "q", "c"]
    assert top[1].r == pytest.approx(-1.0)
    assert top[2].r is None


def test_correlation_matrix_is_symmetric_with_unit_diagonal(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(50, 3))
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.r for r in corr.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    for a in "abc":
        assert m[(a, a)] == pytest.approx(1.0)
        for b in "abc":
            assert m[(a, b)] == pytest.approx(m[(b, a)])
    assert m[("a", "b")] == pytest.approx(np.corrcoef(data[:, 0], data[:, 1])[0, 1])


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    q = prof.exact_quantiles(df, "v").first()
    assert (q.n, q.q_0, q.q_1, q.q_2) == (4, 1.75, 2.5, 3.25)


def test_grouped_exact_quartiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.normal(size=3000)] + [("a", float(v)) for v in rng.normal(size=7)]
    rows += [(None, 5.0), ("one", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r for r in prof.exact_quantiles(df, "v", (0.25, 0.5, 0.75), by=["g"]).collect()}
    for g in ["hot", "a", None, "one"]:
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].n == len(vals)
        for i, p in enumerate((0.25, 0.5, 0.75)):
            assert got[g][f"q_{i}"] == pytest.approx(np.quantile(vals, p))


def test_approximate_quartiles_are_observed_values(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "v double")
    got = {r.p: r.value for r in prof.quantiles(df, ["v"]).collect()}
    assert got == {0.25: 1.0, 0.5: 2.0, 0.75: 3.0}


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0, -50.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    b = prof.box_stats(df, "v").first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    assert b.q1 == pytest.approx(q1) and b.q3 == pytest.approx(q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert b.lower_whisker == min(inside) and b.upper_whisker == max(inside)
    assert (b.n_low, b.n_high) == (1, 1)


def test_histogram_includes_max_and_empty_bins(spark):
    vals = [0.0, 1.0, 1.0, 2.5, 10.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    h = prof.histogram(df, "v", 4).orderBy("bin").collect()
    assert [r.n for r in h] == list(np.histogram(vals, bins=4)[0])
    assert sum(r.n for r in h) == 5


def test_histogram_of_constant_widens_range(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h = prof.histogram(df, "v", 40).orderBy("bin").collect()
    assert len(h) == 40 and h[0].lower == 2.5 and h[-1].upper == pytest.approx(3.5)
    assert sum(r.n for r in h) == 2


def test_distribution_summary_counts_nan_and_constant(spark):
    df = spark.createDataFrame([(1.0, 0.0), (float("nan"), 0.0), (3.0, 0.0), (None, 0.0)], "a double, c double")
    d = {r.column_name: r for r in prof.distribution_summary(df, ["a", "c"]).collect()}
    assert (d["a"].n, d["a"].n_nan, d["a"].mean) == (2, 1, 2.0)
    assert d["c"].skewness is None and d["c"].kurtosis is None and d["c"].stddev == 0.0


def test_null_counts_and_duplicates_treat_nan_and_null_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan")), (1, None, float("nan")), (2, "x", 1.0), (None, "x", 1.0)], "a int, b string, c double"
    )
    n = {r.column_name: r.n_null for r in qual.null_counts(df).collect()}
    assert n == {"a": 1, "b": 2, "c": 0}
    d = qual.duplicate_report(df).first()
    assert (d.total_rows, d.distinct_rows, d.duplicate_rows) == (4, 3, 1)


def test_null_counts_of_empty_table_are_zero(spark):
    df = spark.createDataFrame([], "a int, b string")
    rows = qual.null_counts(df).collect()
    assert sorted((r.column_name, r.n_null, r.n_rows) for r in rows) == [("a", 0, 0), ("b", 0, 0)]


def test_group_means_keep_null_labels_apart_per_key(spark):
    df = spark.createDataFrame([("a", None, 1.0), (None, "x", 3.0), (None, None, None)], "k1 string, k2 string, t double")
    got = {(r.key_name, r.key_value): (r.n, r.avg_revenue) for r in seg.group_means(df, ["k1", "k2"], "t").collect()}
    assert got == {("k1", "a"): (1, 1.0), ("k1", None): (2, 3.0), ("k2", None): (2, 1.0), ("k2", "x"): (1, 3.0)}


def test_top_segments_rank_by_rounded_mean_then_keys(spark):
    df = spark.createDataFrame([("b", 1.004), ("a", 1.001), (None, 1.0), ("c", None)], "k string, t double")
    got = [(r.rank, r.k) for r in seg.top_segments(df, ["k"], "t", 3).collect()]
    assert sorted(got) == [(1, None), (2, "a"), (3, "b")]
    best = seg.best_segment(df, ["k"], "t").first()
    assert best.k == "b"


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,)], "v double")
    assert [r[0] for r in df.select(round_measure("v")).collect()] == [1.01, 2.68, -1.01]


def test_positions_match_a_window_with_a_hot_group(spark):
    rows = [("hot", i) for i in range(500)] + [("b", i) for i in range(5)] + [(None, 1), (None, 0)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(7)
    got = with_positions(df, [F.col("v").asc()], within=["g"], size_col="n")
    w = Window.partitionBy("g").orderBy("v")
    want = df.withColumn("pos", F.row_number().over(w) - 1).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))
    assert sorted(map(tuple, got.select("g", "v", "pos", "n").collect()), key=str) == sorted(
        map(tuple, want.select("g", "v", "pos", "n").collect()), key=str
    )
    ranked = rank_rows(df.where(F.col("g") == "b"), [F.col("v").desc()])
    assert sorted((r.v, r.rank) for r in ranked.collect()) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]


def test_parse_date_is_strict_about_the_form(spark):
    texts = ["2020-02-29", "2021-02-29", " 2020-01-05", "2020-1-05", "0000-00-00", "05/01/2020", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert str(got[0]) == "2020-02-29" and all(v is None for v in got[1:])
    with pytest.raises(Exception):
        df.select(parse_date("t", strict=True)).collect()


def test_hash_bucket_ignores_partitioning(spark):
    df = spark.range(1000).withColumn("b", hash_bucket("id", 42, 100))
    a = sorted(df.collect())
    b = sorted(df.repartition(13).collect())
    assert a == b
    # DuckDB computes the same bucket for id 7 (md5 of '42:7', first 8 hex digits).
    import hashlib

    assert dict(a)[7] == int(hashlib.md5(b"42:7").hexdigest()[:8], 16) % 100


def test_label_indexes_order_and_unseen_labels(spark):
    train = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "g string")
    idx = {r.label: (r.idx, r.n_train) for r in fe.label_indexes(train, ["g"]).collect()}
    assert idx == {"b": (0.0, 2), "a": (1.0, 1), "c": (2.0, 1), None: (3.0, 1)}


def test_one_hot_gives_a_slot_per_training_label_and_zeros_otherwise(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    from tabinsight.spec import TableSpec

    spec = TableSpec("id", None, ("g",), "d", ("x",), date_features=())
    train = spark.createDataFrame([(1, "b", 1.0), (2, "b", 1.0), (3, "c", 1.0), (4, "a", 1.0), (5, None, 1.0)], "id int, g string, x double")
    model = Pipeline(stages=fe.encoding_stages(spec)).fit(train)
    apply = spark.createDataFrame([(1, "b", 2.0), (2, "a", 2.0), (3, "c", 2.0), (4, "z", 2.0), (5, None, 2.0), (6, "a", None)], "id int, g string, x double")
    got = {r.id: r.v for r in model.transform(apply).select("id", vector_to_array("features").alias("v")).collect()}
    assert got == {1: [1.0, 0.0, 0.0, 2.0], 2: [0.0, 1.0, 0.0, 2.0], 3: [0.0, 0.0, 1.0, 2.0], 4: [0.0, 0.0, 0.0, 2.0], 5: [0.0, 0.0, 0.0, 2.0]}
    layout = fe.feature_layout(model.stages[0], spec)
    assert [(s, b, c, lab, w) for s, b, c, lab, w in layout] == [
        (0, "g", "g", "b", 3), (1, "g", "g", "a", 3), (2, "g", "g", "c", 3), (3, "numeric", "x", None, 1)
    ]


def test_standardize_uses_sample_deviation_and_skips_incomplete_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0), (4, None, 5.0), (5, float("nan"), 5.0)], "id int, a double, k double")
    z = {r.id: (r.a, r.k) for r in fe.standardize(df, ["a", "k"], keep=["id"]).collect()}
    assert set(z) == {1, 2, 3}
    assert z[1][0] == pytest.approx(-1.0) and z[3][0] == pytest.approx(1.0) and z[2] == (0.0, 0.0)


def test_kmeans_recovers_separated_blobs(spark):
    from tabinsight.operators import clustering as cl

    rng = np.random.default_rng(3)
    centers = np.array([[0, 0, 0], [10, 10, 10], [-10, 10, 0]])
    sizes = [60, 40, 20]
    rows = []
    for g, n in enumerate(sizes):
        for _ in range(n):
            rows.append((len(rows), *map(float, centers[g] + rng.normal(scale=0.5, size=3)), g))
    df = spark.createDataFrame(rows, "id int, f1 double, f2 double, f3 double, g int")
    vec = cl.assemble(df, ["f1", "f2", "f3"])
    model = cl.fit_kmeans(vec, 3)
    got = {r.id: (r.cluster, r.g) for r in cl.assign_clusters(model, vec).collect()}
    # Clusters are numbered by size, and the blobs have sizes 60, 40 and 20.
    assert all(c == g for c, g in got.values())


def test_pca_matches_numpy_up_to_the_sign_rule(spark):
    from tabinsight.operators import clustering as cl

    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 4)) @ np.array([[3, 1, 0, 0], [0, 1, 0, 0], [0, 0, 0.5, 0], [0, 0, 0, 0.1]])
    x = x - x.mean(axis=0)
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    comps, shares = cl.fit_pca(cl.assemble(df, ["a", "b", "c", "d"]), 2)
    evals, evecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(evals)[::-1]
    for j in range(2):
        v = evecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(comps[:, j], v, atol=1e-6)
        assert shares[j] == pytest.approx(evals[order[j]] / evals.sum())
    pcs = np.array(df.select(*cl.projections(["a", "b", "c", "d"], comps, ["p1", "p2"])).collect())
    assert np.allclose(pcs, x @ comps, atol=1e-9)
    assert abs(np.corrcoef(pcs.T)[0, 1]) < 1e-6


def test_nan_is_not_a_missing_value_in_null_counts(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "v double")
    assert qual.null_counts(df).first().n_null == 1
    assert math.isnan(df.first()[0])


def test_vector_elements_become_columns(spark):
    from pyspark.ml.linalg import Vectors

    from tabinsight.functions import vector_elements

    df = spark.createDataFrame([(Vectors.dense(1.0, 2.0, 3.0),), (Vectors.sparse(3, {1: 5.0}),)], ["v"])
    assert [tuple(r) for r in df.select(*vector_elements("v", ["a", "b"])).collect()] == [(1.0, 2.0), (0.0, 5.0)]


def test_correlation_matrix_equals_pandas_on_gaps_and_large_values(spark):
    r = np.random.default_rng(5)
    x = r.normal(size=(400, 4)) @ r.normal(size=(4, 4)) + [0, 1e9, -5, 0]
    x[r.random(x.shape) < 0.2] = np.nan
    pdf = pd.DataFrame(x, columns=list("abcd")).assign(constant=0.1, never=np.nan, once=[7.0] + [np.nan] * 399)
    found = corr.correlation_matrix(spark.createDataFrame(pdf).repartition(3), list(pdf.columns)).toPandas()
    assert len(found) == 49 and not found.duplicated(["col_a", "col_b"]).any()
    expected = pdf.corr()
    for row in found.itertuples():
        assert row.n_pairs == (pdf[row.col_a].notna() & pdf[row.col_b].notna()).sum()
        if {row.col_a, row.col_b} & {"constant", "never", "once"}:
            assert np.isnan(row.r)
        else:
            assert row.r == pytest.approx(expected.loc[row.col_a, row.col_b], rel=1e-6)
    assert corr.correlation_matrix(spark.createDataFrame(pdf).limit(0), ["a", "b"]).count() == 0
