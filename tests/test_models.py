"""Models and features on small hand-built rows, checked against known answers and brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.operators import features
from tillstar.operators.keys import add_dense_key
from tillstar.operators.models import fit_linear, kmeans_segments, predict_linear, regression_scores
from tillstar.operators.neighbors import knn_regress
from tillstar.operators.quantiles import exact_quantile, exact_quantiles_of


def _knn_rows(spark, rows):
    return spark.createDataFrame(
        [(i, float(u), float(s), float(y)) for i, u, s, y in rows],
        "sales_id long, unit_price double, total_spend double, quantity double",
    ).select(
        "sales_id",
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        F.col("total_spend").cast("decimal(21,2)").alias("total_spend"),
        "quantity",
    )


def test_knn_known_neighbours(spark):
    train = _knn_rows(spark, [(i, 1, i, i) for i in range(1, 9)] + [(9, 5, 5, 1), (10, 1, 100, 100)])
    test = _knn_rows(spark, [(101, 1, 4.5, 0), (102, 1, 1, 0), (103, 1, 1000, 0)])
    got = {r["sales_id"]: r["predicted"] for r in knn_regress(train, test, "unit_price", "total_spend", "quantity").collect()}
    assert got[101] == pytest.approx(4.0)
    assert got[102] == pytest.approx(22 / 7)
    assert got[103] == pytest.approx(131 / 7)


def test_knn_equals_brute_force_with_ties_and_repeats(spark):
    rng = np.random.default_rng(7)
    n_train, n_test = 400, 120
    # Coarse values force many exact distance ties and repeated points.
    u = rng.integers(0, 30, n_train + n_test) / 10
    s = rng.integers(0, 50, n_train + n_test) / 4
    s[:40] = 2.5
    u[:40] = 1.0
    y = rng.integers(1, 20, n_train + n_test)
    rows = [(i + 1, u[i], s[i], y[i]) for i in range(n_train + n_test)]
    train_rows, test_rows = rows[:n_train], rows[n_train:]
    got = {
        r["sales_id"]: r["predicted"]
        for r in knn_regress(
            _knn_rows(spark, train_rows), _knn_rows(spark, test_rows), "unit_price", "total_spend", "quantity"
        ).collect()
    }
    tu = np.array([round(r[1] * 100) for r in train_rows])
    ts = np.array([round(r[2] * 100) for r in train_rows])
    ty = np.array([r[3] for r in train_rows], dtype=float)
    ids = np.array([r[0] for r in train_rows])
    for qid, qu, qs, _ in test_rows:
        d2 = (tu - round(qu * 100)) ** 2 + (ts - round(qs * 100)) ** 2
        order = np.lexsort((ids, d2))[:7]
        assert got[qid] == pytest.approx(ty[order].mean()), qid


def test_knn_in_crowded_and_sparse_places(spark, monkeypatch):
    """Most points lie in a few cents, a third of all on one spot, some very far off; weights are large."""
    from tillstar.operators import neighbors

    monkeypatch.setattr(neighbors, "SAMPLES_A_LEAF", 8)
    rng = np.random.default_rng(11)
    n = 900
    u, s = rng.integers(100, 140, n), rng.integers(100, 160, n)
    u[:300], s[:300] = 111, 122
    far = slice(300, 340)
    u[far], s[far] = rng.integers(0, 10**9, 40), rng.integers(0, 10**17, 40)
    rows = [(i, int(u[i]), int(s[i]), int(rng.integers(1, 50)), bool(rng.random() < 0.3)) for i in range(n)]
    df = spark.createDataFrame(rows, "sales_id long, u long, s long, quantity int, is_test boolean").select(
        "sales_id", (F.col("u").cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("unit_price"),
        (F.col("s").cast("decimal(20,0)") / 100).cast("decimal(21,2)").alias("total_spend"), "quantity", "is_test",
    )
    missing = df.where("sales_id = 5").withColumn("unit_price", F.lit(None).cast("decimal(10,2)")).withColumn("sales_id", F.lit(-1).cast("long"))
    for weights in ((1, 1), (10**30 + 7, 3 * 10**29)):
        train, test = df.where("not is_test").union(missing), df.where("is_test").union(missing)
        got = {r[0]: r[1] for r in knn_regress(train, test, "unit_price", "total_spend", "quantity", weights=weights).collect()}
        assert got.pop(-1) is None
        own = [r for r in rows if not r[4]]
        assert set(got) == {r[0] for r in rows if r[4]}
        for i, qu, qs, _, is_test in rows:
            if is_test:
                near = sorted((weights[0] * (r[1] - qu) ** 2 + weights[1] * (r[2] - qs) ** 2, r[0], r[3]) for r in own)[:7]
                assert got[i] == pytest.approx(sum(y for *_, y in near) / 7), i


def test_knn_needs_k_training_rows(spark):
    train = _knn_rows(spark, [(1, 1, 1, 1)])
    with pytest.raises(ValueError):
        knn_regress(train, train, "unit_price", "total_spend", "quantity")


def test_kmeans_recovers_groups(spark):
    pts = [(1, 1), (2, 1), (3, 1), (50, 1), (51, 1), (52, 1), (1, 100), (1, 101), (1, 102)]
    df = spark.createDataFrame([(i, q, float(p)) for i, (q, p) in enumerate(pts)], "sales_id long, quantity int, unit_price double")
    seg = kmeans_segments(df, ["quantity", "unit_price"]).orderBy("sales_id").collect()
    centres = sorted({(r["centroid_quantity"], r["centroid_unit_price"]) for r in seg})
    assert centres == [(1.0, 101.0), (2.0, 1.0), (51.0, 1.0)]
    assert [r["cluster"] for r in seg] == [1, 1, 1, 2, 2, 2, 0, 0, 0]


def test_kmeans_needs_three_distinct_points(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (2, 1, 1.0), (3, 2, 1.0)], "sales_id long, quantity int, unit_price double")
    with pytest.raises(ValueError):
        kmeans_segments(df, ["quantity", "unit_price"])


def test_linear_fit_and_scores(spark):
    train = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], "x double, y double")
    slope, intercept, n = fit_linear(train, "x", "y")
    assert (slope, intercept, n) == (pytest.approx(0.6), pytest.approx(2.2), 5)
    test = spark.createDataFrame([(0.0, 2.0), (6.0, 7.0), (8.0, 6.0)], "x double, actual double")
    s = regression_scores(predict_linear(test, "x", slope, intercept)).first()
    assert s["mae"] == pytest.approx(0.8)
    assert s["mse"] == pytest.approx(0.826667, abs=1e-6)
    assert s["r2"] == pytest.approx(0.822857, abs=1e-6)


def test_linear_constant_feature_and_small_test(spark):
    train = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "x double, y double")
    assert fit_linear(train, "x", "y")[:2] == (0.0, 3.0)
    one = spark.createDataFrame([(1.0, 3.0, 3.0)], "x double, actual double, predicted double")
    assert regression_scores(one).first()["r2"] is None
    const = spark.createDataFrame([(1.0, 3.0, 3.0), (2.0, 3.0, 3.0)], "x double, actual double, predicted double")
    assert regression_scores(const).first()["r2"] == 1.0


def test_split_is_exact_and_partition_independent(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "sales_id")
    a = features.train_test_split(df.repartition(1))
    b = features.train_test_split(df.repartition(7))
    assert a.where("is_test").count() == 200
    assert sorted(r[0] for r in a.where("is_test").collect()) == sorted(r[0] for r in b.where("is_test").collect())
    by_hash = sorted(range(1, 1001), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    assert {r[0] for r in a.where("is_test").collect()} == set(by_hash[:200])
    assert features.test_row_count(15, 0.2) == 3


def test_split_looks_closer_where_many_hashes_share_a_prefix(spark, monkeypatch):
    monkeypatch.setattr(features, "SPLIT_DIGITS", 1)
    split = features.train_test_split(spark.range(1, 1001).withColumnRenamed("id", "sales_id"))
    by_hash = sorted(range(1, 1001), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    assert {r[0] for r in split.where("is_test").collect()} == set(by_hash[:200])


def test_stored_split_works_its_rows_out_once(spark):
    """Made-up rows that change each time they are worked out; one has no id."""
    rows = spark.range(1, 1001).select(F.when(F.col("id") < 1000, F.col("id")).alias("sales_id"), F.uuid().alias("value"))
    split = features.train_test_split(rows, store=True)
    assert sorted(split.where("is_test").collect()) == sorted(split.where("is_test").collect())
    by_hash = sorted(range(1, 1000), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    assert {r["sales_id"] for r in split.where("is_test").collect()} == set(by_hash[:200])
    assert split.count() == 1000 and split.columns == ["sales_id", "value", "is_test"]


def test_standardize_population_deviation(spark):
    rows = [(i, 1.0, float(i)) for i in range(1, 9)] + [(9, 5.0, 5.0), (10, 1.0, 100.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    z = features.standardize(df, ["a", "b"]).orderBy("id").collect()
    assert z[0]["a_z"] == pytest.approx((1 - 1.4) / 1.2)
    assert z[0]["b_z"] == pytest.approx((1 - 14.1) / 28.706968, rel=1e-6)


def test_one_hot_drops_first_and_zeroes_null(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",)], "k string")
    out = features.one_hot(df, "k").collect()
    assert [r["k_b"] for r in out] == [1, 0, 0, 0]
    assert [r["k_c"] for r in out] == [0, 0, 0, 1]
    assert "k_a" not in out[0].asDict()


def test_exact_quantile_matches_numpy(spark):
    vals = [1.0, 2.0, 3.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert exact_quantile(df, "v", 0.99)[1] == pytest.approx(np.quantile(vals, 0.99))
    rng = np.random.default_rng(3)
    many = rng.integers(0, 500, 5000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in many], "v double")
    _, got = exact_quantiles_of(df, "v", [0.25, 0.5, 0.99])
    assert got == pytest.approx(list(np.quantile(many, [0.25, 0.5, 0.99])))


@pytest.mark.parametrize("ranges", [2, 4096])
def test_quantiles_of_several_columns_at_once(spark, monkeypatch, ranges):
    from tillstar.operators import quantiles

    monkeypatch.setattr(quantiles, "RANGES", ranges)
    rng = np.random.default_rng(5)
    columns = {
        "normal": rng.normal(size=3000),
        "wide": np.concatenate([rng.normal(size=2990), [1e300, -1.7e308, 1.7e308, 5e-324, 0.0, 1e-300, 1e9, 1e10, 2.5, 2.5]]),
        "hot": np.where(rng.random(3000) < 0.9, 3.0, rng.integers(0, 9, 3000)),
    }
    df = spark.createDataFrame([tuple(map(float, row)) for row in zip(*columns.values())], ", ".join(f"{c} double" for c in columns))
    qs = [0.0, 0.25, 0.5, 0.99, 1.0]
    for values, (n, got) in zip(columns.values(), quantiles.column_quantiles(df, list(columns), qs)):
        assert n == 3000
        assert got == pytest.approx(list(np.quantile(values, qs)), rel=1e-12)


def test_quantiles_of_missing_values(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), 4.0)], "a double, b double")
    from tillstar.operators.quantiles import column_quantiles

    assert column_quantiles(df, ["a", "b"], [0.5]) == [(0, [None]), (1, [4.0])]


def test_dense_key_with_hot_copies(spark):
    rows = [("a", 1)] * 500 + [("b", 2), ("c", 3), (None, 4)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    keyed = add_dense_key(df, ["k", "v"], "id", buckets=4).collect()
    ids = sorted(r["id"] for r in keyed)
    assert ids == list(range(1, len(rows) + 1))
    first = min(keyed, key=lambda r: r["id"])
    assert first["k"] is None


def test_segments_of_repeated_rows(spark):
    """Made-up rows, most of them equal: each counts in its centroid, and carried columns stay with their row."""
    rows = spark.range(900).selectExpr("id sales_id", "if(id < 800, 1, if(id < 850, 2 + id % 2, 50 + id % 3)) x", "-id other")
    found = kmeans_segments(rows, ["x"], carry=["other"]).join(rows.select("sales_id", "x"), "sales_id").collect()
    for cluster in range(3):
        own = [r for r in found if r["cluster"] == cluster]
        assert own[0]["centroid_x"] == pytest.approx(sum(r["x"] for r in own) / len(own))
    assert all(r["other"] == -r["sales_id"] for r in found) and len(found) == 900
