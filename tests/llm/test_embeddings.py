from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubline.llm.embedding_whitening import cross_products, whiten


@pytest.mark.parametrize("spread", [1, 40, 1 << 20, 1 << 44])
def test_cross_products_are_exact(spread):
    rows = np.random.default_rng(5).integers(-spread, spread + 1, (130, 4))
    expected = [[sum(int(r[i]) * int(r[j]) for r in rows) for j in range(4)] for i in range(4)]
    assert cross_products(rows).tolist() == expected


def made_up_vectors(spark, n=300, width=5):
    random = np.random.default_rng(8)
    values = (random.normal(size=(n, width)) * [3, 1, 0.5, 0.2, 0.1]).astype("float32")
    rows = [(k, v.tolist(), "x") for k, v in enumerate(values)]
    # A copied vector, a missing one, entries that are no numbers, another length, and a row without an id.
    rows += [(900 + k, rows[7][1], "x") for k in range(50)]
    rows += [(1, None, "x"), (2, [None] + [1.0] * 4, "x"), (3, [float("nan")] * 5, "x"), (4, [float("inf")] * 5, "x")]
    rows += [(5, [1.0], "x"), (6, [], "x"), (7, [1e30] * 5, "x"), (None, rows[3][1], "x")]
    return values, spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(4)


def test_whitened_vectors_match_numpy(spark):
    values, df = made_up_vectors(spark)
    out = whiten(df, components=3, scale=64, offset=1_000_000).toPandas()
    x = np.floor(values.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert set(out.n) == {n}
    assert len(out) == (300 + 50 + 1) * 3 and out.vec_id.isna().sum() == 3
    expected = {k: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for k, row in enumerate(x)}
    first = out[out.component == 1].dropna(subset="vec_id").set_index("vec_id").deviation
    assert all(first[k] == v for k, v in expected.items())
    covariance = np.array([[float(Fraction(int(n * (fit[:, i] * fit[:, j]).sum() - sums[i] * sums[j]), n * n)) for j in range(5)] for i in range(5)])
    eigen, vectors = np.linalg.eigh(covariance)
    for k in (1, 2, 3):
        part = out[out.component == k].dropna(subset="vec_id").set_index("vec_id")
        white = part.whitened.loc[range(300)].to_numpy()
        own = (x - sums / n) @ vectors[:, -k] / np.sqrt(eigen[-k])
        assert np.allclose(white, own, atol=1e-9) or np.allclose(white, -own, atol=1e-9)
        assert np.isclose(part.explained.iloc[0], eigen[-k] / np.trace(covariance))
    assert out.identity_error.nunique() == 1 and out.identity_error.iloc[0] < 1e-9


def test_offset_changes_nothing(spark):
    _, df = made_up_vectors(spark)
    plain, moved = (whiten(df, components=2, offset=o).groupBy("vec_id", "component").agg(F.max("deviation").alias("d")).collect() for o in (0, 12345))
    assert sorted(plain, key=str) == sorted(moved, key=str)


def test_vectors_without_spread(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(3)], "vec_id long, embedding array<double>")
    rows = whiten(same).collect()
    assert len(rows) == 6 and all(r.n == 1 and r.deviation == 0 and r.whitened is None and r.explained is None for r in rows)
    assert whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(k, [float(k), float(k)]) for k in range(4)], "vec_id long, embedding array<double>")
    assert {(r.component, r.whitened is None) for r in whiten(line).collect()} == {(1, False), (2, True)}
