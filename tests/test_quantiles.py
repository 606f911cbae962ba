import numpy as np
import pytest

from bingewise.operators import quantiles
from bingewise.operators.quantiles import exact_quantiles, most_frequent


@pytest.mark.parametrize("max_collect", [30, 200_000])
def test_exact_quantiles_match_numpy(spark, max_collect):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.integers(0, 5, 400)])
    rows = [(float(v),) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = exact_quantiles(df, "x", probs, max_collect=max_collect)
    want = np.quantile(values, probs)
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_median_of_even_count_is_midpoint(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [6.0]


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [None]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,), (None,), (None,)], "v string")
    assert most_frequent(df, "v") == "a"


@pytest.mark.parametrize("max_collect", [25, 200_000])
def test_medians_of_several_columns_in_one_pass(spark, max_collect):
    from bingewise.operators.quantiles import exact_medians

    rng = np.random.default_rng(11)
    a = rng.normal(size=801)
    b = rng.integers(0, 7, 801).astype(float)
    rows = [(float(x), float(y)) for x, y in zip(a, b)] + [(None, float("nan"))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_medians(df, ["a", "b"], max_collect=max_collect)
    assert got["a"] == pytest.approx(float(np.median(a)), abs=1e-12)
    assert got["b"] == pytest.approx(float(np.median(b)), abs=1e-12)


def test_weighted_medians_equal_those_of_repeated_rows(spark):
    rows = [(1.0, 5.0, 1), (2.0, None, 4), (7.0, 3.0, 3), (None, 9.0, 2)]
    weighted = spark.createDataFrame(rows, "a double, b double, n int")
    repeated = spark.createDataFrame([row for row in rows for _ in range(row[2])], weighted.schema)
    found = quantiles.exact_medians(weighted, ["a", "b"], weight="n")
    assert found == quantiles.exact_medians(repeated, ["a", "b"]) == {"a": 2.0, "b": 4.0}
