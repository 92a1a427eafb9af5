"""Tests for exact quantiles, using NumPy as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.operators.frames import literal_table
from cartlens.operators.quantiles import exact_quantiles
from tests.shop import NAN

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.99, 1]


def test_quantiles_interpolate_and_ignore_null_and_nan(spark):
    rows = [(x, None) for x in (1.0, 2.0, 4.0, 10.0, None, NAN)]
    actual = exact_quantiles(
        literal_table(spark, rows, "x double, y int"), "xy", [0.01, 0.5, 0.99]
    )
    assert actual == {"x": pytest.approx([1.03, 3, 9.82]), "y": [None, None, None]}


def test_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    size = 20_000
    columns = {
        "money": rng.lognormal(4, 1, size).round(2),
        "signed": rng.normal(0, 1e-6, size),
        "a_third_tied": np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size)),
        "crowded": 1e9 + rng.integers(0, 5000, size) * np.spacing(1e9),
        "nested": 10.0 ** rng.uniform(-40, 0, size),
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = literal_table(spark, zip(*columns.values()), schema)
    actual = exact_quantiles(df, list(columns), PROBABILITIES)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-15, abs=0
        )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.floats(-1e12, 1e12), st.integers(1, 5)), min_size=1, max_size=40
    )
)
def test_weights_are_equivalent_to_repeated_rows(spark, rows):
    df = literal_table(spark, rows, "x double, w int")
    repeated = np.repeat(*zip(*rows))
    expected = pytest.approx(
        np.quantile(repeated, PROBABILITIES), abs=1e-15 * np.ptp(repeated)
    )
    assert exact_quantiles(df, ["x"], PROBABILITIES, weight="w")["x"] == expected


def test_infinite_values_rank_first_and_last(spark):
    df = literal_table(
        spark, [(x,) for x in (-np.inf, 1.0, 2.0, 3.0, np.inf)], "x double"
    )
    actual = exact_quantiles(df, ["x"], [0, 0.1, 0.5, 0.9, 1])["x"]
    assert actual == [-np.inf, -np.inf, 2, np.inf, np.inf]


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(1), ["id"], [50])
