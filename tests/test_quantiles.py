import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import count

from flatmarket import limits
from flatmarket.operators.quantiles import (
    Quantile,
    compute_column_quantiles,
    compute_exact_quantiles,
)
from flatmarket.operators.reshape import create_small_df
from tests.support import NAN, settings

FRACTIONS = [0.0, 0.25, 0.5, 0.9, 1.0]
_rng = random.Random(3)
GROUPS = {
    "heavy tails": [
        _rng.lognormvariate(0, 30) * _rng.choice([-1, 1]) for _ in range(700)
    ],
    "crowded": [48.85 + _rng.random() * 1e-9 for _ in range(500)] + [48.86],
    "neighbouring doubles": [1 + i * 2.0**-52 for i in range(301)],
    "copies": [5.0] * 400 + [0.0, -0.0, 6.0] * 50,
    "extreme": [1.7e308, -1.7e308, 5e-324] * 20,
    "gaps": [None, NAN] * 40 + [1.0, 2.0],
    "only gaps": [None, NAN] * 40,
    "single": [3.0],
    None: [float(i) for i in range(100)],
}


def expected_quantiles(values):
    valid = [value for value in values if value is not None and not math.isnan(value)]
    return (
        pytest.approx(np.quantile(valid, FRACTIONS).tolist(), rel=1e-15, abs=0)
        if valid
        else [None] * len(FRACTIONS)
    )


@pytest.fixture(params=[10**6, 20], ids=["sorting", "narrowing"])
def either_route(request, spark):
    with settings(spark, {limits.GROUP_ROWS.key: request.param}):
        yield


def test_grouped_quantiles_match_numpy(spark, either_route):
    records = [
        (name, value, i)
        for name, values in GROUPS.items()
        for i, value in enumerate(values)
    ]
    df = create_small_df(
        spark, records, {"name": "string", "value": "double", "place": "int"}
    )
    value_quantiles = {
        f"q{i}": Quantile("value", fraction) for i, fraction in enumerate(FRACTIONS)
    }
    all_quantiles = {**value_quantiles, "place": Quantile("place", 0.5)}
    actual = compute_exact_quantiles(
        df, ["name"], all_quantiles, [count("*").alias("n")]
    ).collect()

    assert len(actual) == len(GROUPS)
    for row in actual:
        values = GROUPS[row.name]
        assert [row[name] for name in value_quantiles] == expected_quantiles(
            values
        ), row.name
        assert (row.n, row.place) == (len(values), (len(values) - 1) / 2)


def test_column_quantiles_match_numpy(spark, either_route):
    columns = {
        f"c{i}": values + [None] * (700 - len(values))
        for i, values in enumerate(GROUPS.values())
    }
    df = create_small_df(
        spark, zip(*columns.values()), dict.fromkeys(columns, "double")
    )
    for name, actual in compute_column_quantiles(df, list(columns), FRACTIONS).items():
        assert actual == expected_quantiles(columns[name]), name


def test_quantiles_include_infinite_values(spark, either_route):
    values = [math.inf] * 30 + [-math.inf] * 30 + [float(i) for i in range(41)]
    df = create_small_df(spark, zip(values), {"value": "double"})
    assert compute_column_quantiles(df, ["value"], [0.0, 0.5, 0.9]) == {
        "value": [-math.inf, 20.0, math.inf]
    }
