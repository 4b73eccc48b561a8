import datetime
import math
import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, lit

from flatmarket.functions.dates import parse_month_label, month_label, parse_date
from flatmarket.functions.errors import (
    ACTUAL,
    PREDICTED,
    error_columns,
    regression_metrics,
)
from flatmarket.functions.geo import haversine_km, insee_to_postal
from flatmarket.functions.numeric import (
    double_sql,
    deterministic_mean,
    deterministic_sum,
    round_half_even,
)
from flatmarket.functions.size import surface_class
from flatmarket.operators.reshape import create_small_df


def evaluate(spark, column_func, data_type: str, values) -> list:
    df = create_small_df(spark, [(value,) for value in values], {"value": data_type})
    return [row[0] for row in df.select(column_func(col("value"))).collect()]


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "29/02/2024",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "2024",
        "",
        None,
    ]
    assert (
        evaluate(spark, parse_date, "string", ["2024-02-29", *invalid_dates])
        == [datetime.date(2024, 2, 29)] + [None] * 9
    )


def test_month_labels_round_trip(spark):
    labels_df = create_small_df(
        spark, [(2021, 3), (987, 12)], {"year": "int", "month": "int"}
    ).select(month_label())
    rows = labels_df.toDF("year_month").withColumns(parse_month_label()).collect()
    assert [tuple(row) for row in rows] == [("2021-03", 2021, 3), ("0987-12", 987, 12)]


def test_surface_classes_include_their_upper_bound(spark):
    actual = evaluate(
        spark, surface_class, "double", [9.0, 9.01, 40.0, 80.0, 80.01, None]
    )
    assert actual == [None, "small", "small", "medium", "large", None]


def test_converts_insee_codes_to_postal_codes(spark):
    assert evaluate(spark, insee_to_postal, "bigint", [75104, 75120, 75056, None]) == [
        75004,
        75020,
        75056,
        None,
    ]


def test_rounds_half_to_even(spark):
    assert evaluate(
        spark, round_half_even, "double", [0.125, 0.375, -0.125, 1.006]
    ) == [0.12, 0.38, -0.12, 1.01]


def test_doubles_round_trip_through_sql_literals(spark):
    values = [0.1, 5e-324, -1.7976931348623157e308, math.inf, -math.inf, None]
    assert list(spark.range(1).selectExpr(*map(double_sql, values)).first()) == values


def test_haversine_on_known_distances(spark):
    pairs = [
        (0.0, 0.0, 90.0, 0.0),
        (179.5, 0.0, -179.5, 0.0),
        (2.0, 48.0, -178.0, -48.0),
        (2.0, 48.0, 2.0, 48.0),
    ]
    rows = (
        create_small_df(spark, pairs, dict.fromkeys("abcd", "double"))
        .select(haversine_km(*"abcd"))
        .collect()
    )
    assert [row[0] for row in rows] == pytest.approx(
        [6371 * math.radians(angle) for angle in (90, 1, 180, 0)]
    )


def test_deterministic_aggregates_are_bitwise_equal_across_partitionings(spark):
    rng = random.Random(1)
    values = [rng.uniform(1, 50) * rng.choice([1, -1, 1e4]) for _ in range(5000)]
    df = create_small_df(
        spark, [(value,) for value in [*values, None]], {"value": "double"}
    )
    results = {
        df.repartition(n)
        .agg(deterministic_sum("value"), deterministic_mean("value"))
        .first()
        for n in (1, 3, 7)
    }
    assert len(results) == 1
    assert list(results.pop()) == pytest.approx(
        [math.fsum(values), math.fsum(values) / 5000], rel=1e-15
    )


def test_percentage_error_of_a_zero_price_is_null(spark):
    df = create_small_df(
        spark, [(0.0, 5.0), (800.0, 799.0)], {ACTUAL: "double", PREDICTED: "double"}
    )
    errors = [
        tuple(row)
        for row in df.select(*error_columns(round_percent=True).values()).collect()
    ]
    assert errors == [(5.0, 5.0, None, None), (-1.0, 1.0, -0.12, 0.12)]


def test_regression_metrics_match_spark_ml(spark):
    pairs = [(1.0, 1.5), (2.0, 1.0), (4.0, 4.5), (8.0, 7.0), (100.0, None)]
    df = create_small_df(spark, pairs, {ACTUAL: "double", PREDICTED: "double"})
    for metric_name, value in df.agg(*regression_metrics()).first().asDict().items():
        evaluator = RegressionEvaluator(
            labelCol=ACTUAL, predictionCol=PREDICTED, metricName=metric_name
        )
        assert value == pytest.approx(evaluator.evaluate(df.dropna()))
    assert df.withColumn(ACTUAL, lit(0.1)).agg(*regression_metrics()).first().r2 is None
