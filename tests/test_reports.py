import csv
import math
from pathlib import Path

import pytest

from flatmarket.plans.error_tables import sample_chart_points
from flatmarket.plans.selection import ExportLayout
from flatmarket.queries import features, reporting, sql
from tests import odd_tables
from tests.support import assert_same_rows, data_dir, get_latest_version_path, run_sql

pytestmark = pytest.mark.usefixtures("shared_first_steps")


def read_export(folder: Path) -> list[dict[str, str]]:
    part_files = sorted(get_latest_version_path(folder).glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


def test_reports_log_and_return_empty_when_no_model_is_available(
    spark, tmp_path, caplog
):
    input_dir = odd_tables.write(tmp_path, saved_features=[])
    assert reporting.monthly_comparison_report(spark, input_dir).isEmpty()
    assert "'monthly_forest' is not available" in caplog.text
    assert reporting.model_comparison_report(spark, input_dir).isEmpty()
    assert "No model for 'median' cells is available" in caplog.text


def test_export_uses_custom_layout_and_replaces_previous_export(
    spark, odd_dir, tmp_path
):
    n_rows = reporting.export_predictions(spark, odd_dir, str(tmp_path)).count()
    columns = ["year_month", "dist_center"]
    reporting.export_predictions(
        spark,
        odd_dir,
        str(tmp_path),
        columns=columns,
        sort_by="year_month",
        descending=False,
    )
    rows = read_export(tmp_path / "boosted_predictions")
    assert len(rows) == n_rows and list(rows[0]) == columns
    assert rows == sorted(rows, key=lambda row: row["year_month"])


@pytest.mark.parametrize(
    "columns, sort_by",
    [
        ([], "abs_error"),
        (["abs_error", "split"], "abs_error"),
        (["error"], "error"),
        (["error"], "abs_error"),
    ],
)
def test_rejects_invalid_export_layouts(columns, sort_by):
    with pytest.raises(ValueError):
        ExportLayout(columns, sort_by)


def test_chart_points_are_sampled_from_predictions(spark, odd_dir):
    predictions = run_sql(odd_dir, sql.build_statement("predicted_test_cells"))
    residuals_df = reporting.chart_samples(spark, odd_dir).where("chart = 'residual'")
    common_columns = [
        name for name in residuals_df.columns if name in predictions.column_names
    ]
    assert_same_rows(
        residuals_df.select(common_columns), predictions.select(common_columns)
    )

    scored_df = spark.createDataFrame(
        run_sql(data_dir("sf0.001"), sql.build_statement("predicted_test_cells"))
    )
    sample_sizes = {"scatter": 30, "residual": 7}
    for (_, chart), points in (
        sample_chart_points(scored_df, sample_sizes)
        .toPandas()
        .groupby(["model_key", "chart"])
    ):
        prices = points[["actual_price_m2", "predicted_price_m2"]].to_numpy()
        assert sorted(points.sample_no) == list(range(1, sample_sizes[chart] + 1))
        assert not points.duplicated(["code_postal", "year_month"]).any()
        assert (set(points.axis_min), set(points.axis_max)) == (
            {prices.min()},
            {prices.max()},
        )
