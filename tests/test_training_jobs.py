"""Test the training jobs with production settings, using held-out cells and exact round trips."""

import shutil
from unittest import mock

import pytest

from flatmarket.ml.scoring import predict
from flatmarket.plans.stages import StagedPipeline
from flatmarket.queries import loading, preparation, sql
from tests import odd_tables
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    data_dir,
    run_sql,
    stop_before_marking,
)

pytestmark = pytest.mark.usefixtures("shared_first_steps")

KEY = ["split", "code_postal", "year", "month"]


def assert_beats_the_train_mean(
    result_df, *columns: str, within_train_range: bool = True
) -> None:
    cells = result_df.toPandas()
    train_prices = cells.actual_price_m2[cells.split == "train"]
    assert cells[list(columns)].notna().all(axis=None)
    for name in columns:
        assert (
            not within_train_range
            or cells[name].between(train_prices.min(), train_prices.max()).all()
        )
        for _, split_cells in cells.groupby("split"):
            baseline_mae = (
                (train_prices.mean() - split_cells.actual_price_m2).abs().mean()
            )
            assert (
                split_cells[name] - split_cells.actual_price_m2
            ).abs().mean() < baseline_mae


def test_target_encoding_is_fitted_on_train_cells(spark, odd_dir):
    encoded = preparation.boosted_category_encoding(spark, odd_dir).toPandas()
    cells = run_sql(odd_dir, sql.build_statement("model_cells")).to_pandas()
    train = cells.query("split == 'train'")
    assert (
        len(encoded) == 3 * len(cells)
        and (encoded.fitting_value.notna() == (encoded.split == "train")).all()
    )
    for row in encoded.itertuples():
        prices = train.price_per_sqrtm[train[row.feature_name] == row.category]
        assert row.encoded_value == pytest.approx(
            (prices.sum() + train.price_per_sqrtm.mean()) / (len(prices) + 1)
        )


def test_pipeline_resumes_after_failure_in_each_stage(spark, tmp_path):
    input_dir, committed_files = data_dir("sf0.001"), set()
    for stage in ("clean", "cells", "model", "scores"):
        with stop_before_marking(f"/{stage}"), pytest.raises(SimulatedJobFailure):
            loading.run_all_stages(spark, input_dir, str(tmp_path))
        committed_files |= {
            path
            for marker in tmp_path.glob("*/_DONE")
            for path in marker.parent.rglob("part-*")
        }

    resumed_df = loading.run_all_stages(spark, input_dir, str(tmp_path))
    assert committed_files and all(path.exists() for path in committed_files)
    assert not resumed_df.isEmpty() and list(
        tmp_path.glob("scores/forest_predictions/v*/*.csv")
    )
    assert_same_rows(resumed_df, loading.run_all_stages(spark, input_dir), tolerance=0)

    # A model newer than the scores triggers rescoring, which requires the cells table.
    (tmp_path / "model/_DONE").touch()
    shutil.rmtree(tmp_path / "cells/cells.parquet")
    with pytest.raises(FileNotFoundError, match="Missing input: .*cells.parquet"):
        loading.run_all_stages(spark, input_dir, str(tmp_path))


def test_pipeline_rejects_missing_input_but_accepts_empty_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Missing input: .*mutation_file_lines"):
        loading.run_all_stages(spark, str(tmp_path))
    assert (
        loading.run_all_stages(
            spark, odd_tables.write(tmp_path, mutation_file_lines=[])
        ).collect()
        == []
    )


def test_completed_pipeline_detects_new_and_missing_input(spark, tmp_path, monkeypatch):
    stage_calls = []
    for stage in ("_clean", "_build_cells", "_train", "_score"):
        monkeypatch.setattr(
            StagedPipeline, stage, lambda self, folder: stage_calls.append(folder)
        )
    monkeypatch.setattr(StagedPipeline, "_stored", mock.Mock())
    (tmp_path / "sales").mkdir()
    (tmp_path / "stations.csv").write_text("header")

    def run_and_count_stages(sales_dir: str) -> int:
        stage_calls.clear()
        StagedPipeline(
            spark,
            f"{tmp_path}/{sales_dir}",
            f"{tmp_path}/stations.csv",
            f"{tmp_path}/out",
        ).run()
        return len(stage_calls)

    assert (run_and_count_stages("sales"), run_and_count_stages("sales")) == (4, 0)
    (tmp_path / "sales/2026.csv").write_text("header")
    assert (run_and_count_stages("sales"), run_and_count_stages("sales")) == (4, 0)
    with pytest.raises(FileNotFoundError, match="Missing input: .*elsewhere"):
        run_and_count_stages("elsewhere")
