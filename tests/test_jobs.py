"""End-to-end tests for job outputs and rerun behavior."""

import glob
import json
import os
from itertools import pairwise

import numpy as np
import pytest

from curbtime import cli
from curbtime.models.duration_model import DurationModel
from curbtime.models.settings import ForestSettings
from curbtime.operators import cleaning
from curbtime.operators.features import with_model_features
from curbtime.plans import ingest, predict, sample
from curbtime.queries import cleaning as cleaning_queries
from curbtime.queries import features, profiling, sampling, training
from curbtime.queries.features_sql import LABELLED_EXAMPLES
from curbtime.schema import DURATION
from curbtime.sources.tables import load, read_table, get_table_path, write_table
from tests.comparing import assert_same_rows, run_sql
from tests.rows import HEADER, SMALL_MODELS, column, make_trip_line


def _list_data_files(path: str) -> set[str]:
    """Return the part files under ``path``. Spark generates new file names on every write."""
    return set(glob.glob(f"{path}/**/part-0*.*", recursive=True))


def test_preprocessing_row_counts_reconcile(spark, data_dir, output):
    row_count = cleaning_queries.preprocess_training_trips(
        spark, data_dir, output.root
    ).count()
    report = output.read_summary("report")
    assert (
        report["validation"]["final_rows"] - report["outliers"]["outliers_removed"]
        == row_count
    )
    assert report["final_shape"] == [row_count, 11]
    stored_dtypes = dict(read_table(spark, output.path("trips")).dtypes)
    downcast_dtypes = [
        stored_dtypes[name] for name in ("passenger_count", DURATION, "pickup_latitude")
    ]
    assert downcast_dtypes == ["tinyint", "smallint", "float"]


def test_exploration_rerun_does_not_duplicate_reports(spark, data_dir, output):
    for _ in range(2):
        profiling.explore_trips(spark, data_dir, output.root)
    assert len(os.listdir(output.root)) == len(_list_data_files(output.root)) == 12
    assert read_table(spark, output.path("correlation_matrix.csv")).count() == 81


def test_bins_below_quota_are_fully_sampled(spark, data_dir):
    sample_df = sampling.build_sample_file(spark, data_dir)
    bins_df = (
        sampling.duration_quantile_bins(spark, data_dir)
        .select("id", "duration_bin")
        .dropna()
    )
    expected_df = (
        load(spark, data_dir, "trips").replace(float("nan"), None).join(bins_df, "id")
    )
    assert_same_rows(sample_df, expected_df, tolerance=0)


def test_completed_sample_is_reused_unless_forced(trips, output):
    def build_and_list_files(**options) -> set[str]:
        assert sample.build_sample(trips, output, size=200, **options).count() == 200
        return _list_data_files(output.path("sample.csv"))

    initial_files = build_and_list_files()
    assert build_and_list_files() == initial_files
    rebuilt_files = build_and_list_files(force=True)
    assert rebuilt_files != initial_files
    output.revoke_summary("recipe")
    assert build_and_list_files() != rebuilt_files


def test_sample_can_replace_training_file(spark, data_dir, output):
    paths = output.path("train.csv"), output.path("test.csv")
    for table, path in zip(("trips", "unlabelled_trips"), paths, strict=True):
        write_table(load(spark, data_dir, table), path)
    train_df, test_df = sample.load_train_and_test(
        spark, *paths, sample_folder=output, columns=["id", DURATION], limit=30
    )
    assert (train_df.columns, test_df.columns, train_df.count()) == (
        ["id", DURATION],
        ["id"],
        30,
    )
    assert all("/sample.csv/" in name for name in train_df.inputFiles())
    small_sample_df, _ = sample.load_train_and_test(
        spark, *paths, sample_folder=output, sample_size=50
    )
    assert small_sample_df.count() == 50


def test_models_are_ranked_saved_and_reported(spark, data_dir, output):
    leaderboard = training.train_and_rank_models(
        spark, data_dir, output.root, SMALL_MODELS
    )
    leaderboard = leaderboard.orderBy("model_rank").toPandas()
    assert (
        set(leaderboard.model) == set(SMALL_MODELS)
        and leaderboard.val_rmse.is_monotonic_increasing
    )
    assert list(leaderboard.is_best) == [True, False, False, False, False]
    assert set(leaderboard.train_rows + leaderboard.val_rows) == {
        run_sql(LABELLED_EXAMPLES, data_dir).num_rows
    }
    np.testing.assert_allclose(leaderboard.val_rmsle, leaderboard.val_rmse)
    assert (
        DurationModel.load(output.child("models/boosting_deep")).model_type
        == "boosting_deep"
    )
    assert (
        min(column(read_table(spark, output.path("leaderboard.csv")), "fit_seconds"))
        > 0
    )
    assert read_table(spark, output.path("feature_importance.csv")).count() == 26


def test_prediction_runs_end_to_end_and_resumes(spark, awkward_dir, output):
    stages = ("dataset", "model", "predictions.csv")

    def run_pipeline():
        settings = SMALL_MODELS["boosting_light"]
        result_df = training.predict_unlabelled_end_to_end(
            spark, awkward_dir, output.root, settings
        )
        return result_df.toArrow(), [
            _list_data_files(output.path(stage)) for stage in stages
        ]

    predictions, initial_files = run_pipeline()
    unlabelled_df = load(spark, awkward_dir, "unlabelled_trips")
    assert_same_rows(predictions.select(["id"]), unlabelled_df.select("id").distinct())
    assert predictions.to_pandas()[DURATION].between(60, 10_800).all()
    scored_pdf = (
        with_model_features(cleaning.clean(unlabelled_df))
        .toPandas()
        .merge(predictions.to_pandas())
    )
    assert (
        np.log(scored_pdf[DURATION]).corr(np.log1p(scored_pdf.haversine_distance)) > 0.8
    )
    assert output.read_summary("held_out_scores")["r2"] > 0.5

    assert run_pipeline()[1] == initial_files
    output.child("model").revoke_summary("metadata")
    rerun_predictions, rerun_files = run_pipeline()
    assert [
        old == new for old, new in zip(initial_files, rerun_files, strict=True)
    ] == [True, False, False]
    assert_same_rows(rerun_predictions, predictions)


def test_rerun_recomputes_stages_with_changed_inputs_or_settings(trips, output):
    def run_pipeline(train_df, inference_df, num_trees: int) -> list[set[str]]:
        model = DurationModel("random_forest", ForestSettings(num_trees, max_depth=1))
        result_df = predict.predict_end_to_end(train_df, inference_df, output, model)
        assert_same_rows(result_df.select("id"), inference_df.select("id").distinct())
        return [
            _list_data_files(output.path(stage))
            for stage in ("dataset", "model", "predictions.csv")
        ]

    subset_df = trips.where("vendor_id = 1")
    runs = [
        run_pipeline(trips, trips, 1),
        run_pipeline(trips, subset_df, 1),
        run_pipeline(trips, subset_df, 2),
        run_pipeline(subset_df, subset_df, 2),
    ]
    assert [sum(map(set.__eq__, *pair)) for pair in pairwise(runs)] == [2, 1, 0]


def test_cli_runs_end_to_end_from_raw_trips_to_predictions(
    spark, data_dir, output, capsys
):
    trips_path = get_table_path(data_dir, "trips")
    requests_path = get_table_path(data_dir, "trip_requests")
    dataset_dir = output.path("dataset")
    trained_dir = output.path("trained")
    cli.main(["prepare", trips_path, dataset_dir])
    override_args = [
        "--settings",
        json.dumps({"random_forest": {"max_depth": 7}}),
        "--shorten",
        "25",
    ]
    cli.main(
        [
            "train",
            dataset_dir,
            trained_dir,
            "--models",
            "ridge",
            "random_forest",
            *override_args,
        ]
    )
    forest = DurationModel.load(output.child("trained/models/random_forest"))
    assert (forest.settings.trees, forest.settings.max_depth) == (4, 7)
    cli.main(["answer", requests_path, f"{trained_dir}/catalog", output.root])
    predictions_df = read_table(spark, output.path("answers")).where(
        "seconds IS NOT NULL"
    )
    assert set(column(predictions_df, "model_name")) == {"random_forest"}
    cli.main(["explain", trips_path, f"{trained_dir}/catalog", output.root])
    assert "haversine_distance" in capsys.readouterr().out.split("feature_rank")[-1]


def test_cli_merge_sample_query_and_predict_commands(spark, data_dir, tmp_path, output):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(f"{HEADER}\n{make_trip_line('a')}\n")
    cli.main(["merge", str(tmp_path / "landing"), output.path("current")])
    assert column(ingest.CurrentTrips(output.child("current")).read(), "id") == ["a"]
    cli.main(["sample", get_table_path(data_dir, "trips"), output.root, "--size", "50"])
    assert read_table(spark, output.path("sample.csv")).count() == 50
    cli.main(["query", "weekday_profile", data_dir, output.root])
    assert read_table(spark, output.path("weekday_profile")).count() == 7

    table_paths = get_table_path(data_dir, "trips"), get_table_path(
        data_dir, "unlabelled_trips"
    )
    settings = json.dumps({"penalty": 3.0})
    cli.main(
        [
            "predict",
            *table_paths,
            output.root,
            "--model",
            "ridge",
            "--settings",
            settings,
        ]
    )
    assert DurationModel.load(output.child("model")).settings.penalty == 3
