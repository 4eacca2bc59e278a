"""Test that solvers reach the brute-force reference optima and that saved models give identical predictions."""

import json
import shutil
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext

from tabprep.config import (
    Config,
    ForestSettings,
    LogisticSettings,
    ModelSettings,
    SvmSettings,
)
from tabprep.limits import GROUP_ROWS, MAX_NODE_VALUES, TASK_ROWS
from tabprep.models import examples, forest, logistic, store
from tabprep.models.estimators import Forest
from tabprep.operators import vectors
from tabprep.operators.scoring import FIELD_TYPES, score_rows
from tabprep.plans import training
from tabprep.plans.preparation import prepare
from tabprep.queries.training import train_each_run, train_logistic_regression
from tabprep.session import session_settings
from tabprep.sources.tables import FEATURES, read_samples
from tabprep.sources.versions import current_version_folder
from tests.brute_force import LogisticProblem, solve_exact_svm, standardize
from tests.support import fail, read_json_lines, load

SMALL_FOREST = ModelSettings(random_forest=ForestSettings(n_estimators=6, max_depth=4))
LOGISTIC = ModelSettings(algorithm="logistic_regression")
LINEAR_SVM = ModelSettings(algorithm="svm", svm=SvmSettings(kernel="linear"))
RADIAL_SVM = ModelSettings(algorithm="svm")


def train(spark, data_dir, output, settings):
    return training.train_on_all(
        read_samples(spark, data_dir), ["sample_id"], FEATURES, output, settings
    )


def test_logistic_regression_converges_to_optimum(spark, any_tables):
    pdf = load(any_tables, "samples").to_pandas().dropna()
    terms = train_logistic_regression(spark, any_tables).toPandas()
    coefficients = terms.pivot(index="target", columns="term", values="coefficient")[
        [*FEATURES, "intercept"]
    ]
    [objective] = set(terms.objective)
    assert objective == pytest.approx(
        LogisticProblem(pdf).objective(coefficients.to_numpy()), rel=1e-9
    )
    assert objective == pytest.approx(LogisticProblem(pdf).minimum(), rel=1e-4)
    assert coefficients.intercept.sum() == pytest.approx(0, abs=1e-9)


def test_per_run_models_converge_to_their_optima(spark, odd, either_plan):
    runs = dict(list(load(odd, "samples").to_pandas().dropna().groupby("run_id")))
    models = train_each_run(spark, odd).collect()
    assert sorted(row.run_id for row in models) == [
        run_id for run_id, run in runs.items() if run.target.nunique() > 1
    ]
    for model in models:
        pdf = runs[model.run_id]
        coefficients = np.column_stack([model.weights, model.intercepts])
        assert (model.n_rows, model.classes) == (len(pdf), sorted(set(pdf.target)))
        assert model.objective == pytest.approx(
            LogisticProblem(pdf).objective(coefficients), rel=1e-9
        )
        assert model.objective == pytest.approx(
            LogisticProblem(pdf).minimum(), rel=1e-4
        )


def test_lbfgs_solver_converges_to_same_optimum(spark, odd, output, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_NEWTON_COEFFICIENTS", 0)
    pdf, (model, report) = load(odd, "samples").to_pandas().dropna(), train(
        spark, odd, output, LOGISTIC
    )
    coefficients = np.column_stack(
        [model.estimator.weights, model.estimator.intercepts]
    )
    assert report["solver"] == "l-bfgs"
    assert report["objective"] == pytest.approx(
        LogisticProblem(pdf).objective(coefficients), rel=1e-6
    )
    assert report["objective"] == pytest.approx(
        LogisticProblem(pdf).minimum(), rel=1e-3
    )


@pytest.mark.parametrize("settings", [LINEAR_SVM, RADIAL_SVM], ids=["linear", "radial"])
def test_svm_objective_is_close_to_exact_optimum(spark, odd, output, settings):
    pdf, (model, report) = load(odd, "samples").to_pandas().dropna(), train(
        spark, odd, output, settings
    )
    features = standardize(pdf)
    estimator = model.estimator

    def rbf_kernel(points):
        return np.exp(
            -np.square(points[:, None] - points).sum(axis=2)
            / (len(FEATURES) * features.var())
        )

    is_linear = settings is LINEAR_SVM
    kernel = features @ features.T if is_linear else rbf_kernel(features)
    penalty = np.eye(len(FEATURES)) if is_linear else rbf_kernel(estimator.landmarks)
    fitted_objective = exact_objective = 0
    for target, weights, margins in zip(
        model.classes, estimator.weights, estimator.decide(features).T
    ):
        signs = np.where(pdf.target == target, 1.0, -1.0)
        fitted_objective += (
            np.maximum(0, 1 - signs * margins).sum() + weights @ penalty @ weights / 2
        )
        exact_objective += solve_exact_svm(kernel, signs).objective
    assert report["converged"] and ("kernel_approximation" in report) != is_linear
    assert exact_objective <= fitted_objective <= exact_objective * 1.02


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FAN_IN", 2)
    monkeypatch.setattr(vectors, "PIECE_SIZE", 1)
    df = spark.range(5, numPartitions=7).selectExpr(
        "array(double(id), 1D) AS features", "0 AS class_index"
    )
    with examples.passes_over(examples.Examples(df, 5, 2, 1)) as aggregate:
        assert list(aggregate(lambda features, classes: features.sum(axis=0))) == [
            10,
            5,
        ]


@pytest.mark.parametrize(
    "settings",
    [SMALL_FOREST, LOGISTIC, RADIAL_SVM],
    ids=lambda settings: settings.algorithm,
)
def test_save_and_load_preserves_predictions(spark, odd, output, settings):
    trained_model = train(spark, odd, output, settings).model
    version_dir = current_version_folder(spark, output)
    before, after = (
        sorted(
            score_rows(
                read_samples(spark, odd), [model], ["sample_id"], list(FIELD_TYPES)
            ).collect()
        )
        for model in (trained_model, store.load_current_model(spark, version_dir))
    )
    assert before == after
    info = json.loads(Path(version_dir, "model_info.json").read_text())
    assert info == {
        "model_type": settings.algorithm,
        "feature_count": 20,
        "feature_names": FEATURES,
    }


def test_forest_is_deterministic_and_respects_min_samples_split(spark, odd, output):
    def fit_nodes(df, **overrides):
        settings = ModelSettings(
            random_forest=replace(SMALL_FOREST.random_forest, **overrides)
        )
        return training.train_on_all(
            df, ["sample_id"], FEATURES, output, settings
        ).model.estimator.to_nodes()

    samples_df = read_samples(spark, odd)
    first = fit_nodes(samples_df)
    second = fit_nodes(samples_df.repartition(3))
    assert first.drop_columns("threshold") == second.drop_columns("threshold")
    # Allow for floating-point rounding: the scaler's sums depend on summation order.
    assert first["threshold"].to_numpy() == pytest.approx(
        second["threshold"].to_numpy(), rel=0, abs=1e-12
    )
    assert fit_nodes(samples_df, min_samples_split=1000).num_rows == 6


def test_reports_ignored_hyperparameters_and_non_convergence(spark, odd, output):
    hyperparameters = {
        "logistic_regression": {"max_iter": 2, "solver": "saga"},
        "svm": {"degree": 3},
    }
    config = Config.from_dict(
        {
            "model": {
                "algorithm": "logistic_regression",
                "hyperparameters": hyperparameters,
            }
        }
    )
    predictions_df = training.train_and_evaluate(
        read_samples(spark, odd), ["sample_id"], FEATURES, output, config
    )
    report = json.loads(
        Path(
            current_version_folder(spark, f"{output}/model"), "training.json"
        ).read_text()
    )
    assert report["not_honoured"] == ["logistic_regression.solver"]
    assert (report["iterations"], report["converged"]) == (2, False)

    [metrics] = read_json_lines(
        f"{current_version_folder(spark, f'{output}/evaluation')}/metrics"
    )
    test = predictions_df.toPandas().query("split == 'test'")
    assert (metrics["n_scored"], metrics["accuracy"]) == (
        len(test),
        (test.target == test.prediction).mean(),
    )


def test_fit_rejects_rows_with_missing_features(spark, odd, output):
    prepared = prepare(read_samples(spark, odd), ["sample_id"], output, FEATURES)
    with pytest.raises(ValueError, match="13 rows lack a feature"):
        training.fit(prepared)


def test_load_rejects_incomplete_or_oversized_models(spark, odd, tmp_path):
    shutil.copytree(f"{odd}/stored_models.parquet", tmp_path / "stored_models.parquet")
    assert len(store.load_models(spark, str(tmp_path), "logistic_regression")) == 3
    with pytest.raises(FileNotFoundError, match="tree_nodes"):
        store.load_models(spark, str(tmp_path))
    with session_settings(spark, {MAX_NODE_VALUES.setting: "10"}), pytest.raises(
        ValueError, match="too many"
    ):
        store.load_models(spark, odd)


def test_rejects_oversized_forest_before_training(spark, odd, output, monkeypatch):
    monkeypatch.setattr(forest, "_binned", fail)
    with session_settings(spark, {MAX_NODE_VALUES.setting: "100"}), pytest.raises(
        ValueError, match="maxNodeValues"
    ):
        train(spark, odd, output, SMALL_FOREST)


def test_forest_is_independent_of_parallelism(spark, monkeypatch):
    def fit_nodes(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        columns = [
            "array(sin(id), cos(3 * id)) AS features",
            "int(id % 3) AS class_index",
            "xxhash64(id) AS draw",
        ]
        dataset = examples.Examples(
            spark.range(30_000, numPartitions=cores).selectExpr(*columns), 30_000, 2, 3
        )
        with session_settings(spark, {TASK_ROWS.setting: str(2_000 * cores)}):
            return forest.fit_forest(
                dataset, ForestSettings(max_depth=3)
            ).estimator.to_nodes()

    assert fit_nodes(4) == fit_nodes(16)


@pytest.mark.parametrize("group_rows", [100_000, 5_000], ids=["sorted", "narrowed"])
def test_split_points_are_computed_from_all_rows(spark, group_rows):
    features = "array(double(id), double(id = 29999), if(id < 29990, 0D, id - 29994.5D)) AS features"
    df = spark.range(30_000).selectExpr(
        features, "int(id % 2) AS class_index", "id AS draw"
    )
    with session_settings(spark, {GROUP_ROWS.setting: str(group_rows)}):
        dense, rare_flag, rare_values = forest._compute_split_points(
            examples.Examples(df, 30_000, 3, 2), 4
        ).tolist()
    assert dense == [7_500.5, 15_000.5, 22_500.5, np.inf]
    assert rare_flag == [0.5, np.inf, np.inf, np.inf]
    assert rare_values == [-0.25, 0.25, np.inf, np.inf]


@pytest.mark.parametrize("dense_cells", [0, 1 << 22], ids=["sorted", "dense"])
def test_level_histograms_are_exact_and_use_bounded_memory(monkeypatch, dense_cells):
    monkeypatch.setattr(forest, "_DENSE_CELLS", dense_cells)
    rng = np.random.default_rng(0)
    hash_multiplier = 0x2545F4914F6CDD1D
    record_dtype = forest._build_record_dtype(4, 8)
    stump = Forest(
        1, 1, *np.array([[0, 0, 0], [2, 0, 0], [4, 7, 7], [1, 1, 2]]), np.zeros((3, 2))
    )
    level = forest._Level(
        stump,
        np.array([-1, -1, 0]),
        np.array([[3, 1, 0, 2]]),
        np.array([hash_multiplier]),
        8,
    )

    def measure_peak_memory(n_rows):
        rows = np.empty(n_rows, record_dtype)
        for name, upper_bound in {"draws": 2**63, "classes": 2, "bins": 8}.items():
            rows[name] = rng.integers(upper_bound, size=rows[name].shape)
        blocks = forest._unpack_blocks([rows.tobytes()], record_dtype)
        tracemalloc.start()
        packed_counts = b"".join(
            batch["counts"][0].as_py() for batch in level.count(blocks, range(1))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        right = rows[rows["bins"][:, 2] > 4]
        weights = forest._build_poisson_table()[
            (right["draws"] * hash_multiplier).view(np.uint64) >> 48
        ]
        expected = [
            np.bincount(8 * right["classes"] + right["bins"][:, feature], weights, 16)
            for feature in level.tried[0]
        ]
        assert (
            np.bincount(*np.frombuffer(packed_counts, np.int32).reshape(-1, 2).T, 64)
            == np.ravel(expected)
        ).all()
        return peak_bytes

    assert 1.5 * min(
        measure_peak_memory(1 << 19), measure_peak_memory(1 << 19)
    ) > measure_peak_memory(1 << 21)


def test_wide_rows_are_distributed_across_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(forest, "_TASK_BYTES", 100_000)
    features = "transform(sequence(1, 88), place -> sin(place * id)) AS features"
    df = spark.range(4_000).selectExpr(features, "0 AS class_index", "id AS draw")
    binned_df, n_tasks = forest._binned(
        examples.Examples(df, 4_000, 88, 1), np.tile([0, np.inf], (88, 1))
    )
    sizes = (
        binned_df.selectExpr("spark_partition_id() AS task", "length(pack) AS size")
        .groupBy("task")
        .sum("size")
    )
    sizes = [size for _, size in sizes.collect()]
    assert len(sizes) == n_tasks == 4 and sum(sizes) == 400_000 and max(sizes) < 150_000


@pytest.mark.parametrize(
    "n_tasks, cores, n_groups",
    [(1, 12, 12), (10, 12, 6), (8, 12, 3), (10, 8, 4), (600, 12, 1)],
)
def test_tree_group_count_avoids_idle_cores(n_tasks, cores, n_groups):
    assert forest._choose_tree_group_count(100, n_tasks, cores) == n_groups
    assert forest._choose_tree_group_count(1, n_tasks, cores) == 1


def test_keeps_trees_with_empty_bootstrap_samples(spark):
    df = spark.range(2).selectExpr(
        "array(double(id)) AS features", "int(id) AS class_index", "id AS draw"
    )
    estimator = forest.fit_forest(
        examples.Examples(df, 2, 1, 2), ForestSettings()
    ).estimator
    assert estimator.n_trees == 100 and estimator.shares.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("max_iter", [3, 1000])
@pytest.mark.parametrize("newton_coefficients", [0, 1024], ids=["l-bfgs", "newton"])
def test_solvers_report_convergence_consistently(
    spark, odd, output, monkeypatch, newton_coefficients, max_iter
):
    monkeypatch.setattr(logistic, "MAX_NEWTON_COEFFICIENTS", newton_coefficients)
    _, report = train(
        spark,
        odd,
        output,
        replace(LOGISTIC, logistic_regression=LogisticSettings(max_iter=max_iter)),
    )
    minimum = LogisticProblem(load(odd, "samples").to_pandas().dropna()).minimum()
    assert (
        report["converged"]
        == (report["objective"] <= minimum * (1 + 1e-6))
        == (max_iter == 1000)
    )


def test_trains_100_classes_across_many_partitions(spark, output):
    features = [
        f"sin({index + 1} * (id % 100)) + sin({index + 7} * id) / 20 AS x{index}"
        for index in range(3)
    ]
    df = spark.range(3200, numPartitions=32).selectExpr(
        "id", "0L AS run", "id % 100 AS target", *features
    )
    feature_cols = ["x0", "x1", "x2"]
    svm = replace(RADIAL_SVM, svm=SvmSettings(max_iter=1))
    assert training.train_on_all(
        df, ["id"], feature_cols, output, svm
    ).model.estimator.weights.shape == (100, 256)
    with session_settings(spark, {GROUP_ROWS.setting: "100"}):
        [model] = training.train_per_dataset(
            df, "run", "id", feature_cols, output, LogisticSettings(max_iter=2)
        ).collect()
    assert (len(model.classes), model.iterations) == (
        100,
        2,
    ) and model.objective < 3200 * np.log(100)
