"""Scheduled pipeline runs: one run per calendar period of files, oldest first, all writing to the same output.

In addition to the pipeline stages, the output contains ``runs/<period>``, each run's validation and training results.
A run is repeated only if its files, the settings or an earlier run changed, so the schedule can be resumed at any time.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.config import Config
from tabprep.functions.sql import alias_exprs, text
from tabprep.operators.gate import REPORT_SCHEMA
from tabprep.operators.lookup import Lookup
from tabprep.plans.chain import Chain, matches_fingerprint, compute_fingerprint
from tabprep.plans.preparation import load_prepared
from tabprep.sources import storage
from tabprep.sources.tables import create_small_table
from tabprep.sources.versions import (
    current_version_folder,
    new_version,
    get_latest_version_number,
)

logger = logging.getLogger(__name__)

PERIODS = ("day", "week", "month", "quarter", "year")

_RUNS_SCHEMA = (
    "period_start timestamp_ntz, n_passed bigint, n_drifted bigint, n_rows bigint, accuracy double,"
    " served_period timestamp_ntz"
)


def _run_pipeline(pipeline: Chain) -> dict[str, Any]:
    """Run as many stages as the input files allow and summarize the run from its saved reports and metrics."""
    spark = pipeline.spark
    pipeline.run_through("validation")
    reports_df = spark.read.schema(REPORT_SCHEMA).json(
        f"{pipeline.folder_of('validation')}/reports"
    )
    count_exprs = alias_exprs(
        n_passed="count_if(schema_valid)",
        n_drifted="count_if(drift_analysis.drift_detected)",
    )
    run_summary = {
        "validation": get_latest_version_number(spark, f"{pipeline.output}/validation"),
        "n_rows": 0,
        "accuracy": None,
    }
    run_summary.update(reports_df.agg(*count_exprs).first().asDict())
    if run_summary["n_passed"]:
        pipeline.run_through("prepared")
        split_summary = load_prepared(spark, f"{pipeline.output}/prepared").summary
        run_summary["n_rows"] = split_summary["n_train"] + split_summary["n_test"]
        if 2 <= split_summary["n_classes"] <= split_summary["n_test"]:
            pipeline.run_through("served")
            metrics_df = spark.read.schema("accuracy double").json(
                f"{pipeline.folder_of('served')}/metrics"
            )
            return {**run_summary, "accuracy": metrics_df.first().accuracy}
    logger.warning(
        "the run cannot be trained, so the served model stays: %s", run_summary
    )
    return run_summary


def run_schedule(
    files_df: DataFrame,
    lines_df: DataFrame,
    output_path: str,
    config: Config,
    period: str = "month",
    quoting: bool = False,
) -> DataFrame:
    """Bring all runs up to date and return one summary row per run.

    Each row counts the files that passed the quality gate, the files that drifted from their feed's previous file
    (from any run) and the splittable rows. A model is trained if there are at least two classes and no more classes
    than test rows; ``accuracy`` is its test accuracy. ``served_period`` is the run whose model was served afterwards.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}")
    spark = files_df.sparkSession
    arrival_date_expr = "CAST(arrived_at AS date)"
    start_date_expr = F.expr(
        arrival_date_expr
        if period == "day"
        else f"trunc({arrival_date_expr}, {text(period)})"
    )
    runs = []
    served_period = None
    previous_version = 0
    for (start_date,) in sorted(files_df.select(start_date_expr).distinct().collect()):
        period_files = Lookup(
            files_df.filter(start_date_expr == start_date), ["file_id"]
        )
        pipeline = Chain(
            period_files.table,
            period_files.join(lines_df, "left_semi"),
            output_path,
            config,
            quoting,
            previous_version,
        )
        run_path = f"{output_path}/runs/{start_date}"
        fingerprint = compute_fingerprint(
            pipeline.fingerprint, config, previous_version, runs
        )
        if not matches_fingerprint(spark, run_path, fingerprint):
            with new_version(spark, run_path) as folder:
                storage.write_json(spark, f"{folder}/run.json", _run_pipeline(pipeline))
                storage.write_json(spark, f"{folder}/stamp.json", fingerprint)
        run_summary = storage.read_json(
            spark, f"{current_version_folder(spark, run_path)}/run.json"
        )
        period_start = datetime.combine(start_date, datetime.min.time())
        previous_version = run_summary["validation"]
        served_period = (
            served_period if run_summary["accuracy"] is None else period_start
        )
        runs.append(
            {
                **run_summary,
                "period_start": period_start,
                "served_period": served_period,
            }
        )
    return create_small_table(spark, runs, _RUNS_SCHEMA)
