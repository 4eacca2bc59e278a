"""Streaming retraining job that always serves a model trained on the latest trainable run.

A late-arriving row can make a run trainable, or untrainable by introducing a single-row class. All usable rows are
therefore retained, and each micro-batch uses the class counts to re-evaluate which run to serve.
"""

from __future__ import annotations

import logging
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tabprep.config import Config
from tabprep.functions.sql import array, alias_exprs, quoted, text
from tabprep.operators.classes import class_counts
from tabprep.operators.gate import GateClosed
from tabprep.operators.lookup import checkpoint
from tabprep.operators.split import n_test_rows_expr
from tabprep.plans.evaluation import evaluate_prepared
from tabprep.plans.preparation import prepare
from tabprep.plans.training import fit, filter_trainable_rows
from tabprep.plans.validation import validate_runs
from tabprep.sources import storage
from tabprep.sources.tables import create_small_table
from tabprep.sources.versions import (
    VersionedTable,
    current_version_folder,
    new_version,
    get_latest_version_number,
)
from tabprep.streaming import runner

logger = logging.getLogger(__name__)

_PREDICTIONS_SCHEMA = (
    "sample_id bigint, run_id bigint, split string, target bigint, prediction bigint"
)


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "_metadata.file_path AS _file")


class Retrainer:
    """Retrains and atomically publishes the model, scaler and feature names to ``served``.

    Input rows must have ``sample_id`` and ``run_id``. Before publishing, a report on the run's usable rows,
    including drift from the previously trained run, is written to ``validation``, and the model's test metrics are
    written to the new version's ``evaluation`` folder.
    """

    def __init__(self, spark: SparkSession, output: str, config: Config = Config()):
        self.spark = spark
        self.output = output
        self.config = config
        self.served = f"{output}/served"
        self.validation = f"{output}/validation"
        self.features = config.stream_features
        self.target = config.preparation.target_column
        run_target_ddl = f"run_id bigint, {quoted(self.target)} bigint"
        features_ddl = ", ".join(f"{quoted(name)} double" for name in self.features)
        schema = f"sample_id bigint, {run_target_ddl}, {features_ddl}"
        self.rows = VersionedTable(spark, f"{output}/rows", schema, sorted_by="run_id")
        self.counts = VersionedTable(
            spark, f"{output}/counts", f"{run_target_ddl}, n_rows bigint"
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the retraining query. ``stream_df`` must come from a Parquet file source."""
        return runner.start(
            _with_file_path(stream_df), self._on_batch, self.output, "append", interval
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        self._require_columns(batch_df)
        trainable_df = filter_trainable_rows(batch_df, self.features, self.target)
        self.rows.add(trainable_df, batch_id)
        self.counts.add(class_counts(trainable_df, self.target, ["run_id"]), batch_id)
        run = self._newest_trainable_run()
        if run is None:
            logger.warning("no run can be trained; the served model stays")
        elif run != self._served_run():
            self._retrain(run)

    def _require_columns(self, batch_df: DataFrame) -> None:
        """Raise ``GateClosed`` if a file in the batch is missing an expected column.

        With an explicit schema, a missing column is read as nulls. To tell it from an all-null column, the affected
        files (at most one batch) are reread with a default for every column, which Spark applies only when the
        column is missing from the file.
        """
        expected_schema = self.rows.schema

        def find_all_null_columns(df: DataFrame, alias: str) -> DataFrame:
            names_expr = array(
                f"if(count({quoted(name)}) = 0, {text(name)}, NULL)"
                for name in expected_schema.names
            )
            return df.groupBy("_file").agg(
                *alias_exprs(**{alias: f"array_compact({names_expr})"})
            )

        all_null_df = find_all_null_columns(batch_df, "all_null").filter(
            "size(all_null) > 0"
        )
        if paths := [unquote(row["_file"]) for row in all_null_df.collect()]:
            fields = [
                StructField(
                    field.name, field.dataType, metadata={"EXISTS_DEFAULT": "0"}
                )
                for field in expected_schema
            ]
            reread_df = find_all_null_columns(
                _with_file_path(
                    self.spark.read.schema(StructType(fields)).parquet(*paths)
                ),
                "present",
            )
            missing_df = all_null_df.join(reread_df, "_file").selectExpr(
                "_file", "array_except(all_null, present) AS absent"
            )
            if row := missing_df.filter("size(absent) > 0").first():
                raise GateClosed(
                    f"{row['_file']} lacks the columns {', '.join(row.absent)}"
                )

    def _newest_trainable_run(self) -> dict[str, Any] | None:
        """Return the latest trainable run's id and row count, if any. Runs are append-only, so these detect changes."""
        class_counts_df = (
            self.counts.read()
            .groupBy("run_id", quoted(self.target))
            .agg(*alias_exprs(size="sum(n_rows)"))
        )
        runs_df = class_counts_df.groupBy("run_id").agg(
            *alias_exprs(n_rows="sum(size)", n_classes="count(1)", smallest="min(size)")
        )
        n_test_expr = n_test_rows_expr("n_rows", self.config.preparation.test_size)
        trainable_runs_df = runs_df.filter(
            f"smallest > 1 AND n_classes BETWEEN 2 AND {n_test_expr}"
        )
        latest_run = trainable_runs_df.agg(F.max(F.struct("run_id", "n_rows"))).first()[
            0
        ]
        return latest_run.asDict() if latest_run else None

    def _served_run(self) -> dict[str, Any] | None:
        if not get_latest_version_number(self.spark, self.served):
            return None
        return storage.read_json(
            self.spark, f"{current_version_folder(self.spark, self.served)}/run.json"
        )

    def _retrain(self, run: dict[str, Any]) -> None:
        run_df = checkpoint(self.rows.read().filter(F.col("run_id") == run["run_id"]))
        columns = [*self.features, self.target]
        config = self.config
        report = validate_runs(
            run_df, columns, "run_id", config.rules, self.validation, config.validation
        ).first()
        if not report.schema_valid:
            raise GateClosed(
                f"run {run['run_id']} is invalid: {'; '.join(report.issues)}"
            )
        with new_version(self.spark, self.served) as folder:
            prepared = prepare(
                run_df,
                ["sample_id"],
                f"{folder}/prepared",
                self.features,
                config.preparation,
            )
            trained = fit(prepared, config.model)
            evaluate_prepared(
                prepared, trained.model, f"{folder}/evaluation", ["prediction"]
            )
            trained.save(self.spark, folder)
            storage.write_json(self.spark, f"{folder}/run.json", run)

    def read(self) -> DataFrame:
        """Return the served model's predictions for its run, or an empty DataFrame if no run is trainable."""
        run = self._served_run()
        if run is None or self._newest_trainable_run() is None:
            return create_small_table(self.spark, [], _PREDICTIONS_SCHEMA)
        folder = current_version_folder(self.spark, self.served)
        predictions_df = self.spark.read.parquet(
            f"{current_version_folder(self.spark, f'{folder}/evaluation')}/predictions"
        )
        return predictions_df.selectExpr(
            "sample_id", f"{run['run_id']}L AS run_id", "split", "target", "prediction"
        )
