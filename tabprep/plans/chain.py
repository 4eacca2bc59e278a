"""End-to-end retraining pipeline for delivered files: validate, gate, prepare, train, evaluate and promote.

Each stage publishes to its own subfolder of the output and reads only what upstream stages published. Its output
carries a fingerprint of its inputs and settings, and is reused only while that matches. The pipeline can therefore be
rerun on the same output: it resumes after a failure, recomputes the stages affected by new files or settings, and
carries over each feed's drift baseline. ``served`` is updated last, and only if all upstream stages succeeded.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tabprep.config import Config, RetrySettings
from tabprep.models.store import MODEL_FILES, load_current_model
from tabprep.operators.deliveries import Deliveries
from tabprep.operators.gate import GateClosed, filter_passing_reports
from tabprep.plans.evaluation import evaluate_prepared
from tabprep.plans.ingestion import ingest, load_ingested_layout, load_ingested
from tabprep.plans.preparation import PreparedDataset, load_prepared, prepare
from tabprep.plans.training import train, filter_trainable_rows
from tabprep.plans.validation import load_saved_reports, validate_deliveries
from tabprep.sources import storage
from tabprep.sources.versions import (
    current_version_folder,
    new_version,
    get_latest_version_number,
)

logger = logging.getLogger(__name__)


def compute_fingerprint(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def matches_fingerprint(spark: SparkSession, output: str, fingerprint: str) -> bool:
    """Return whether the current version of ``output`` was built from inputs with the given fingerprint."""
    path = (
        get_latest_version_number(spark, output)
        and f"{current_version_folder(spark, output)}/stamp.json"
    )
    return (
        bool(path)
        and storage.exists(spark, path)
        and storage.read_json(spark, path) == fingerprint
    )


class Chain:
    """A pipeline run over ``files`` and ``lines``, which have the schemas of the csv_files and csv_lines tables.

    Drift is measured against version ``after`` of the validation output, which defaults to the current version.
    """

    def __init__(
        self,
        files: DataFrame,
        lines: DataFrame,
        output: str,
        config: Config,
        quoting: bool = False,
        after: int | None = None,
    ):
        self.spark = files.sparkSession
        self.output = output
        self.config = config
        self.files = files
        self.lines = lines
        self.quoting = quoting
        self.after = after

    def run(self) -> DataFrame:
        """Run all stale stages and return the predictions for the train and test rows."""
        self.run_through("served")
        return self.spark.read.parquet(f"{self.folder_of('evaluation')}/predictions")

    def run_through(self, last_stage: str) -> None:
        """Run stale stages in order, up to and including ``last_stage``."""
        config = self.config
        stages = {
            "validation": (
                self.validate,
                config.rules,
                config.validation,
                self.quoting,
                self.after,
            ),
            "accepted": (self.gate, config.layout),
            "prepared": (self.prepare, config.preparation),
            "model": (self.train, config.model),
            "evaluation": (self.evaluate,),
            "served": (self.promote,),
        }
        upstream_id = self.fingerprint
        for name, (run_stage, *settings) in stages.items():
            output = f"{self.output}/{name}"
            fingerprint = compute_fingerprint(upstream_id, settings)
            if matches_fingerprint(self.spark, output, fingerprint):
                logger.info("reusing %s", output)
            else:
                start_time = time.monotonic()
                _run_with_retries(run_stage, output, config.retry)
                storage.write_json(
                    self.spark, f"{self.folder_of(name)}/stamp.json", fingerprint
                )
                logger.info(
                    "published %s in %.1f s", output, time.monotonic() - start_time
                )
            if name == last_stage:
                return
            upstream_id = self.folder_of(name).removeprefix(self.output)

    def folder_of(self, stage: str) -> str:
        return current_version_folder(self.spark, f"{self.output}/{stage}")

    @cached_property
    def fingerprint(self) -> str:
        """Content hash of both input tables, independent of row order."""
        checksum_exprs = ["count(1)", "sum(CAST(xxhash64(*) AS decimal(38, 0)))"]
        return compute_fingerprint(
            *(
                tuple(df.selectExpr(*checksum_exprs).first())
                for df in (self.files, self.lines)
            )
        )

    @cached_property
    def deliveries(self) -> Deliveries:
        return Deliveries.read(self.files, self.lines, self.quoting).stored()

    def validate(self, output: str) -> None:
        validate_deliveries(
            self.deliveries,
            self.config.rules,
            output,
            self.config.validation,
            self.after,
        )

    def gate(self, output: str) -> None:
        """Ingest the files that passed validation in this run."""
        reports = load_saved_reports(
            self.spark, f"{self.output}/validation", carried=False
        )
        accepted = self.deliveries.only(
            filter_passing_reports(reports).selectExpr("result_id AS file_id")
        )
        if not accepted.n_files:
            raise GateClosed(
                f"no file passed validation; the reports are in {self.output}/validation"
            )
        ingest(accepted, output, self.config.layout)

    def prepare(self, output: str) -> None:
        prepare_ingested(self.spark, f"{self.output}/accepted", output, self.config)

    def train(self, output: str) -> None:
        train(
            load_prepared(self.spark, f"{self.output}/prepared"),
            output,
            self.config.model,
        )

    def evaluate(self, output: str) -> None:
        model = load_current_model(self.spark, self.folder_of("model"))
        evaluate_prepared(
            load_prepared(self.spark, f"{self.output}/prepared"), model, output
        )

    def promote(self, output: str) -> None:
        """Atomically publish the evaluated model with its scaler, feature names and test metrics."""
        artifacts = {
            "model": [*MODEL_FILES, "training.json"],
            "evaluation": ["metrics"],
        }
        with new_version(self.spark, output) as folder:
            for stage, names in artifacts.items():
                storage.copy_if_exists(self.spark, self.folder_of(stage), names, folder)


def prepare_ingested(
    spark: SparkSession, ingested_path: str, output: str, config: Config
) -> PreparedDataset:
    """Prepare the ingested rows that have a target and no missing features."""
    input_schema = load_ingested_layout(spark, ingested_path)
    rows = filter_trainable_rows(
        load_ingested(spark, ingested_path).rows,
        input_schema.features,
        input_schema.target,
    )
    return prepare(
        rows, ["file_id", "line_no"], output, input_schema.features, config.preparation
    )


def _run_with_retries(
    run_stage: Callable[[str], None], output: str, settings: RetrySettings
) -> None:
    """Run a stage, retrying on failure. ``GateClosed`` is deterministic, so it is not retried."""
    for _ in range(settings.retries):
        try:
            return run_stage(output)
        except GateClosed:
            raise
        except Exception:
            logger.exception(
                "%s failed; trying again in %s s", output, settings.retry_delay_s
            )
            time.sleep(settings.retry_delay_s)
    return run_stage(output)
