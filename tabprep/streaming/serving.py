"""Streaming jobs for the prediction service: scoring, request metrics and drift alerts.

Requests are deduplicated by id without a watermark, so duplicates are dropped however late they arrive. The
deduplication state is evenly partitioned by id and stored on disk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabprep.config import ValidationSettings
from tabprep.functions.sql import alias_exprs
from tabprep.functions.values import hour_start, minute_start
from tabprep.models.store import Model
from tabprep.operators.lookup import checkpoint
from tabprep.operators.requests import score_requests, compute_request_drift
from tabprep.operators.scaler import Scaler
from tabprep.operators.service import extract_prediction_calls, compute_request_metrics
from tabprep.sources.versions import VersionedTable
from tabprep.streaming import runner


class RequestScorer:
    """Scores requests and appends each exactly once: to ``answers`` if valid, or to ``rejects`` with a reason."""

    def __init__(self, spark: SparkSession, output: str, models: Sequence[Model]):
        self.output, self.models = output, models
        request_ddl = "request_id bigint, model_id bigint"
        self.answers = VersionedTable(
            spark,
            f"{output}/answers",
            f"{request_ddl}, prediction bigint, probability array<double>, confidence double",
        )
        self.rejects = VersionedTable(
            spark,
            f"{output}/rejects",
            f"{request_ddl}, status string, expected_length int, received_length int",
        )

    def start(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return runner.start(
            score_requests(requests_df, self.models),
            self._store,
            self.output,
            "append",
            interval,
        )

    def _store(self, responses_df: DataFrame, batch_id: int) -> None:
        responses_df = checkpoint(responses_df)
        self.answers.add(responses_df.filter("status = 'ok'"), batch_id)
        self.rejects.add(responses_df.filter("status != 'ok'"), batch_id)

    def read(self) -> DataFrame:
        return self.answers.read()


class MinuteMetrics:
    """Maintains per-minute request counts and latency histograms for the service."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.minutes = VersionedTable(
            spark,
            f"{output}/minutes",
            "minute_start timestamp_ntz, n_requests bigint, n_failed bigint, latency_sum double, buckets array<bigint>",
            ["minute_start"],
        )

    def start(
        self, access_log_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        calls_df = extract_prediction_calls(access_log_df).select(
            "*", *alias_exprs(minute_start=minute_start("called_at"))
        )
        updates_df = compute_request_metrics(calls_df, "minute_start")
        return runner.start(
            updates_df,
            runner.make_table_sink(self.minutes),
            self.output,
            "update",
            interval,
        )

    def read(self) -> DataFrame:
        return self.minutes.read()


class DriftAlerts:
    """Maintains drift scores per model, hour and feature. An alert is active while its score exceeds the threshold."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scalers: Mapping[int, Scaler],
        settings: ValidationSettings = ValidationSettings(),
    ):
        self.output = output
        self.scalers = scalers
        self.settings = settings
        self.scores = VersionedTable(
            spark,
            f"{output}/scores",
            "model_id bigint, hour_start timestamp_ntz, feature_name string, n bigint, mean double, score double,"
            " drifted boolean",
            ["model_id", "hour_start", "feature_name"],
        )

    def start(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        updates_df = compute_request_drift(
            requests_df,
            self.scalers,
            self.settings,
            hour_start=hour_start("received_at"),
        )
        return runner.start(
            updates_df,
            runner.make_table_sink(self.scores),
            self.output,
            "update",
            interval,
        )

    def read(self) -> DataFrame:
        """Return the active drift alerts."""
        return self.scores.read().filter("drifted").drop("drifted")
