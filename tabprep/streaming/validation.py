"""Streaming validation: validate incoming files and incrementally update run reports and column statistics.

Statistics are held in Spark's state store without a watermark, so late-arriving rows are never dropped. The state
has one entry per run and column, not per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabprep.config import ColumnRule, ValidationSettings
from tabprep.functions.rules import find_missing_columns
from tabprep.functions.sql import alias_exprs
from tabprep.operators.checks import range_count_exprs
from tabprep.operators.deliveries import Deliveries
from tabprep.operators.drift import MEANS_BY_NAME, with_drift
from tabprep.operators.lookup import Lookup, checkpoint, checkpoint_and_measure
from tabprep.operators.scaler import SCALE_AGGREGATES
from tabprep.operators.statistics import unpivot_columns, summarize, with_column_names
from tabprep.sources.versions import VersionedTable
from tabprep.streaming import runner

# Maximum number of ids to inline in an IN filter.
_MAX_IN_LIST_IDS = 10_000


def _build_pushdown_filter(file_lookup: Lookup) -> Column:
    """Build a predicate that prunes the scan to the batch's files: an IN list, or an id range for large batches."""
    if file_lookup.measures["n_files"] > _MAX_IN_LIST_IDS:
        return F.col("file_id").between(
            file_lookup.measures["first"], file_lookup.measures["last"]
        )
    file_ids = [
        f"{row.file_id}L" for row in file_lookup.table.select("file_id").collect()
    ]
    return F.expr(f"file_id IN ({', '.join(file_ids)})" if file_ids else "false")


class FileGate:
    """Records the validation outcome of each incoming file and appends the data rows of those that pass.

    ``read_lines`` is called for each micro-batch so that it picks up the lines of newly arrived files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: Sequence[ColumnRule],
        read_lines: Callable[[], DataFrame],
    ):
        self.output = output
        self.rules = rules
        self.read_lines = read_lines
        self.accepted = VersionedTable(
            spark, f"{output}/accepted", "file_id bigint, line_no bigint, line string"
        )
        self.outcomes = VersionedTable(
            spark,
            f"{output}/outcomes",
            "file_id bigint, feed_id bigint, outcome string, n_rows bigint, names array<string>",
        )

    def start(self, files_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return runner.start(files_df, self._gate, self.output, "append", interval)

    def _gate(self, files_df: DataFrame, batch_id: int) -> None:
        file_lookup = Lookup(
            files_df,
            ["file_id"],
            n_files="count(1)",
            first="min(file_id)",
            last="max(file_id)",
        )
        lines_df = self.read_lines().filter(_build_pushdown_filter(file_lookup))
        deliveries = Deliveries.read(
            file_lookup.table, file_lookup.join(lines_df, "left_semi")
        )
        outcome_expr = f"""CASE
            WHEN status != 'readable' THEN status
            WHEN size({find_missing_columns("names", self.rules)}) > 0 THEN 'missing_columns'
            ELSE 'passed'
        END"""
        data_df = checkpoint(deliveries.data_rows(outcome=outcome_expr))
        self.accepted.add(data_df.filter("outcome = 'passed'"), batch_id)
        row_counts_df = deliveries.headers.join(
            data_df.groupBy("file_id").count(), "file_id", "left"
        )
        self.outcomes.add(
            row_counts_df.select(
                "*", *alias_exprs(outcome=outcome_expr, n_rows="coalesce(count, 0)")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return each file's validation outcome and accepted row count."""
        accepted_counts_df = (
            self.accepted.read()
            .groupBy("file_id")
            .agg(*alias_exprs(n_accepted="count(1)"))
        )
        return (
            self.outcomes.read()
            .drop("names")
            .join(accepted_counts_df, "file_id", "left")
            .fillna(0, ["n_accepted"])
        )


class RunValidator:
    """Maintains a report per ``run_id``. A late-arriving row updates its run's report and the next run's drift."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        columns: Sequence[str],
        rules: Sequence[ColumnRule],
        settings: ValidationSettings = ValidationSettings(),
    ):
        self.output = output
        self.columns = columns
        self.rules = rules
        self.settings = settings
        counts_ddl = (
            "run_id bigint, n_rows bigint, n_missing bigint, n_out_of_range bigint"
        )
        self.statistics = VersionedTable(
            spark,
            f"{output}/statistics",
            f"{counts_ddl}, column_name string, mean double",
            ["run_id", "column_name"],
        )
        self.reports = VersionedTable(
            spark,
            f"{output}/reports",
            f"{counts_ddl}, drift_score double, drifted_columns array<string>",
            ["run_id"],
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        unpivoted_df = unpivot_columns(stream_df, self.columns, ["run_id"])
        summary_df = summarize(
            unpivoted_df, ["run_id"], **range_count_exprs(self.columns, self.rules)
        )
        total_exprs = alias_exprs(
            n_rows="n + n_missing", n_out_of_range="n_below + n_above"
        )
        updates_df = with_column_names(summary_df, self.columns, ["run_id"]).select(
            "*", *total_exprs
        )
        return runner.start(
            updates_df.select(self.statistics.schema.names),
            self._revise,
            self.output,
            "update",
            interval,
        )

    def _revise(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert statistics and recompute reports from the earliest updated run on; earlier runs are unaffected."""
        updates_df, metrics = checkpoint_and_measure(updates_df, first="min(run_id)")
        if metrics["first"] is None:
            return
        self.statistics.add(updates_df, batch_id)
        stats_df = self.statistics.read()
        is_affected = F.col("run_id") >= metrics["first"]
        baseline_id = stats_df.filter(~is_affected).agg(F.max("run_id")).first()[0]
        agg_exprs = alias_exprs(
            n_rows="max(n_rows)",
            n_missing="sum(n_missing)",
            n_out_of_range="sum(n_out_of_range)",
            means=MEANS_BY_NAME,
        )
        runs_df = (
            stats_df.filter(is_affected | (F.col("run_id") == baseline_id))
            .groupBy("run_id")
            .agg(*agg_exprs)
        )
        self.reports.add(
            with_drift(runs_df, (), ["run_id"], self.settings).filter(is_affected),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.reports.read()


class RunningProfile:
    """Maintains cumulative statistics and scaler parameters for each column without rescanning earlier rows."""

    def __init__(self, spark: SparkSession, output: str, columns: Sequence[str]):
        self.output, self.columns = output, columns
        self.statistics = VersionedTable(
            spark,
            f"{output}/statistics",
            "field_index int, n_missing bigint, n bigint, mean double, std double, scale double,"
            " min_value double, max_value double",
            ["field_index"],
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        updates_df = summarize(
            unpivot_columns(stream_df, self.columns), scale=SCALE_AGGREGATES["scale"]
        )
        return runner.start(
            updates_df,
            runner.make_table_sink(self.statistics),
            self.output,
            "update",
            interval,
        )

    def read(self) -> DataFrame:
        stats_df = with_column_names(self.statistics.read(), self.columns)
        return stats_df.select("column_name", *self.statistics.schema.names).drop(
            "field_index"
        )
