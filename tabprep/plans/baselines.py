"""Persisted statistics: imported documents, each feed's current baseline, and the profile history of all runs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, pairwise

from pyspark.sql import DataFrame, SparkSession

from tabprep.functions.sql import array, double, alias_exprs, struct_from_columns
from tabprep.operators import baselines
from tabprep.operators.deliveries import ARRIVAL_ORDER, Deliveries, read_headers
from tabprep.operators.lookup import Lookup
from tabprep.operators.statistics import SUMMARY_STATISTICS, describe
from tabprep.sources.storage import write_table
from tabprep.sources.versions import VersionedTable, new_version

# A feed's baseline is a single row, so it is always replaced atomically.
_BASELINES_SCHEMA = (
    "feed_id bigint, origin string, as_of timestamp_ntz, source_id bigint,"
    " columns array<struct<column_name: string, n: bigint, mean: double, std: double>>"
)

# Orders baselines by recency. On equal timestamps, 'saved' takes precedence over 'file'.
_RECENCY_KEY = "struct(as_of, origin, source_id)"

_HISTORY_SCHEMA = (
    "run_id bigint, column_name string, n_missing bigint, n bigint, "
    + ", ".join(f"{name} double" for name in SUMMARY_STATISTICS)
)


def import_documents(documents: DataFrame, output: str) -> DataFrame:
    """Write readable documents to the long-format table ``statistics`` and unreadable ones to ``set_aside``."""
    with new_version(documents.sparkSession, output) as folder:
        baselines.filter_unreadable_documents(documents).write.parquet(
            f"{folder}/set_aside"
        )
        return write_table(
            baselines.explode_document_columns(baselines.parse_documents(documents)),
            f"{folder}/statistics",
        )


class CurrentBaselines:
    """Persisted table of the latest baseline per feed. Updates are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, _BASELINES_SCHEMA, ["feed_id"])

    def add_documents(self, documents: DataFrame) -> None:
        self._upsert(
            baselines.get_latest_document_baselines(
                baselines.parse_documents(documents)
            )
        )

    def add_files(self, files: DataFrame, lines: DataFrame) -> None:
        """Upsert a baseline from each feed's latest readable file. Data rows of older files are never parsed."""
        readable_files = read_headers(files, lines).filter("status = 'readable'")
        latest_files = readable_files.groupBy("feed_id").agg(
            *alias_exprs(
                file=f"max_by(struct(*), {struct_from_columns(ARRIVAL_ORDER)})"
            )
        )
        self._upsert(
            baselines.build_file_baselines(
                Deliveries(latest_files.select("file.*"), lines).column_profile()
            )
        )

    def read(self) -> DataFrame:
        """Return the baselines with one row per feed and numeric column."""
        column_stats = self._table.read().selectExpr("*", "inline(columns)")
        return column_stats.select(
            "feed_id", "column_name", "origin", "as_of", "n", "mean", "std"
        )

    def _upsert(self, updates: DataFrame) -> None:
        stored_recency = self._table.read().select(
            "feed_id", *alias_exprs(stored_age=_RECENCY_KEY)
        )
        self._table.add(
            updates.join(stored_recency, "feed_id", "left").filter(
                f"stored_age IS NULL OR {_RECENCY_KEY} > stored_age"
            )
        )


def get_profile_history_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned table of statistics per run and column."""
    return VersionedTable(spark, folder, _HISTORY_SCHEMA)


def backfill_history(
    rows: DataFrame,
    columns: Sequence[str],
    output: str,
    n_steps: int = 8,
    stop_after: int | None = None,
) -> None:
    """Profile the runs missing from the history, oldest first, in up to ``n_steps`` commits.

    ``stop_after`` limits how many steps run. The backfill is safe to interrupt: partial writes stay uncommitted and
    are redone on the next call. Each step filters on a range of run ids, so it scans only that range if the table
    is partitioned or clustered by run.
    """
    history = get_profile_history_table(rows.sparkSession, output)
    pending_counts = (
        rows.groupBy("run_id")
        .count()
        .join(history.read().select("run_id"), "run_id", "left_anti")
    )
    cutoffs_expr = f"percentile_approx(run_id, {array(double(step / n_steps) for step in range(1, n_steps + 1))})"
    pending_runs = Lookup(
        pending_counts,
        ["run_id"],
        size="count",
        first="min(run_id)",
        last="max(run_id)",
        cuts=cutoffs_expr,
    )
    min_id = pending_runs.measures["first"]
    max_id = pending_runs.measures["last"]
    if min_id is None:
        return
    # The cutoffs are approximate and lose precision as doubles, so use the exact min and max for the outer bounds.
    bounds = sorted(
        {
            min_id - 1,
            max_id,
            *(
                cutoff
                for cutoff in pending_runs.measures["cuts"][:-1]
                if min_id <= cutoff < max_id
            ),
        }
    )
    for lower, upper in islice(pairwise(bounds), stop_after):
        step_rows = pending_runs.join(
            rows.filter(f"run_id > {lower} AND run_id <= {upper}"), "left_semi"
        )
        history.add(describe(step_rows, columns, ["run_id"]))
