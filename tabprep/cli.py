"""Run the stages of a tabular classification workflow on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tabprep.config import Config
from tabprep.models.store import load_current_model, load_models, load_scalers
from tabprep.operators.gate import GateClosed, require_passed
from tabprep.plans import (
    baselines,
    evaluation,
    ingestion,
    loading,
    preparation,
    serving,
    training,
    validation,
)
from tabprep.plans.chain import Chain, prepare_ingested
from tabprep.plans.schedule import run_schedule
from tabprep.plans.undeclared import prepare_folder
from tabprep.queries import all_queries
from tabprep.session import build_session
from tabprep.sources.csv import read_delivered_files
from tabprep.sources.documents import read_json_files
from tabprep.sources.storage import working_folder
from tabprep.sources.tables import read_rules, read_table, stream_table
from tabprep.sources.versions import (
    current_version_folder,
    publish_table,
    get_latest_version_number,
)
from tabprep.streaming.retraining import Retrainer
from tabprep.streaming.serving import DriftAlerts, MinuteMetrics, RequestScorer
from tabprep.streaming.validation import FileGate, RunningProfile, RunValidator

logger = logging.getLogger(__name__)


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current version's directory if ``path`` is a versioned stage output, otherwise ``path`` itself."""
    return (
        current_version_folder(spark, path)
        if get_latest_version_number(spark, path)
        else path
    )


def generate(spark: SparkSession, config: Config, output: str) -> None:
    """Generate a labelled dataset and save it as CSV."""
    loading.generate(spark, output, config.generator)


def validate(spark: SparkSession, config: Config, files: str, output: str) -> None:
    """Validate and profile CSV files, and compare them with baselines from previous runs."""
    validation.validate_folder(
        spark,
        _resolve_current_path(spark, files),
        config.rules,
        output,
        config.validation,
    )


def gate(
    spark: SparkSession, config: Config, validated: str, feed: str | None = None
) -> None:
    """Fail unless the latest report for every feed, or for the given feed, shows a valid schema."""
    require_passed(
        validation.load_saved_reports(spark, validated),
        None if feed is None else int(feed),
    )


def ingest(spark: SparkSession, config: Config, files: str, output: str) -> None:
    """Load CSV files into a typed table and quarantine invalid rows."""
    ingestion.ingest_folder(
        spark, _resolve_current_path(spark, files), output, config.layout
    )


def prepare(spark: SparkSession, config: Config, ingested: str, output: str) -> None:
    """Create a standardized, stratified train/test split from ingested rows with no missing values."""
    prepare_ingested(spark, ingested, output, config)


def train(spark: SparkSession, config: Config, prepared: str, output: str) -> None:
    """Fit the configured algorithm on a prepared training set."""
    training.train(preparation.load_prepared(spark, prepared), output, config.model)


def evaluate(
    spark: SparkSession, config: Config, prepared: str, model: str, output: str
) -> None:
    """Evaluate a model on the test set from the same split as its training set."""
    trained_model = load_current_model(spark, _resolve_current_path(spark, model))
    evaluation.evaluate_prepared(
        preparation.load_prepared(spark, prepared), trained_model, output
    )


def retrain(
    spark: SparkSession, config: Config, files: str, output: str, per: str | None = None
) -> None:
    """Run the pipeline from files to a served model, once or per day, week or month, reusing unchanged results."""
    with working_folder(spark, "delivery") as working_dir:
        inputs = read_delivered_files(
            spark, _resolve_current_path(spark, files), working_dir
        )
        if per:
            run_schedule(*inputs, output, config, per, quoting=True).show(1_000)
        else:
            Chain(*inputs, output, config, quoting=True).run()


def prepare_files(spark: SparkSession, config: Config, files: str, output: str) -> None:
    """Split and standardize each CSV file independently, inferring its features and target type."""
    prepare_folder(
        spark, _resolve_current_path(spark, files), output, config.preparation
    )


def serve(
    spark: SparkSession,
    config: Config,
    tables: str,
    output: str,
    model: str | None = None,
) -> None:
    """Score each row of score_requests with the stored model it specifies, or with a single trained model."""
    requests_df = read_table(spark, tables, "score_requests")
    if model:
        serving.serve_published(requests_df, model, output)
    else:
        serving.serve(
            requests_df, load_models(spark, tables, named_in=requests_df), output
        )


def score(
    spark: SparkSession,
    config: Config,
    table: str,
    row_id: str,
    model: str,
    output: str,
) -> None:
    """Score a Parquet table whose rows are identified by the ROW_ID column."""
    models = [load_current_model(spark, _resolve_current_path(spark, model))]
    predictions_df = serving.score_table(
        spark.read.parquet(table), row_id, models, f"{output}/unscored"
    )
    publish_table(predictions_df, f"{output}/answers")


def import_baselines(
    spark: SparkSession, config: Config, files: str, output: str
) -> None:
    """Import JSON statistics files into a table of column statistics."""
    baselines.import_documents(read_json_files(spark, files, "baseline_id"), output)


def stream(
    spark: SparkSession,
    config: Config,
    job: str,
    tables: str,
    output: str,
    every: str | None = None,
) -> None:
    """Run a streaming job: gate, validate, profile, retrain, score, metrics or alerts."""
    columns = [*config.stream_features, config.preparation.target_column]
    match job:
        case "gate":
            read_lines = partial(read_table, spark, tables, "csv_lines")
            table = "csv_files"
            runner = FileGate(
                spark, output, config.rules or read_rules(spark, tables), read_lines
            )
        case "validate":
            rules = config.rules or read_rules(spark, tables)
            table = "samples"
            runner = RunValidator(spark, output, columns, rules, config.validation)
        case "profile":
            table = "samples"
            runner = RunningProfile(spark, output, columns)
        case "retrain":
            table = "samples"
            runner = Retrainer(spark, output, config)
        case "score":
            table = "score_requests"
            runner = RequestScorer(spark, output, load_models(spark, tables))
        case "metrics":
            table = "access_log"
            runner = MinuteMetrics(spark, output)
        case "alerts":
            table = "score_requests"
            runner = DriftAlerts(
                spark, output, load_scalers(spark, tables), config.validation
            )
        case _:
            raise SystemExit(f"there is no standing job {job!r}")
    runner.start(stream_table(spark, tables, table), every).awaitTermination()


def query(
    spark: SparkSession,
    config: Config,
    name: str,
    tables: str,
    output: str | None = None,
) -> None:
    """Run a built-in query on a directory of the standard tables, and save the result or show its first rows."""
    if name not in all_queries():
        raise SystemExit(f"{name!r} is not one of: {', '.join(sorted(all_queries()))}")
    result_df = all_queries()[name](spark, tables)
    if output:
        publish_table(result_df, output)
    else:
        result_df.show(truncate=60)


STAGES = (generate, validate, gate, ingest, prepare, train, evaluate, serve, score)
COMMANDS = (*STAGES, retrain, prepare_files, import_baselines, stream, query)


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from command parameters after ``spark`` and ``config``; those with defaults become options."""
    parser = argparse.ArgumentParser(prog="tabprep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        for name, parameter in list(inspect.signature(command).parameters.items())[2:]:
            subparser.add_argument(
                name if parameter.default is parameter.empty else f"--{name}"
            )
        subparser.add_argument(
            "--config",
            action="append",
            default=[],
            help="a YAML or JSON file; may be repeated",
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tabprep").setLevel(logging.INFO)
    command = args.pop("command")
    config = Config.from_files(*args.pop("config"))
    try:
        command(build_session(), config, **args)
    except (GateClosed, FileNotFoundError) as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
