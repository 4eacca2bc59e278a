"""Ingestion stage: load delivered CSV files into one typed table and quarantine invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import InputSchema
from tabprep.functions.cells import parse_decimal
from tabprep.functions.sql import alias_exprs, quoted, texts
from tabprep.operators.deliveries import Deliveries
from tabprep.sources.storage import (
    read_json,
    write_and_measure,
    write_json,
    write_table,
)
from tabprep.sources.versions import current_version_folder, new_version, publish_table

logger = logging.getLogger(__name__)


class IngestionResult(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def infer_layout(deliveries: Deliveries, input_schema: InputSchema) -> InputSchema:
    """Infer the unset fields of ``input_schema`` from the files.

    The features are the non-target columns of the most common header, weighted by line count. The target is text
    only if most of its values are non-numeric, so a single bad value does not turn class codes into string labels.
    """
    if input_schema.features is None:
        headers = deliveries.headers.filter(
            F.array_contains("names", input_schema.target)
        )
        line_counts = headers.groupBy("names").agg(*alias_exprs(n_lines="sum(n_lines)"))
        column_names = (
            line_counts.agg(F.max(F.struct("n_lines", "names"))["names"]).first()[0]
            or ()
        )
        input_schema = replace(
            input_schema,
            features=tuple(
                name
                for name in dict.fromkeys(column_names)
                if name != input_schema.target
            ),
        )
        if not input_schema.features:
            raise ValueError(
                f"no file has the target column {input_schema.target!r} and a feature"
            )
    if input_schema.text_target is None:
        labels = deliveries.cell_rows(texts([input_schema.target])).selectExpr(
            "cells[0] AS label"
        )
        is_text = labels.selectExpr(
            f"2 * count({parse_decimal('label')}) < count(label)"
        ).first()[0]
        input_schema = replace(input_schema, text_target=is_text)
    return input_schema


def ingest(
    deliveries: Deliveries, output: str, input_schema: InputSchema = InputSchema()
) -> IngestionResult:
    """Write every data row to the ``rows/outcome=loaded`` or ``rows/outcome=quarantined`` partition in one pass.

    Also writes ``files``, which maps ids to source files, and ``layout.json``, which records the loaded columns.
    """
    input_schema = infer_layout(deliveries, input_schema)
    typed_rows = deliveries.typed_rows(input_schema).selectExpr(
        "*", "nvl2(reason, 'quarantined', 'loaded') AS outcome"
    )
    with new_version(typed_rows.sparkSession, output) as folder:
        _, counts = write_and_measure(
            typed_rows,
            f"{folder}/rows",
            "outcome",
            n_rows="count(1)",
            n_bad="count(reason)",
        )
        deliveries.headers.write.parquet(f"{folder}/files")
        write_json(
            typed_rows.sparkSession, f"{folder}/layout.json", asdict(input_schema)
        )
    logger.info("ingested into %s: %s", folder, counts)
    return load_ingested(typed_rows.sparkSession, output)


def load_ingested_layout(spark: SparkSession, output: str) -> InputSchema:
    schema_dict = read_json(
        spark, f"{current_version_folder(spark, output)}/layout.json"
    )
    return InputSchema(**{**schema_dict, "features": tuple(schema_dict["features"])})


def load_ingested(spark: SparkSession, output: str) -> IngestionResult:
    """Read the loaded and quarantined rows from the current version of the ``ingest`` output."""
    path = f"{current_version_folder(spark, output)}/rows"
    input_schema = load_ingested_layout(spark, output)

    def read_partition(outcome: str, columns_ddl: str) -> DataFrame:
        reader = spark.read.schema(
            f"file_id bigint, line_no bigint, {columns_ddl}, outcome string"
        )
        return reader.parquet(path).filter(f"outcome = '{outcome}'").drop("outcome")

    features_ddl = ", ".join(f"{quoted(name)} double" for name in input_schema.features)
    return IngestionResult(
        read_partition(
            "loaded",
            f"{features_ddl}, {quoted(input_schema.target)} {'string' if input_schema.text_target else 'bigint'}",
        ),
        read_partition("quarantined", "reason string, column_name string, line string"),
    )


def ingest_folder(
    spark: SparkSession,
    path: str,
    output: str,
    input_schema: InputSchema = InputSchema(),
) -> IngestionResult:
    """Ingest the CSV files under ``path``, which must exist."""
    with Deliveries.in_folder(spark, path) as deliveries:
        return ingest(deliveries, output, input_schema)


def read_folder(
    spark: SparkSession, path: str, columns: Sequence[str], output: str
) -> DataFrame:
    """Read ``columns`` as raw strings from the readable CSV files under ``path``, which must exist.

    Columns are resolved against each file's header; missing values and absent columns are null. Each output version
    contains ``rows`` and a ``files`` table with every file's path, status and number of rows read.
    """
    with Deliveries.in_folder(spark, path) as deliveries, new_version(
        spark, output
    ) as folder:
        rows = write_table(deliveries.cell_rows(texts(columns)), f"{folder}/rows")
        # Each line in a folder is read exactly once, so a readable file has one row per non-header line.
        n_rows = alias_exprs(n_rows="if(status = 'readable', n_lines - 1, 0)")
        files = deliveries.headers.select("file_id", "file_path", "status", *n_rows)
        _, counts = write_and_measure(
            files, f"{folder}/files", n_malformed="count_if(status = 'malformed')"
        )
    logger.log(
        logging.WARNING if counts["n_malformed"] else logging.INFO,
        "read %s: %s",
        path,
        counts,
    )
    return rows.select(
        *alias_exprs(**{name: f"cells[{index}]" for index, name in enumerate(columns)})
    )


def quarantine(
    deliveries: Deliveries, output: str, input_schema: InputSchema = InputSchema()
) -> DataFrame:
    """Write only the invalid rows, so that the data producers can fix them."""
    invalid_rows = deliveries.typed_rows(input_schema).filter("reason IS NOT NULL")
    return publish_table(
        invalid_rows.select("file_id", "line_no", "reason", "column_name", "line"),
        output,
    )
