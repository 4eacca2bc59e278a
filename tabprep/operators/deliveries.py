"""Parse and profile delivered CSV files, using each file's own header and inferred types.

``files`` lists the deliveries (``file_id``, ``feed_id``, ``arrived_at``, ``file_path``); ``lines`` holds their text
(``file_id``, ``line_no``, ``line``), in any order and possibly with duplicates. Blank lines are ignored; the first
non-blank line is the header. A file is *empty* if it has no header, *malformed* if a row has more fields than the
header, and otherwise *readable*. Every comma is a delimiter unless ``quoting`` is on; multiline rows are not supported.

No step needs a whole file in one task. Lines are shuffled once, into chunks of consecutive line numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from tabprep.config import ColumnRule, InputSchema
from tabprep.functions import cells
from tabprep.functions.rules import (
    find_missing_columns,
    build_rule_map,
    find_unexpected_columns,
)
from tabprep.functions.sql import (
    NAN,
    index_of,
    alias_exprs,
    once,
    quoted,
    struct,
    texts,
)
from tabprep.limits import GROUP_ROWS
from tabprep.operators import statistics
from tabprep.operators.lookup import Lookup, checkpoint
from tabprep.sources.csv import read_delivered_files
from tabprep.sources.storage import working_folder

CHUNK_LINES = 1024

# Sort order of the deliveries within a feed.
ARRIVAL_ORDER = ["arrived_at", "file_id"]
FILE_KEYS = ["feed_id", *ARRIVAL_ORDER]

_CELL_COUNTS = {
    "n_rows": "count_if(is_row)",
    "n_filled": "count(number)",
    "n_integers": "count_if(is_integer)",
    "n_below": "count_if(value < low)",
    "n_above": "count_if(value > high)",
}

_DTYPE = """CASE
    WHEN n_rows = 0 OR n < n_filled THEN 'object'
    WHEN n_integers = n_rows THEN 'int64'
    ELSE 'float64'
END"""


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(f"NOT {cells.is_blank('line')}")


def read_headers(
    files: DataFrame, lines: DataFrame, quoting: bool = False
) -> DataFrame:
    """Return each file's ``status`` and the column ``names`` in line ``header_no``. ``n_lines`` includes duplicates."""
    file_aggs = alias_exprs(
        header_no="min(line_no)",
        header="min_by(line, line_no)",
        n_lines="count(1)",
        most_fields=f"max({cells.count_fields('line', quoting)})",
    )
    status = """CASE
        WHEN header IS NULL THEN 'empty'
        WHEN most_fields > size(names) THEN 'malformed'
        ELSE 'readable'
    END"""
    return (
        files.join(
            _drop_blank_lines(lines).groupBy("file_id").agg(*file_aggs),
            "file_id",
            "left",
        )
        .select(
            "*",
            *alias_exprs(names=f"coalesce({cells.fields('header', quoting)}, array())"),
        )
        .select(
            *FILE_KEYS,
            "file_path",
            "header_no",
            "names",
            "n_lines",
            *alias_exprs(status=status),
        )
    )


def check_headers(headers: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return the missing and unexpected columns of each file."""
    missing_columns = find_missing_columns("names", rules)
    return headers.select(
        "file_id",
        *alias_exprs(
            has_header="header_no IS NOT NULL",
            missing_columns=missing_columns,
            extra_columns=find_unexpected_columns("names", rules),
            is_complete=f"size({missing_columns}) = 0",
        ),
    )


class Deliveries:
    """The contents of the files in ``headers``, which is the result of ``read_headers`` or a subset of it.

    Set ``distinct`` only if ``lines`` has no duplicates; the data rows can then be read without a shuffle.
    """

    def __init__(
        self,
        headers: DataFrame,
        lines: DataFrame,
        quoting: bool = False,
        distinct: bool = False,
    ):
        self._lookup = Lookup(
            headers,
            ["file_id"],
            size="n_lines",
            n_files="count(1)",
            most_lines="max(n_lines)",
        )
        self._lines = lines
        self._quoting = quoting
        self._distinct = distinct
        self.headers = self._lookup.table
        self.n_files = self._lookup.measures["n_files"]

    @classmethod
    def read(
        cls,
        files: DataFrame,
        lines: DataFrame,
        quoting: bool = False,
        distinct: bool = False,
    ) -> Deliveries:
        return cls(read_headers(files, lines, quoting), lines, quoting, distinct)

    @classmethod
    @contextmanager
    def in_folder(cls, spark: SparkSession, path: str) -> Iterator[Deliveries]:
        """Read a snapshot of the CSV files under ``path``, which must exist. The snapshot is deleted on exit."""
        with working_folder(spark, "delivery") as working_dir:
            yield cls.read(
                *read_delivered_files(spark, path, working_dir),
                quoting=True,
                distinct=True,
            )

    def only(self, files: DataFrame) -> Deliveries:
        """Filter to the deliveries whose ``file_id`` is in ``files``."""
        return Deliveries(
            self.headers.join(files, "file_id", "left_semi"),
            self._lines,
            self._quoting,
            self._distinct,
        )

    def stored(self) -> Deliveries:
        """Return a copy with checkpointed chunks, so that multiple jobs share one scan and one shuffle."""
        checkpointed = copy(self)
        checkpointed._lines, checkpointed._distinct = (
            checkpoint(self._chunks().select("file_id", "lines")),
            False,
        )
        return checkpointed

    def _chunks(self, lines: DataFrame | None = None) -> DataFrame:
        """Group deduplicated ``lines`` into chunks by line number range and join each chunk to its file's header.

        Duplicates are removed map-side, before the shuffle. A large file is distributed across tasks, while a
        small one stays in a single chunk so that its statistics can be computed within one task.
        """
        lines = self._lines if lines is None else lines
        if lines.columns == ["file_id", "lines"]:
            return self._lookup.join(lines)
        lines = _drop_blank_lines(lines)
        if self._lookup.is_small:
            lines = self._lookup.join(lines, "left_semi")
        grouped_lines = lines.groupBy(
            "file_id", *alias_exprs(stretch=f"line_no div {CHUNK_LINES}")
        )
        chunks = grouped_lines.agg(
            *alias_exprs(lines="collect_set(struct(line_no, line))")
        )
        return self._lookup.join(chunks)

    def data_rows(self, **header_exprs: str) -> DataFrame:
        """Return the deduplicated raw data rows, with ``header_exprs`` evaluated on each file's header and status."""
        columns = ["file_id", "header_no", *alias_exprs(**header_exprs)]
        if self._distinct:
            file_lookup = Lookup(
                self.headers.filter("n_lines > 0").select(*columns, "n_lines"),
                ["file_id"],
                size="n_lines",
            )
            rows = file_lookup.join(_drop_blank_lines(self._lines)).select(
                "file_id", "header_no", *header_exprs, "line_no", "line"
            )
        else:
            rows = (
                self._chunks()
                .select(*columns, "lines")
                .selectExpr("file_id", "header_no", *header_exprs, "inline(lines)")
            )
        return rows.filter("line_no > header_no").drop("header_no")

    def cell_rows(self, columns: str) -> DataFrame:
        """Return the ``cells`` of the selected columns for every data row of the readable files.

        ``columns`` is a SQL expression for an array of column names and may reference the header's ``names``.
        Missing values and absent columns yield null.
        """
        positions = f"transform({columns}, name -> {index_of('names', 'name')})"
        rows = self.data_rows(
            positions=positions, is_readable="status = 'readable'"
        ).filter("is_readable")
        selected_cells = "transform(positions, position -> get(fields, position))"
        return rows.selectExpr(
            "*", once(fields=cells.fields("line", self._quoting))
        ).selectExpr(
            "file_id",
            "line_no",
            f"transform({selected_cells}, cell -> if({cells.is_missing('cell')}, NULL, cell)) AS cells",
        )

    def typed_rows(self, schema: InputSchema = InputSchema()) -> DataFrame:
        """Parse every data row into the typed columns declared in ``schema``.

        For an invalid row, ``reason`` holds the error, ``column_name`` the failing column, and ``line`` the raw text.
        """
        declared_columns = texts([*schema.features, schema.target])
        target_index = len(schema.features)
        if schema.text_target:
            numeric_cells = f"slice(cells, 1, {target_index})"
            target = f"if({cells.is_missing(f'cells[{target_index}]')}, NULL, cells[{target_index}])"
        else:
            numeric_cells = "cells"
            target = cells.parse_exact_integer(
                f"cells[{target_index}]", f"numbers[{target_index}]"
            )

        positions = (
            f"transform({declared_columns}, name -> {index_of('names', 'name')})"
        )
        numbers = f"transform({numeric_cells}, cell -> {cells.parse_number_or_nan('cell', 'is_plain')})"
        rows = (
            self._chunks()
            .selectExpr(
                "file_id",
                "header_no",
                "lines",
                "size(names) AS n_names",
                f"{positions} AS positions",
            )
            .selectExpr("*", "inline(lines)")
            .filter("line_no > header_no")
            .selectExpr(
                "*",
                once(
                    fields=cells.fields("line", self._quoting),
                    is_plain=cells.is_plain("line"),
                ),
            )
            .selectExpr(
                "*", "transform(positions, position -> get(fields, position)) AS cells"
            )
            .selectExpr("*", f"{numbers} AS numbers")
        )
        checks = once(
            first_absent=index_of("positions", "-1"),
            first_junk=index_of("numbers", NAN),
            label=target,
        )
        error_expr = f"""CASE
            WHEN first_absent >= 0 THEN array('missing_column', {declared_columns}[first_absent])
            WHEN size(fields) > n_names THEN array('too_many_fields', NULL)
            WHEN first_junk >= 0 THEN array('not_a_number', {declared_columns}[first_junk])
            WHEN label IS NULL AND get(numbers, {target_index}) IS NOT NULL THEN array('bad_target', {declared_columns}[{target_index}])
        END"""
        validated = rows.selectExpr("*", checks).selectExpr(
            "*", f"{error_expr} AS fault"
        )
        return validated.selectExpr(
            "file_id",
            "line_no",
            *(
                f"numbers[{index}] AS {quoted(name)}"
                for index, name in enumerate(schema.features)
            ),
            f"label AS {quoted(schema.target)}",
            "fault[0] AS reason",
            "fault[1] AS column_name",
            "nvl2(fault, line, NULL) AS line",
        )

    def column_profile(
        self, rules: Sequence[ColumnRule] = (), quartiles: bool = False
    ) -> DataFrame:
        """Compute the dtype, counts and statistics of each column of each readable file.

        If a column name is duplicated, its first occurrence is used.
        """
        if quartiles:
            summary = self._describe(rules)
        else:
            summary = statistics.summarize(
                _explode_cells(self._split_lines(rules)), ["file_id"], **_CELL_COUNTS
            )
        stat_columns = [
            name for name in statistics.SUMMARY_STATISTICS if name in summary.columns
        ]
        typed = self._lookup.join_evenly(summary).selectExpr("*", f"{_DTYPE} AS dtype")
        return typed.selectExpr(
            *FILE_KEYS,
            "field_index",
            "names[field_index] AS column_name",
            "dtype",
            "n_rows",
            "n_rows - n_filled AS n_missing",
            *statistics.numeric_only_exprs(["n", *stat_columns, "n_below", "n_above"]),
        )

    def _describe(self, rules: Sequence[ColumnRule]) -> DataFrame:
        """Compute statistics with quartiles, choosing the strategy for each file by its line count.

        Large files are split off before the shuffle. They need several passes, so their cells are parsed once
        and checkpointed.
        """
        limit = GROUP_ROWS.of(self._lines)
        key = ["file_id"]
        if (self._lookup.measures["most_lines"] or 0) <= limit:
            return statistics.describe_small_groups(
                _explode_cells(self._split_lines(rules)), key, **_CELL_COUNTS
            )
        large_files = self.headers.filter(f"n_lines > {limit}").select(
            *key, "n_lines", *alias_exprs(columns=_column_metadata_expr(rules))
        )
        large_files = Lookup(large_files, key, size="n_lines")
        small_file_cells = _explode_cells(
            self._split_lines(rules, large_files.join(self._lines, "left_anti"))
        )

        parse_expr = once(
            values=f"transform(fields, cell -> {cells.parse_number_or_nan('cell', 'is_plain')})",
            are_integers=f"transform(fields, cell -> {cells.is_integer('cell')})",
        )
        parsed = self._split_lines(
            rules, large_files.join(self._lines, "left_semi")
        ).selectExpr(*key, "is_row", parse_expr)
        parsed = checkpoint(parsed)
        cell_exprs = alias_exprs(
            number="get(values, field_index)",
            is_integer="get(are_integers, field_index)",
        )
        large_file_cells = _with_value(
            large_files.join(parsed)
            .selectExpr("*", "inline_outer(columns)")
            .select("*", *cell_exprs)
        )
        return statistics.describe_small_groups(
            small_file_cells, key, **_CELL_COUNTS
        ).unionByName(
            statistics.describe_large_groups(
                large_file_cells, parsed.select(*key, "values"), key, **_CELL_COUNTS
            )
        )

    def _split_lines(
        self, rules: Sequence[ColumnRule], lines: DataFrame | None = None
    ) -> DataFrame:
        """Split each line of the readable files into ``fields`` and attach the file's ``columns`` metadata.

        The header line is retained with null fields, so that a file without data rows still has its columns.
        """
        return (
            self._chunks(lines)
            .filter("status = 'readable'")
            .select("*", *alias_exprs(columns=_column_metadata_expr(rules)))
            .selectExpr("*", "inline(lines)")
            .selectExpr(
                "*",
                "line_no > header_no AS is_row",
                f"{cells.is_plain('line')} AS is_plain",
            )
            .selectExpr(
                "*",
                f"if(is_row, {cells.fields('line', self._quoting)}, NULL) AS fields",
            )
        )


def _column_metadata_expr(rules: Sequence[ColumnRule]) -> str:
    """Build a SQL expression for the position and declared bounds of each distinct column name in a header."""
    rule = f"try_element_at({build_rule_map(rules)}, name)"
    column = struct(
        field_index=index_of("names", "name"),
        low=f"{rule}.min_value",
        high=f"{rule}.max_value",
    )
    return f"transform(array_distinct(names), name -> {column})"


def _explode_cells(split_lines: DataFrame) -> DataFrame:
    return _with_value(
        split_lines.selectExpr(
            "file_id", "is_row", "is_plain", "fields", "inline_outer(columns)"
        )
        .selectExpr("*", "get(fields, field_index) AS cell")
        .select(
            "*",
            *alias_exprs(
                number=cells.parse_number_or_nan("cell", "is_plain"),
                is_integer=cells.is_integer("cell"),
            ),
        )
    )


def _with_value(parsed_cells: DataFrame) -> DataFrame:
    return parsed_cells.selectExpr("*", "nanvl(number, NULL) AS value")
