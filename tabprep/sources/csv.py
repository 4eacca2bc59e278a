"""CSV I/O: lossless round trips for tables, and reading folders of externally delivered files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tabprep.functions.cells import ends_within_quotes, stays_within_quotes
from tabprep.functions.sql import alias_exprs, text
from tabprep.operators.lookup import Lookup, checkpoint
from tabprep.sources import storage
from tabprep.sources.tables import create_small_table

_FILE_DISCOVERY_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,csv.*}",
}

_CR, _LF = text("\r"), text("\n")

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from fields containing a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (each is read by a single task), so cap their size.
_ROWS_PER_FILE = 500_000

# Up to this fraction of unresolved lines, materializing a table to keep their rows out of the shuffle is not worthwhile.
_SHUFFLE_FRACTION = 0.02

_QUOTE_STATE_SCHEMA = (
    "file_id bigint, block bigint, position bigint, line string, line_end string, opens boolean, stays_open boolean,"
    " stretch bigint, back_outside bigint, back_inside bigint, n_lines bigint, is_settled boolean"
)
_ROW_FRAGMENT_SCHEMA = "file_id bigint, row_no bigint, line_no bigint, line string, line_end string, is_whole boolean"


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a DataFrame to a new folder of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, compression=compression
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``. Fails on a missing path, header mismatch or malformed row."""
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=has_string_columns,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(storage.require(spark, path))


def file_id(path_expr: str) -> str:
    """Return a SQL expression that hashes a path to a file ID, normalizing Spark's two forms of a URI with no host."""
    return f"xxhash64(replace({path_expr}, ':///', ':/'))"


def feed_id(path_expr: str) -> str:
    """Return a SQL expression that hashes a file's parent folder to a feed ID."""
    return file_id(f"regexp_replace({path_expr}, '/[^/]*$', '')")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """List CSV files with their IDs and modification times.

    Spark scans skip zero-byte files, so their modification times are fetched directly from the file system.
    """
    statuses = (
        spark.read.format("binaryFile").options(**_FILE_DISCOVERY_OPTIONS).load(path)
    )
    id_columns = alias_exprs(file_id=file_id("file_path"), feed_id=feed_id("file_path"))
    files = storage.list_input_files(statuses).select(*id_columns, "file_path")
    mtimes = checkpoint(
        statuses.select(
            *alias_exprs(file_id=file_id("_metadata.file_path"), at="modificationTime")
        )
    )
    skipped_files = files.join(mtimes, "file_id", "left_anti").toLocalIterator()
    skipped_mtimes = [
        {
            "file_id": file.file_id,
            "at": storage.get_modification_time(spark, file.file_path),
        }
        for file in skipped_files
    ]
    mtimes = mtimes.unionByName(
        create_small_table(spark, skipped_mtimes, "file_id bigint, at timestamp")
    )
    return files.join(
        mtimes.selectExpr("file_id", "CAST(at AS timestamp_ntz) AS arrived_at"),
        "file_id",
    )


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Track quote state through each *segment*: the lines of one file block within one Arrow batch.

    The ``stretch`` column identifies a segment by its first position. A task cannot know whether a segment starts
    outside or inside quotes, so it computes each line's offset from the start of its row for both cases
    (``back_outside`` and ``back_inside``). Null means the row started before the segment.

    Each line sets, preserves or toggles the quote state, so the current state follows from the last line that set it
    and the number of toggles since.
    """
    for batch in filter(len, batches):
        file_ids, blocks, opens, stays_open = (
            np.asarray(batch[name])
            for name in ("file_id", "block", "opens", "stays_open")
        )
        idx = np.arange(len(batch))
        is_segment_start = np.append(
            True, (file_ids[1:] != file_ids[:-1]) | (blocks[1:] != blocks[:-1])
        )
        last_set_idx = np.maximum.accumulate(
            idx * (is_segment_start | (opens == stays_open))
        )
        toggle_counts = np.cumsum(opens & ~stays_open)
        batch = batch.append_column(
            "stretch",
            batch["position"].take(np.maximum.accumulate(idx * is_segment_start)),
        )
        for name, starts_in_quotes, state in (
            ("back_outside", False, opens),
            ("back_inside", True, stays_open),
        ):
            ends_in_quotes = (
                state[last_set_idx] + toggle_counts - toggle_counts[last_set_idx]
            ) % 2 == 1
            is_continuation = np.where(
                is_segment_start, starts_in_quotes, np.roll(ends_in_quotes, 1)
            )
            row_start_idx = np.maximum.accumulate(
                idx * (is_segment_start | ~is_continuation)
            )
            batch = batch.append_column(
                name, pa.array(idx - row_start_idx, mask=is_continuation[row_start_idx])
            )
        yield batch


def _join_lines(
    batch: pa.RecordBatch, is_group_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the first index, last index and concatenated text of each group of lines delimited by ``is_group_end``."""
    offsets = np.append(0, np.flatnonzero(is_group_end) + 1)
    empty_string = pa.scalar("", batch["line"].type)
    terminated_lines = pc.binary_join_element_wise(
        batch["line"],
        pc.if_else(is_group_end, empty_string, batch["line_end"]),
        empty_string,
    )
    return (
        offsets[:-1],
        offsets[1:] - 1,
        pc.binary_join(
            pa.ListArray.from_arrays(offsets, terminated_lines), empty_string
        ),
    )


def _assemble_unambiguous_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Track quote state and merge the ``n_lines`` lines of each unambiguous row into a single ``line``.

    A row is unambiguous (``is_settled``) if it starts on the same line whether its segment starts outside or inside
    quotes, and ends within the segment. The two cases converge at the first line that sets the quote state, so usually
    only a segment's first and last rows remain unresolved.
    """
    for batch in _track_quote_state(batches):
        is_row_start, is_row_start_inside = (
            np.asarray(batch[name]) == 0 for name in ("back_outside", "back_inside")
        )
        is_row_end = np.append(is_row_start[1:], True)
        ends_in_quotes = np.where(is_row_start, batch["opens"], batch["stays_open"])
        is_unambiguous = (
            is_row_start_inside[is_row_start] & ~ends_in_quotes[is_row_end]
        )[np.cumsum(is_row_start) - 1]
        first_idx, last_idx, merged_text = _join_lines(
            batch, is_row_end | ~is_unambiguous
        )
        columns = {
            name: merged_text if name == "line" else batch[name].take(first_idx)
            for name in batch.schema.names
        }
        yield pa.record_batch(
            {
                **columns,
                "n_lines": last_idx - first_idx + 1,
                "is_settled": is_unambiguous[first_idx],
            }
        )


def _scan_lines(spark: SparkSession, path: str, staging_dir: str) -> DataFrame:
    """Scan the files into a staging table of lines, line endings and the columns from ``_track_quote_state``.

    An unambiguous row is treated as one line with no open quote. Its text is stored in ``settled_row`` instead of
    ``line``, so column pruning skips it unless it is needed.
    """
    # Split on CR explicitly: Spark would discard the line ending, which is part of the value in a quoted field.
    split_on_cr = f"if(contains(value, {_CR}), split(value, {text(r'(?<=\r)(?!\z)')}), array(value))"
    parts = (
        spark.read.options(**_FILE_DISCOVERY_OPTIONS)
        .text(path, lineSep="\n")
        .select(
            *alias_exprs(
                file_id=file_id("_metadata.file_path"),
                block="_metadata.file_block_start",
                parts=split_on_cr,
            )
        )
        .selectExpr(
            "file_id",
            "block",
            "size(parts) AS n_parts",
            "posexplode(parts) AS (part_no, part)",
        )
        .selectExpr("*", f"endswith(part, {_CR}) AS has_return")
    )
    columns = alias_exprs(
        position="monotonically_increasing_id()",
        line=f"if(has_return, trim(TRAILING {_CR} FROM part), part)",
        line_end=f"concat(if(has_return, {_CR}, ''), if(part_no = n_parts - 1, {_LF}, ''))",
        opens=ends_within_quotes("part"),
        stays_open=stays_within_quotes("part"),
    )
    # Positions are consecutive within a block. Materializing them keeps them stable across reads.
    lines = parts.select("file_id", "block", *columns).mapInArrow(
        _assemble_unambiguous_rows, _QUOTE_STATE_SCHEMA
    )
    lines = lines.selectExpr(
        "* EXCEPT (line, opens)",
        "if(is_settled, line, NULL) AS settled_row",
        "if(is_settled, NULL, line) AS line",
        "opens AND NOT is_settled AS opens",
    )
    return storage.write_table(lines, f"{staging_dir}/lines")


def _ends_in_quotes(offset_column: str) -> str:
    return f"if({offset_column} = 0, opens, stays_open)"


def _build_segment_lookup(scanned_lines: DataFrame) -> Lookup:
    """Build a lookup of each segment's line offset and quote state within its file.

    ``shift`` converts positions to line numbers. If a segment ``continues`` a row, ``opened_at`` is that row's first
    line. Like a single line, a whole segment sets, preserves or toggles the quote state. ``unclosed_at`` is the first
    line of a row with an unterminated quote.
    """
    segment_aggs = alias_exprs(
        n="count(1)",
        n_lines="sum(n_lines)",
        n_unsettled="count_if(NOT is_settled)",
        any_opens="any(opens)",
        opens=f"max_by({_ends_in_quotes('back_outside')}, position)",
        stays_open=f"max_by({_ends_in_quotes('back_inside')}, position)",
        last_outside="max(position - back_outside)",
        last_inside="max(position - back_inside)",
    )
    preceding_window, file_window = (
        f"OVER (PARTITION BY file_id ORDER BY block, stretch ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        for frame_end in ("1 PRECEDING", "UNBOUNDED FOLLOWING")
    )
    segments = (
        scanned_lines.groupBy("file_id", "block", "stretch")
        .agg(*segment_aggs)
        .selectExpr(
            "*", f"coalesce(sum(n_lines) {preceding_window}, 0) - stretch + 1 AS shift"
        )
        .selectExpr(
            "*",
            f"coalesce(sum(int(opens AND NOT stays_open)) {preceding_window}, 0) AS flips",
        )
        .selectExpr(
            "*",
            f"last(if(opens = stays_open, int(opens) + flips, NULL), true) {preceding_window} AS fixed",
        )
        .selectExpr("*", "(coalesce(fixed, 0) + flips) % 2 = 1 AS continues")
        .selectExpr("*", "if(continues, last_inside, last_outside) + shift AS last_row")
    )
    row_start_columns = alias_exprs(
        opened_at=f"max(last_row) {preceding_window}",
        unclosed_at=f"if(last(if(continues, stays_open, opens)) {file_window}, max(last_row) {file_window}, NULL)",
    )
    segments = segments.select(
        "stretch",
        "n",
        "n_lines",
        "n_unsettled",
        "any_opens",
        "shift",
        "continues",
        *row_start_columns,
    )
    measures = {
        "has_open_quotes": "any(any_opens)",
        "unsettled_share": "sum(n_unsettled) / sum(n_lines)",
    }
    return Lookup(segments, ["stretch"], size="n", **measures)


def _assign_line_numbers(scanned_lines: DataFrame, segment_lookup: Lookup) -> DataFrame:
    """Assign each line its ``line_no``, its ``row_no`` (the first line number of its row) and an ``ends_row`` flag.

    Lines following an unterminated quote are treated as individual rows.
    """
    lines = segment_lookup.join(scanned_lines).selectExpr(
        "*",
        "position + shift AS line_no",
        "if(continues, back_inside, back_outside) AS back",
    )
    row_columns = alias_exprs(
        row_no="if(line_no >= unclosed_at, line_no, coalesce(line_no - back, opened_at))",
        ends_row=f"if(line_no >= unclosed_at, true, NOT {_ends_in_quotes('back')})",
    )
    return lines.select(
        "file_id", "line_no", "settled_row", "line", "line_end", *row_columns
    )


def _merge_adjacent_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a row's consecutive lines within a batch into one fragment, which is usually the complete row."""
    for batch in filter(len, batches):
        file_ids, row_no, line_no = (
            batch[name].to_numpy() for name in ("file_id", "row_no", "line_no")
        )
        is_fragment_end = np.append(
            (file_ids[1:] != file_ids[:-1])
            | (np.diff(row_no) != 0)
            | (np.diff(line_no) != 1),
            True,
        )
        first_idx, last_idx, merged_text = _join_lines(batch, is_fragment_end)
        yield pa.record_batch(
            {
                "file_id": file_ids[first_idx],
                "row_no": row_no[first_idx],
                "line_no": line_no[first_idx],
                "line": merged_text,
                "line_end": batch["line_end"].take(last_idx),
                "is_whole": (line_no == row_no)[first_idx]
                & np.asarray(batch["ends_row"])[last_idx],
            }
        )


def read_delivered_files(
    spark: SparkSession, path: str, staging_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the plain or compressed ``*.csv`` files under ``path`` into the ``csv_files`` and ``csv_lines`` schemas.

    A file's arrival time is its modification time. Large files are read in parallel blocks, with line numbers derived
    from the line counts of the preceding blocks. A row with line breaks in quoted fields becomes a single ``line`` that
    preserves those breaks and takes the number of its first line. Nearly all multiline rows are assembled during the
    scan; only a few at batch boundaries are shuffled.

    Lines are read from a snapshot in ``staging_dir``, so a producer can replace a file while a job is running.
    """
    files = _list_files(spark, storage.require(spark, path))
    staging_dir = staging_dir or storage.scratch_folder(spark, "delivery")
    scanned_lines = _scan_lines(spark, path, staging_dir)
    segment_lookup = _build_segment_lookup(scanned_lines)
    lines = _assign_line_numbers(scanned_lines, segment_lookup).selectExpr(
        "*", "line_no = row_no AND ends_row AS is_row"
    )
    complete_rows = lines.filter("is_row").select(
        "file_id", "line_no", *alias_exprs(line="coalesce(settled_row, line)")
    )
    if not segment_lookup.measures["has_open_quotes"]:
        return files, complete_rows
    fragments = (
        lines.filter("line IS NOT NULL AND NOT is_row")
        .drop("settled_row")
        .mapInArrow(_merge_adjacent_lines, _ROW_FRAGMENT_SCHEMA)
    )
    if segment_lookup.measures["unsettled_share"] > _SHUFFLE_FRACTION:
        fragments = storage.write_table(fragments, f"{staging_dir}/pieces")
        complete_rows = complete_rows.unionByName(
            fragments.filter("is_whole").select(complete_rows.columns)
        )
        fragments = fragments.filter("NOT is_whole")
    fragment_aggs = alias_exprs(
        parts="sort_array(collect_list(struct(line_no, line, line_end)))"
    )
    concat_expr = "concat_ws('', transform(parts, (p, i) -> concat(p.line, if(i < size(parts) - 1, p.line_end, ''))))"
    grouped_fragments = fragments.groupBy("file_id", "row_no").agg(*fragment_aggs)
    return files, complete_rows.unionByName(
        checkpoint(
            grouped_fragments.select(
                "file_id", *alias_exprs(line_no="row_no", line=concat_expr)
            )
        )
    )
