"""Exact quantiles for groups of any size, linearly interpolated at position (n - 1) * q.

Spark's ``percentile`` collects all distinct values of a group in one task. This module only collects a bounded
number of values: for larger groups, histogram passes narrow down the value range containing each target rank.
Each pass shuffles only bin counts, not values, and shrinks the range by a factor of up to a few thousand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import array, double, alias_exprs
from tabprep.limits import GROUP_ROWS
from tabprep.operators.lookup import Lookup, checkpoint
from tabprep.sources.storage import working_folder, write_and_measure

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_SORTED_VALUES = "sort_array(collect_list(value))"

# Multiplier on the number of bins that uniformly distributed values would need. The result is capped at _MAX_BINS.
_EXTRA_BINS = 12
_MAX_BINS = 4096


def _quantile_position(q: float) -> str:
    return f"((n - 1) * {double(q)})"


def _interpolation_exprs(
    value_template: str, quantiles: Mapping[str, float]
) -> dict[str, str]:
    """Build one expression per quantile. ``value_template`` is a format string for the value at a zero-based rank."""
    exprs = {}
    for name, q in quantiles.items():
        low, high = (
            value_template.format(f"{round_fn}({_quantile_position(q)})")
            for round_fn in ("floor", "ceil")
        )
        exprs[name] = (
            f"least({low} + ({high} - {low}) * ({_quantile_position(q)} % 1D), {high})"
        )
    return exprs


def sorted_quantile_exprs(
    values: str, quantiles: Mapping[str, float]
) -> dict[str, str]:
    """Build one expression per quantile of a sorted array of ``n`` values."""
    return _interpolation_exprs(f"get({values}, int({{}}))", quantiles)


def compute_by_sorting(
    cells_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of ``cells_df.value`` per key. Each group must fit in a single task."""
    grouped_df = (
        cells_df.groupBy(*keys)
        .agg(*alias_exprs(sorted=_SORTED_VALUES))
        .selectExpr("*", "size(sorted) AS n")
    )
    return grouped_df.select(
        *keys, *alias_exprs(**sorted_quantile_exprs("sorted", quantiles))
    )


def compute_by_histogram_refinement(
    summary_df: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles of the array ``rows.values`` per key and ``field_index``, given count, moments, min and max.

    A *range* contains the ``n_inside`` values from ``low`` to ``high``; ``ranks`` lists its target ranks and
    ``n_before`` counts the values below it. Its bins span ``bins_from`` to ``bins_to``, plus an underflow and an
    overflow bin.
    """
    ranks = array(
        f"{round_fn}({_quantile_position(q)})"
        for q in quantiles.values()
        for round_fn in ("floor", "ceil")
    )
    group_cols = [*keys, "field_index"]
    max_group_rows = GROUP_ROWS.of(rows)
    initial_range = alias_exprs(
        ranks=f"array_distinct({ranks})",
        low="min_value",
        high="max_value",
        n_before="0L",
        n_inside="n",
    )
    # Quartiles lie within two standard deviations of the mean, so avoid wasting bins on outliers beyond that.
    bin_bounds = alias_exprs(
        bins_from="greatest(min_value, mean - 2 * std)",
        bins_to="least(max_value, mean + 2 * std)",
    )
    ranges_df = summary_df.filter("n > 0").select(
        *group_cols, "n", *initial_range, *bin_bounds
    )

    needs_refinement = f"n_inside > {max_group_rows} AND low < high"
    n_ranks = 2 * len(quantiles)
    with working_folder(rows.sparkSession, "ranges") as folder:
        for iteration in count():
            indexed_df = ranges_df.withColumn(
                "range_id", F.monotonically_increasing_id()
            )
            # A checkpoint would retain Spark's size estimate, which is squared on every pass until planning stalls.
            ranges_df, metrics = write_and_measure(
                indexed_df,
                f"{folder}/{iteration}",
                n_open=f"count_if({needs_refinement})",
            )
            if not metrics["n_open"]:
                break
            ranges_df = _refine_ranges(
                ranges_df.filter(needs_refinement), rows, keys, n_ranks
            ).unionByName(ranges_df.filter(f"NOT ({needs_refinement})"))
        ranges_df = checkpoint(ranges_df)

    in_range_df = _filter_to_ranges(ranges_df.filter("low < high"), rows, keys, n_ranks)
    sorted_values_df = in_range_df.groupBy("range_id").agg(
        *alias_exprs(sorted=_SORTED_VALUES)
    )
    rank_entries = "transform(ranks, rank -> struct(rank, if(low < high, get(sorted, int(rank - n_before)), low)))"
    return (
        ranges_df.join(sorted_values_df, "range_id", "left")
        .groupBy(*group_cols, "n")
        .agg(
            *alias_exprs(
                by_rank=f"map_from_entries(flatten(collect_list({rank_entries})))"
            )
        )
        .select(
            *group_cols, *alias_exprs(**_interpolation_exprs("by_rank[{}]", quantiles))
        )
    )


def _filter_to_ranges(
    ranges_df: DataFrame, rows: DataFrame, keys: Sequence[str], n_ranks: int
) -> DataFrame:
    """Return each value that falls in a range, along with that range. Ranges are joined per row, not per value.

    A field has at most ``n_ranks`` non-overlapping ranges, so each value is matched by binary search.
    """
    n_bins = f"least(n_inside * {_EXTRA_BINS} div {GROUP_ROWS.of(rows)}, {_MAX_BINS}) AS n_bins"
    sorted_ranges = f"sort_array(collect_list(struct(low, high, range_id, bins_from, bins_to, {n_bins})))"
    fields_df = ranges_df.groupBy(*keys, "field_index").agg(
        *alias_exprs(ranges=sorted_ranges, n="max(n)")
    )
    fields_agg = alias_exprs(
        fields="collect_list(struct(field_index, ranges.low AS lows, ranges))"
    )
    if keys:
        rows = Lookup(
            fields_df.groupBy(*keys).agg(*fields_agg, *alias_exprs(_size="max(n)")),
            keys,
            size="_size",
        ).join(rows)
    else:
        rows = rows.withColumn("fields", fields_df.agg(*fields_agg).scalar())
    cells_df = rows.selectExpr("values", "inline_outer(fields)")
    cells_df = cells_df.selectExpr(
        "lows", "ranges", "double(get(values, field_index)) AS value", "0 AS place"
    )
    for bit in reversed(range((n_ranks - 1).bit_length())):
        cells_df = cells_df.withColumn(
            "place",
            F.expr(f"place | if(value >= get(lows, place | {2**bit}), {2**bit}, 0)"),
        )
    return cells_df.selectExpr(
        "value", "inline_outer(array(get(ranges, place)))"
    ).filter("value >= low AND value <= high")


def _refine_ranges(
    ranges_df: DataFrame, rows: DataFrame, keys: Sequence[str], n_ranks: int
) -> DataFrame:
    """Split each range into bins and keep those that contain a target rank."""
    bins_df = (
        _filter_to_ranges(ranges_df, rows, keys, n_ranks)
        .groupBy(
            *alias_exprs(bin="width_bucket(value, bins_from, bins_to, n_bins)"),
            "range_id",
        )
        .agg(
            *alias_exprs(
                bin_size="count(1)", bin_low="min(value)", bin_high="max(value)"
            )
        )
        .selectExpr(
            "*",
            "sum(bin_size) OVER (PARTITION BY range_id ORDER BY bin_low) - bin_size AS bin_offset",
        )
    )
    start_rank = "n_before + bin_offset"
    refined_cols = alias_exprs(
        ranks=f"filter(ranks, rank -> rank >= {start_rank} AND rank < {start_rank} + bin_size)",
        low="bin_low",
        high="bin_high",
        n_before=start_rank,
        n_inside="bin_size",
        bins_from="bin_low",
        bins_to="bin_high",
    )
    subranges_df = ranges_df.join(bins_df, "range_id").select(
        *keys, "field_index", "n", "range_id", *refined_cols
    )
    return subranges_df.filter("size(ranks) > 0")
