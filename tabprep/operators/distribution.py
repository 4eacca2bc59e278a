"""Compute the exact two-sample Kolmogorov-Smirnov (KS) distance between each dataset and the previous one.

A pair of datasets that fits in one task is shuffled as whole rows and sorted in memory. Consecutive pairs are grouped
into a *chain*, so that a dataset shared by two of them is shuffled and sorted only once.

For a larger pair, a histogram narrows down the value range that contains the maximum CDF difference. Individual values
are counted only within that range, and the running sums of those counts are computed in slices, so no single task
processes the whole pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tabprep.functions.sql import array, alias_exprs, quoted, struct_from_columns
from tabprep.functions.values import present
from tabprep.limits import group_rows
from tabprep.operators.lookup import Lookup, spread
from tabprep.operators.ordered import with_previous, with_running_sums
from tabprep.operators.statistics import unpivot_columns, with_column_names

_PAIR_KEYS = ["id", "baseline_id"]
_SIDE_COUNTS = {
    "new": "count(value) FILTER (WHERE is_current)",
    "old": "count(value) FILTER (WHERE NOT is_current)",
}
_DISTANCE_SCHEMA = pa.schema(
    dict(
        id="int64",
        baseline_id="int64",
        field_index="int32",
        n="int64",
        baseline_n="int64",
        distance="double",
    )
)

# Limit a chain to this fraction of the per-task row limit, so that hash partitioning distributes chains evenly.
_CHAIN_SIZE_FRACTION = 0.25

# Sampling noise in the empirical CDF of n values is about 1 / sqrt(n). Each bin should cover a small fraction of that.
_BINS_PER_ROOT = 16


def compute_ks_distances(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return the KS distance (0 to 1) per column for each pair of consecutive datasets. Keys must be integers."""
    fields = [f"value_{index}" for index in range(len(columns))]
    values = rows.selectExpr(
        f"bigint({quoted(key)}) AS member",
        *(f"double({quoted(name)}) AS {field}" for name, field in zip(columns, fields)),
    )
    memberships = _assign_comparison_groups(values)
    member_rows = memberships.join(values)

    small_pairs = member_rows.selectExpr("explode(chains) AS chain", "*")
    small_pairs = small_pairs.selectExpr(
        "chain", "member", "chain <=> own_chain AS is_current", *fields
    )
    distances = small_pairs.groupBy("chain").applyInArrow(
        _compare_in_memory, from_arrow_schema(_DISTANCE_SCHEMA)
    )
    if memberships.measures["n_large"]:
        # The key range filter is pushed down to the scan, which can then skip the files of other datasets.
        min_key, max_key = memberships.measures["large_keys"]
        large_pairs = member_rows.where(
            f"size(pairs) > 0 AND member BETWEEN {min_key} AND {max_key}"
        ).selectExpr("*", "inline(pairs)")
        large_pairs = large_pairs.selectExpr(
            *_PAIR_KEYS, "member = id AS is_current", *fields, "has_shrunk", "n_bins"
        )
        distances = distances.unionByName(
            _compare_by_slices(
                spread(large_pairs, memberships.measures["n_large"]), fields
            )
        )
    id_columns = alias_exprs(
        **{key: "id"}, column_name="column_name", **{f"baseline_{key}": "baseline_id"}
    )
    return with_column_names(distances, columns, _PAIR_KEYS).select(
        *id_columns, "n", "baseline_n", "distance"
    )


def _assign_comparison_groups(values: DataFrame) -> Lookup:
    """Map each dataset to its large ``pairs`` and to the ``chains`` that contain its small pairs.

    A dataset belongs to one or two pairs; ``own_chain`` is the chain in which it is compared with its predecessor.
    A pair that exceeds the chain size always ends its chain, so excluding large pairs leaves no gaps within a chain.
    The ``n_large`` measure is the row count of the large pairs, and ``large_keys`` is their minimum and maximum key.
    """
    row_counts = values.groupBy("member").count()
    limit = group_rows(values, len(values.columns))
    pairs = (
        with_previous(row_counts, (), ["member"], "struct(member, count)", "previous")
        .where("previous IS NOT NULL")
        .selectExpr(
            "member AS id",
            "previous.member AS baseline_id",
            "count + previous.count AS n_rows",
            "count < previous.count AS has_shrunk",
            f"{_BINS_PER_ROOT} * sqrt(sqrt(count) * sqrt(previous.count)) AS n_bins",
            f"greatest(count, previous.count) > {limit} AS is_large",
        )
    )
    members = with_running_sums(pairs, (), ["id"], rows="n_rows").selectExpr(
        f"{struct_from_columns(pairs.columns)} AS pair",
        f"if(is_large, NULL, rows_before div {max(1, int(limit * _CHAIN_SIZE_FRACTION))}) AS chain",
        "explode(array(id, baseline_id)) AS member",
    )
    membership_aggs = alias_exprs(
        pairs="collect_list(pair) FILTER (WHERE pair.is_large)",
        chains="collect_set(chain)",
        own_chain="max(chain) FILTER (WHERE member = pair.id)",
        n_large="sum(if(pair.is_large AND member = pair.id, pair.n_rows, 0))",
        _size="min(pair.n_rows)",
    )
    memberships = members.groupBy("member").agg(*membership_aggs)
    large_keys = array(
        f"{agg_func}(if(size(pairs) > 0, member, NULL))" for agg_func in ("min", "max")
    )
    return Lookup(
        memberships,
        ["member"],
        size="_size",
        n_large="sum(n_large)",
        large_keys=large_keys,
    )


def _compare_in_memory(chain: pa.Table) -> pa.Table:
    """Compute the KS distances between consecutive datasets in a chain.

    Rows with a null key are dropped upstream, so their dataset is treated as an empty baseline.
    """
    member_ids = chain["member"].to_numpy()
    sort_order = np.argsort(member_ids, kind="stable")
    ids, offsets = np.unique(member_ids[sort_order], return_index=True)
    is_current = chain["is_current"].to_numpy()[sort_order[offsets]]
    row_indices = np.split(sort_order, offsets[1:])
    results = []
    for field_index, column in enumerate(
        chain.drop_columns(["chain", "member", "is_current"]).columns
    ):
        values, samples = column.to_numpy(), {None: np.empty(0)}
        is_finite = np.isfinite(values)
        samples |= {
            key: np.sort(values[indices[is_finite[indices]]])
            for key, indices in zip(ids.tolist(), row_indices)
        }
        for (baseline_key, baseline), (key, current) in compress(
            pairwise(samples.items()), is_current
        ):
            has_values = len(current) and len(baseline)
            distance = (
                max(
                    _one_sided_ks_statistic(current, baseline),
                    _one_sided_ks_statistic(baseline, current),
                )
                if has_values
                else None
            )
            results.append(
                (key, baseline_key, field_index, len(current), len(baseline), distance)
            )
    return pa.table(list(zip(*results)), schema=_DISTANCE_SCHEMA)


def _one_sided_ks_statistic(first: np.ndarray, second: np.ndarray) -> float:
    """Return the maximum of the first sample's empirical CDF minus the second's. Both samples must be sorted."""
    first_cdf = np.arange(1, len(first) + 1) / len(first)
    return float(
        (first_cdf - np.searchsorted(second, first, side="right") / len(second)).max()
    )


def _cdf_difference_expr(
    new: str = "new_before + new", old: str = "old_before + old"
) -> str:
    """Build a SQL expression for the absolute difference between the two CDFs at the given cumulative counts."""
    return f"abs(try_divide({new}, new_total) - try_divide({old}, old_total))"


def _estimate_bin_scales(paired: DataFrame, fields: Sequence[str]) -> Lookup:
    """Estimate each pair's field ``centres`` and ``scales`` from the approximate quartiles of its smaller dataset."""

    def approx_quartiles_expr(value: str) -> str:
        estimates = f"kll_sketch_get_quantile_double(kll_sketch_agg_double({value}), array(0.25D, 0.5D, 0.75D))"
        return f"if(count({value}) > 0, {estimates}, NULL)"

    quartile_aggs = alias_exprs(
        quartiles=array(approx_quartiles_expr(present(field)) for field in fields)
    )
    scale_exprs = alias_exprs(
        centres="transform(quartiles, q -> q[1])",
        scales="transform(quartiles, q -> if(q[2] / 2 > q[0] / 2, q[2] / 2 - q[0] / 2, 1))",
    )
    smaller_sample = paired.where("is_current = has_shrunk")
    return Lookup(
        smaller_sample.groupBy("id").agg(*quartile_aggs).select("id", *scale_exprs),
        ["id"],
    )


def _build_histograms(paired: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count both samples' values per bin, recording each bin's minimum (``low``) and maximum (``high``).

    Bins are narrow near the centre and widen towards the tails, so outliers do not waste bins on empty ranges.
    Bin boundaries affect how much can be pruned, but not the resulting distance.
    """
    keys = ["id", "is_current", "n_bins", "centres", "scales"]
    cells = unpivot_columns(
        _estimate_bin_scales(paired, fields).join(paired, "left"), fields, keys
    )
    cells = cells.selectExpr(
        "*", "(value - centres[field_index]) / scales[field_index] AS deviation"
    )
    bin_index = alias_exprs(
        bin="floor(sign(deviation) * (1 - 1 / (1 + abs(deviation))) * n_bins / 2)"
    )
    return cells.groupBy("id", "field_index", *bin_index).agg(
        *alias_exprs(**_SIDE_COUNTS, low="min(value)", high="max(value)")
    )


def _find_candidate_ranges(bins: DataFrame) -> Lookup:
    """Find each pair's value ``ranges``, one per field, that must contain the maximum CDF difference.

    The difference is known exactly at the end of every bin. Within a bin, an upper bound comes from assuming that
    one sample's values all come first. A bin is pruned if its upper bound is below a known difference.
    """
    partition_clause = "PARTITION BY id, field_index"
    cumulative_counts = bins.selectExpr(
        "*",
        *(
            f"sum({side}) OVER ({partition_clause} ORDER BY bin) - {side} AS {side}_before"
            for side in _SIDE_COUNTS
        ),
        *(
            f"sum({side}) OVER ({partition_clause}) AS {side}_total"
            for side in _SIDE_COUNTS
        ),
    )
    upper_bound = f"if(low = high, {_cdf_difference_expr()}, greatest({_cdf_difference_expr(old='old_before')}, {_cdf_difference_expr(new='new_before')}))"
    flagged_bins = cumulative_counts.selectExpr(
        "*",
        f"{upper_bound} >= max({_cdf_difference_expr()}) OVER ({partition_clause}) AS is_open",
    )
    bounds_aggs = alias_exprs(
        low="min(low) FILTER (WHERE is_open)",
        high="max(high) FILTER (WHERE is_open)",
        n="sum(new + old)",
    )
    pair_aggs = alias_exprs(
        ranges="sort_array(collect_list(struct(field_index, low, high)))",
        _size="max(n)",
    )
    return Lookup(
        flagged_bins.groupBy("id", "field_index")
        .agg(*bounds_aggs)
        .groupBy("id")
        .agg(*pair_aggs),
        ["id"],
        size="_size",
    )


def _compare_by_slices(paired: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the KS distances of large pairs using distributed running sums.

    Values below a field's candidate range are counted in a single bucket, as are those above it.
    """
    group_keys = [*_PAIR_KEYS, "field_index"]
    cells = unpivot_columns(
        _find_candidate_ranges(_build_histograms(paired, fields)).join(paired),
        fields,
        [*_PAIR_KEYS, "is_current", "ranges"],
    )
    point = """CASE
        WHEN value < ranges[field_index].low THEN double('-inf')
        WHEN value <= ranges[field_index].high THEN value
        ELSE double('inf')
    END"""
    counts = cells.groupBy(*group_keys, *alias_exprs(point=point)).agg(
        *alias_exprs(**_SIDE_COUNTS)
    )
    cumulative_counts = with_running_sums(
        counts, group_keys, ["point"], new="new", old="old"
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        *alias_exprs(
            n="sum(new)",
            baseline_n="sum(old)",
            distance=f"max({_cdf_difference_expr()})",
        )
    )
