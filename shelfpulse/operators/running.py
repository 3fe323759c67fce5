"""Running aggregates and row numbers over groups that are too large for one task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from shelfpulse.functions.columns import ColumnOrName, named_exprs
from shelfpulse.sources.scratch import materialize

_IDS_PER_BLOCK = 1 << 16

# `monotonically_increasing_id` is the partition id times this, plus the offset in the partition.
_IDS_PER_PARTITION = 1 << 33

_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression `value` over a window frame within a row's group.

    `reach` sets the frame: "before" (preceding rows only), "onward" (the current and following
    rows) or "all" (the whole group).
    """

    function: Literal["sum", "min", "max"]
    value: str
    reach: Literal["before", "onward", "all"] = "before"


def id_block(column: str) -> str:
    """Return a block expression for `with_running_aggregates`.

    Use it when the sort column is an integer that is unique within its group.
    """
    return f"{column} div {_IDS_PER_BLOCK}"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block_expr: str,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add window aggregates over `keys`, sorted by `order_by`, without moving a group to one task.

    The SQL expression `block_expr` splits each group into blocks and must be non-decreasing in
    `order_by`. One window runs within each block and a second over one summary row per block, so a
    task sees at most a block or a group's summaries. Keys must not be null.
    """
    local, carry, combined = {}, {}, {}
    for name, (func, value, frame_type) in aggs.items():
        across_blocks = _over_clause(keys, "_block", frame_type, own_row=False)
        carry[f"_carried_{name}"] = f"{func}({name}) {across_blocks}"
        combined[name] = f"_carried_{name}"
        if frame_type != "all":
            within_block = _over_clause(
                [*keys, "_block"], order_by, frame_type, own_row=frame_type == "onward"
            )
            local[f"_local_{name}"] = f"{func}({value}) {within_block}"
            combined[name] = _COMBINE_TEMPLATES[func].format(
                f"_carried_{name}", f"_local_{name}"
            )

    with_blocks = df.withColumn("_block", expr(block_expr))
    block_totals = {name: f"{agg.function}({agg.value})" for name, agg in aggs.items()}
    summaries = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*named_exprs(**block_totals))
        .select(*keys, "_block", *named_exprs(**carry))
    )
    return (
        with_blocks.select("*", *named_exprs(**local))
        .join(summaries, [*keys, "_block"])
        .select(*df.columns, *named_exprs(**combined))
    )


def number_rows(
    df: DataFrame, *order_by: ColumnOrName, number: str
) -> tuple[DataFrame, int]:
    """Number rows consecutively from 1, sorted by `order_by` if given; also return the row count.

    Rows are materialized with their offset in the partition, so a task retry cannot renumber them.
    Only the row count of each partition is collected.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    with_ids = materialize(ordered.withColumn(number, monotonically_increasing_id()))
    partition_id = expr(f"int({number} div {_IDS_PER_PARTITION})")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    start = expr(f"array({', '.join(f'{start}L' for start in starts)})")[partition_id]
    numbered = with_ids.withColumn(number, start + col(number) % _IDS_PER_PARTITION)
    return numbered, sum(sizes.values())


def _over_clause(
    keys: Sequence[str], order_by: str, frame_type: str, own_row: bool
) -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    if frame_type == "all":
        return f"OVER ({partition})"
    direction = "DESC" if frame_type == "onward" else "ASC"
    frame_end = "CURRENT ROW" if own_row else "1 PRECEDING"
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"OVER ({partition} ORDER BY {order_by} {direction} {frame})"
