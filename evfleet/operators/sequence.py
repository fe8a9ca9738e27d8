"""Previous row in an ordered group, without putting a whole group in one task.

A plain ``lag`` window sends every row of a group to one task. A fleet has hot
groups (one bus can carry a large share of all readings), so the group is cut
into slices of a column that is monotone in the ordering (for example a time
bucket). ``lag`` then runs per slice, and the first row of each slice receives
the last row of the nearest earlier non-empty slice of the same group.

Shuffles: rows are exchanged once on (group, slice), and each slice's last row is
taken from that same exchange, so the input is read and worked out once. What
passes between slices is one row per slice, windowed per group; its size is bounded
by the number of slices, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"
_PREV = "_prev"
_CARRY = "_carry_in"


def _by_slice(df: DataFrame, group_cols: list[str], slice_expr: Column) -> DataFrame:
    # Said here for all readers, this keeps Spark from filtering one of them on its own.
    for c in group_cols:
        df = df.where(F.col(c).isNotNull())
    return df.withColumn(_SLICE, slice_expr).repartition(*group_cols, _SLICE)


def _last_rows(rows: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """The last row of every slice as ``_last``.

    The row is kept whole: Spark shares an exchange only between readers of the same
    columns. Select the columns that are needed before calling the functions below.
    """
    last = F.max_by(F.struct(*rows.columns), F.struct(*order_cols))
    return rows.groupBy(*group_cols, _SLICE).agg(last.alias("_last"))


def with_previous(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                  carry_cols: Sequence[str], slice_expr: Column, prev_name: str = "prev") -> DataFrame:
    """Add struct column ``prev_name`` holding ``carry_cols`` of the previous row.

    Rows are ordered by ``order_cols`` within ``group_cols``; ``slice_expr`` must
    be non-decreasing in that order within a group. ``prev_name`` is NULL for
    the first row of a group. Group columns must be non-NULL (callers filter
    NULL keys first): slice boundaries are stitched with an equi-join.
    """
    group_cols, order_cols, carry_cols = list(group_cols), list(order_cols), list(carry_cols)
    sliced = _by_slice(df, group_cols, slice_expr)
    in_slice = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)
    with_lag = sliced.withColumn(_PREV, F.lag(F.struct(*carry_cols)).over(in_slice))

    across = Window.partitionBy(*group_cols).orderBy(_SLICE)
    carried = F.struct(*[F.col(f"_last.{c}") for c in carry_cols])
    carry_in = _last_rows(sliced, group_cols, order_cols).select(
        *group_cols, _SLICE, F.lag(carried).over(across).alias(_CARRY))

    joined = with_lag.join(carry_in, on=[*group_cols, _SLICE], how="left")
    return joined.withColumn(prev_name, F.coalesce(F.col(_PREV), F.col(_CARRY))).drop(_SLICE, _PREV, _CARRY)


def running_count(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], flag: Column,
                  slice_expr: Column, name: str) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true up to and including this row of its group.

    Among rows equal in ``order_cols`` flagged rows count first, so identical
    replays of a flagged row get the same count as the row itself.

    The count is summed within each slice, and each slice adds the total of
    all earlier slices of its group (a sum over one row per slice), so no
    group is ever sorted in one piece.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    sliced = _by_slice(df.withColumn("_flag", F.when(flag, 1).otherwise(0)), group_cols, slice_expr)
    # Rows equal in order (replays) take flagged rows first, so equal rows share one count.
    in_slice = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols, F.col("_flag").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = sliced.withColumn("_local", F.sum("_flag").over(in_slice))
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = _last_rows(counted, group_cols, [*order_cols, "_local"]).select(
        *group_cols, _SLICE, F.coalesce(F.sum("_last._local").over(before), F.lit(0)).alias("_offset"))
    joined = counted.join(offsets, on=[*group_cols, _SLICE], how="left")
    return joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint")) \
        .drop(_SLICE, "_flag", "_local", "_offset")


def with_last_known(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str,
                    slice_expr: Column, name: str) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value`` up to and including this row of its group.

    Within a slice it comes from the rows before; a row that finds none there
    takes the last one of all earlier slices.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    in_slice = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = _by_slice(df, group_cols, slice_expr).withColumn(_PREV, F.last(value, ignorenulls=True).over(in_slice))
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = _last_rows(near, group_cols, order_cols).select(
        *group_cols, _SLICE, F.last(f"_last.{_PREV}", ignorenulls=True).over(before).alias(_CARRY))
    joined = near.join(carry_in, on=[*group_cols, _SLICE], how="left")
    return joined.withColumn(name, F.coalesce(_PREV, _CARRY)).drop(_SLICE, _PREV, _CARRY)
