"""Exact quantiles of scores without collecting or sorting the values.

Spark's exact ``percentile`` holds every distinct value in one task. Here each pass builds a
histogram of a value range with a fixed number of bins, then narrows to the bin with the target rank.
A pass returns a few thousand rows regardless of table size, and two passes usually suffice.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, lit, struct, when

HISTOGRAM_BINS = 4096


@dataclass(frozen=True, order=True)
class _ValueRange:
    """An inclusive range of ``count`` values in a column, with minimum ``low`` and maximum ``high``."""

    column: str
    low: float
    high: float
    count: int = 0

    def value_at(self, rank: int) -> float | None:
        """Return the value at a 0-based rank in the range, or None if the bounds do not determine it."""
        if rank == 0 or self.low == self.high:
            return self.low
        return self.high if rank == self.count - 1 else None


def _split_ranges(
    df: DataFrame, intervals: Sequence[_ValueRange], bins: int
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split each interval into its non-empty bins, using a single scan for all intervals."""

    def assign_bin(slot: int, interval: _ValueRange) -> Column:
        value = col(interval.column)
        bin_index = floor(
            (value - interval.low) / (interval.high - interval.low) * bins
        )
        binned_value = struct(
            lit(slot).alias("slot"), bin_index.alias("bin"), value.alias("value")
        )
        return when(value.between(interval.low, interval.high), binned_value)

    binned_df = df.select(
        inline(
            array(
                *(assign_bin(slot, interval) for slot, interval in enumerate(intervals))
            )
        )
    )
    hist_df = (
        binned_df.dropna(subset="slot")
        .groupBy("slot", "bin")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    subranges = {interval: [] for interval in intervals}
    for slot, _, low, high, count in hist_df.collect():
        subranges[intervals[slot]].append(
            _ValueRange(intervals[slot].column, low, high, count)
        )
    return subranges


def _locate_rank(
    subranges: Sequence[_ValueRange], rank: int
) -> tuple[_ValueRange, int]:
    for subrange in sorted(subranges):
        if rank < subrange.count:
            return subrange, rank
        rank -= subrange.count
    raise RuntimeError("the table changed between two passes")


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    bins: int = HISTOGRAM_BINS,
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles per column of a materialized DataFrame with values in [0, 1].

    Nulls are ignored, and columns with no values are omitted. Levels are fractions so that the
    position ``level * (n - 1)`` is exact.
    """
    first_pass = _split_ranges(
        df, [_ValueRange(name, 0.0, 1.0) for name in columns], bins
    )
    histograms = {
        interval.column: subranges
        for interval, subranges in first_pass.items()
        if subranges
    }
    max_rank = {
        name: sum(subrange.count for subrange in subranges) - 1
        for name, subranges in histograms.items()
    }
    searches = {
        (name, rank): _locate_rank(histograms[name], rank)
        for name in histograms
        for level in levels
        for rank in (
            math.floor(level * max_rank[name]),
            math.ceil(level * max_rank[name]),
        )
    }
    while pending := {
        key: (interval, rank)
        for key, (interval, rank) in searches.items()
        if interval.value_at(rank) is None
    }:
        subranges = _split_ranges(
            df, sorted({interval for interval, _ in pending.values()}), bins
        )
        searches.update(
            {
                key: _locate_rank(subranges[interval], rank)
                for key, (interval, rank) in pending.items()
            }
        )
    values = {
        key: interval.value_at(rank) for key, (interval, rank) in searches.items()
    }

    def interpolate(name: str, position: Fraction) -> float:
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        return lower + float(position % 1) * (upper - lower)

    return {
        name: [interpolate(name, level * max_rank[name]) for level in levels]
        for name in histograms
    }
