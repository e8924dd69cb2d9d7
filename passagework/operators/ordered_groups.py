"""Running totals, lag and lead over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from passagework.session import get_shuffle_partitions
from passagework.sources.workspace import materialize


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Rows evenly range-partitioned by `group` and `order`, which together must be unique.

    A standard window processes a whole group in one task. Here, windows stay within a partition,
    and a group that spans several partitions carries one aggregate from each to the next.
    """

    ranged: DataFrame
    group: str
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group: str, order: Sequence[str]
    ) -> RangePartitionedGroups:
        """Range-partition `df` and materialize it, since the boundaries are randomly sampled."""
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), group, *order
        )
        return cls(
            materialize(partitioned.withColumn("_range", F.spark_partition_id())),
            group,
            order,
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.ranged.drop("_range")

    def where(self, condition: Column) -> RangePartitionedGroups:
        """Filter rows by `condition` and materialize the result."""
        return replace(self, ranged=materialize(self.ranged.where(condition)))

    def with_total_before(self, name: str, value: Column) -> RangePartitionedGroups:
        """Add the sum of `value` over the group's preceding rows, or 0 for its first row."""
        df = self._with_running(F.sum, value, F.asc)
        return self._with(df, name, F.zeroifnull("_carried") + F.zeroifnull("_within"))

    def with_previous(self, name: str, column: str) -> RangePartitionedGroups:
        """Add the previous row's `column` (lag), or null for the group's first row."""
        df = self._with_running(F.max, self._placed(column), F.asc)
        return self._with(df, name, F.coalesce("_within", "_carried")["value"])

    def with_next(self, name: str, column: str) -> RangePartitionedGroups:
        """Add the next row's `column` (lead), or null for the group's last row."""
        df = self._with_running(F.min, self._placed(column), F.desc)
        return self._with(df, name, F.coalesce("_within", "_carried")["value"])

    def _with_running(
        self,
        aggregate: Callable[[Column | str], Column],
        value: Column,
        sort_direction: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate preceding rows in the same partition (`_within`) and in others (`_carried`)."""

        def preceding_window(
            partition_by: Sequence[str], order_by: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(sort_direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        partition_keys = [self.group, "_range"]
        # Only one group can cross each partition boundary, so there is at most one row per range.
        carryover = (
            self.ranged.groupBy(partition_keys)
            .agg(aggregate(value).alias("_carried"))
            .withColumn(
                "_carried",
                aggregate("_carried").over(preceding_window([self.group], ["_range"])),
            )
            .dropna(subset="_carried")
        )
        return (
            self.ranged.repartitionById(
                get_shuffle_partitions(self.ranged.sparkSession), "_range"
            )
            .withColumn(
                "_within",
                aggregate(value).over(preceding_window(partition_keys, self.order)),
            )
            .join(F.broadcast(carryover), partition_keys, "left")
        )

    def _placed(self, column: str) -> Column:
        return F.struct(*self.order, F.col(column).alias("value"))

    def _with(self, df: DataFrame, name: str, value: Column) -> RangePartitionedGroups:
        return replace(
            self, ranged=df.withColumn(name, value).drop("_carried", "_within")
        )
