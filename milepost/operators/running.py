"""Running totals over groups that are too large for one task.

A window function processes each group in a single task. Here a group is split into ordered chunks; the
window runs within each chunk, and one summary row per chunk propagates the totals to later chunks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.operators.joins import null_safe_join
from milepost.sources.workspace import stage


@dataclass(frozen=True)
class RunningTotals:
    """Cumulative sums and maxima, partitioned by ``keys`` and sorted by ``order``, including the current row.

    ``sums`` and ``maxima`` map column names to the SQL expression to accumulate. Only rows that match
    the ``wanted`` predicate are returned. The two methods give the same result and differ in what they
    assume about group size.
    """

    keys: Sequence[str]
    order: Sequence[str | Column]
    sums: Mapping[str, str]
    maxima: Mapping[str, str] = field(default_factory=dict)
    wanted: str = "true"

    def over_bounded_groups(self, df: DataFrame) -> DataFrame:
        """Compute running totals for groups that always fit in one task, such as those with one row per day."""
        return df.withColumns(
            self._so_far(Window.partitionBy(*self.keys).orderBy(*self.order))
        ).filter(self.wanted)

    def over_any_groups(self, df: DataFrame) -> DataFrame:
        """Compute running totals for groups of any size using range partitioning.

        Rows that tie in ``order`` share a partition, so ties must be few. At most one group crosses each
        sampled partition boundary, so there are fewer carry rows than partitions and they can be broadcast.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order).withColumn(
            "_range", F.spark_partition_id()
        )
        partials = self._within_chunks(partitioned, "_range")
        return self._with_carry(
            partials, F.broadcast(self._carry(partials, "_range")), "_range"
        ).drop("_range")

    def _so_far(self, window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, 0)
        return {
            **{
                name: F.expr(f"sum(coalesce({expr}, 0))").over(frame)
                for name, expr in self.sums.items()
            },
            **{
                name: F.expr(f"max({expr})").over(frame)
                for name, expr in self.maxima.items()
            },
        }

    def _within_chunks(self, df: DataFrame, chunk_col: str) -> DataFrame:
        """Compute per-chunk running totals, materialized so both sides of the carry join see the same chunks."""
        window = Window.partitionBy(*self.keys, chunk_col).orderBy(*self.order)
        partials = df.withColumns(
            {
                **self._so_far(window),
                "_ends_chunk": F.lead(chunk_col).over(window).isNull(),
            }
        )
        return stage(partials.filter(f"_ends_chunk OR ({self.wanted})"))

    def _carry(self, partials: DataFrame, chunk_col: str) -> DataFrame:
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(chunk_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = F.struct(
            *(F.sum(name).over(preceding).alias(name) for name in self.sums),
            *(F.max(name).over(preceding).alias(name) for name in self.maxima),
        )
        ends = partials.filter("_ends_chunk").withColumns(
            {"_carry": carry, "_earlier": F.count("*").over(preceding)}
        )
        return ends.filter("_earlier > 0").select(*self.keys, chunk_col, "_carry")

    def _with_carry(
        self, partials: DataFrame, carry: DataFrame, chunk_col: str
    ) -> DataFrame:
        totals = {
            **{
                name: F.expr(f"{name} + coalesce(_carry.{name}, 0)")
                for name in self.sums
            },
            **{
                name: F.expr(f"greatest({name}, _carry.{name})") for name in self.maxima
            },
        }
        joined = null_safe_join(
            partials.filter(self.wanted), carry, [*self.keys, chunk_col], "left"
        )
        return joined.withColumns(totals).drop("_carry", "_ends_chunk")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``count``, ``mean`` and nearest-rank percentiles, at rank ceil(n * percent / 100).

    Spark's built-in exact percentiles keep all distinct values of a group in one task's memory.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_weight"))
    # The size row has a null value, so it sorts first and the running sum propagates the group size to every row.
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_weight").alias("_size"))
    totals = RunningTotals(keys, [value_col], {"_place": "_weight", "_count": "_size"})
    ranked = totals.over_any_groups(
        value_counts.unionByName(group_sizes, allowMissingColumns=True)
    )
    exprs = (
        f"min(if(_place * 100 >= _count * {pct}, {value_col}, NULL)) AS {name}"
        for name, pct in percentiles.items()
    )
    return ranked.groupBy(*keys).agg(
        F.expr("sum(_weight) AS count"),
        F.expr(f"sum({value_col} * _weight) / sum(_weight) AS mean"),
        *map(F.expr, exprs),
    )
