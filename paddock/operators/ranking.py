"""Ranking with ties (1, 1, 3) that does not funnel rows into one task.

Spark's ``rank().over(Window.orderBy(...))`` with no ``partitionBy`` moves
every row into a single task, and a partitioned window puts a whole group into
one task. Here ranks are computed in three distributed steps:

1. Count each distinct (group, ordering values) tuple. Ties collapse, so a
   hot group or a hot value becomes one row per task before any shuffle.
2. Range-partition those tuples by (group, ordering) into slices, sum each
   slice, and turn the slice sums into offsets. The offsets table has one row
   per (slice, group) and is tiny.
3. Within a slice, a running sum of the counts before a tuple plus the
   slice's offset is the number of rows that sort strictly ahead of it;
   rank is that plus one. Rows pick up their rank with a join on the tuple.

The input and the slices are checkpointed to the shared folder: slice
numbers come from a range partitioning whose boundaries are sampled, and
must not change if a lost executor forces a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_dir


def _order_column(name: str, descending: bool) -> Column:
    return F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first()


def rank_rows(df: DataFrame, order: Sequence[tuple[str, bool]], rank_col: str = "rank",
              partition_by: Sequence[str] = (), slices: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows of the same group that sort
    strictly ahead, by ``order`` = [(column, descending), ...].

    Descending puts NULLs last and ascending puts them first, as Spark's
    defaults do; rows with equal ordering values share a rank. Group columns
    compare NULL-equal, so a NULL group is one group.
    """
    spark = df.sparkSession
    group = list(partition_by)
    order_cols = [c for c, _ in order]
    tuple_cols = group + order_cols
    if slices is None:
        slices = max(1, spark.sparkContext.defaultParallelism)
    checkpoint_dir(spark)

    # The input is computed once and kept in the shared folder: the counts
    # and the final join both read it, and its values must not change between
    # the two (a recomputed floating-point sum could differ in its last bit).
    df = df.checkpoint(eager=True)
    counts = df.groupBy(*tuple_cols).agg(F.count(F.lit(1)).alias("_n"))
    range_order = [F.col(g).asc_nulls_first() for g in group] + \
        [_order_column(c, d) for c, d in order]
    sliced = (counts.repartitionByRange(slices, *range_order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))

    slice_sums = sliced.groupBy("_slice", *group).agg(F.sum("_n").alias("_slice_n"))
    before_slice = Window.partitionBy(*group).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1) if group else \
        Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_sums.withColumn(
        "_offset", F.coalesce(F.sum("_slice_n").over(before_slice), F.lit(0))
    ).drop("_slice_n")

    within = Window.partitionBy("_slice", *group).orderBy(
        *[_order_column(c, d) for c, d in order]).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0))) \
        .alias("_local")
    offs = offsets.alias("_offs")
    on = F.col("_local._slice") == F.col("_offs._slice")
    for g in group:
        on = on & F.col(f"_local.{g}").eqNullSafe(F.col(f"_offs.{g}"))
    ranked_tuples = (local.join(offs, on, "inner")
                     .select(*[F.col(f"_local.{c}").alias(c) for c in tuple_cols],
                             (F.lit(1) + F.col("_offs._offset") + F.col("_local._before"))
                             .cast("int").alias(rank_col)))

    cond = F.lit(True)
    left, right = df.alias("_rows"), ranked_tuples.alias("_ranks")
    for c in tuple_cols:
        cond = cond & F.col(f"_rows.{c}").eqNullSafe(F.col(f"_ranks.{c}"))
    return left.join(right, cond, "inner").select(
        *[F.col(f"_rows.{c}") for c in df.columns], F.col(f"_ranks.{rank_col}"))


def top_k_with_ties(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked k or better: all rows tied at rank k stay, so possibly more than k."""
    return ranked.filter(F.col(rank_col) <= k)


def running_totals(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                   value_col: str, total_col: str, count_col: str,
                   slices: int | None = None) -> DataFrame:
    """Add the running sum of ``value_col`` and the running row count within
    each group, in ascending ``order_by`` order (which must be unique within a
    group), up to and including each row. The sum is NULL until a value comes.

    Like :func:`rank_rows`, the input is cut into range slices: each
    slice computes its own running totals, and the totals of the earlier
    slices of the same group are added as an offset. A group holding a large
    share of all rows therefore spans many tasks.
    """
    spark = df.sparkSession
    group = list(partition_by)
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    if slices is None:
        slices = max(1, spark.sparkContext.defaultParallelism)
    checkpoint_dir(spark)
    df = df.checkpoint(eager=True)
    upto = Window.unboundedPreceding, Window.currentRow
    sliced = (df.repartitionByRange(slices, *[F.col(g).asc_nulls_first() for g in group],
                                    *ordering)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    sums = sliced.groupBy("_slice", *group).agg(F.sum(value_col).alias("_s"),
                                               F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_slice", *group,
                          F.sum("_s").over(earlier).alias("_off_s"),
                          F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off_c"))
    within = Window.partitionBy("_slice", *group).orderBy(*ordering).rowsBetween(*upto)
    local = sliced.withColumns({"_run_s": F.sum(value_col).over(within),
                                "_run_c": F.count(F.lit(1)).over(within)}).alias("_l")
    offs = offsets.alias("_o")
    on = F.col("_l._slice") == F.col("_o._slice")
    for g in group:
        on = on & F.col(f"_l.{g}").eqNullSafe(F.col(f"_o.{g}"))
    return local.join(offs, on, "inner").select(
        *[F.col(f"_l.{c}").alias(c) for c in df.columns],
        F.coalesce(F.col("_o._off_s") + F.col("_l._run_s"), F.col("_o._off_s"), F.col("_l._run_s"))
        .alias(total_col),
        (F.col("_o._off_c") + F.col("_l._run_c")).alias(count_col))
