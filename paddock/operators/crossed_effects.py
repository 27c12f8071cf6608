"""Effects of two crossed groupings on one value, by regularised least squares.

A value is modelled as a constant, plus one number for its group in the first
grouping and one for its group in the second: how a driver does whatever the
car, and how a car does whoever drives it. The numbers minimise the squared
errors plus ``penalty`` times all squared effects.

Rows are first added up to one cell for each pair of groups that occurs. The
second grouping's effects follow directly from the first's, so only the first's
are solved for, by conjugate gradients: each round joins the cells to the
current effects and adds them up by either grouping. Only a few sums of a round
reach the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import checkpoint_dir


def crossed_effects(rows: DataFrame, value: str, first: str, second: list[str], penalty: float = 10.0,
                    tolerance: float = 1e-6, most_rounds: int = 500) -> tuple[float, DataFrame]:
    """The constant, and ``first, effect`` for each group of ``first``.

    Rows without a value are left out; NULL is a group like any other. Stops when
    the remaining error has shrunk by ``tolerance``. Without rows the constant is 0.
    """
    checkpoint_dir(rows.sparkSession)
    cells = (rows.where(F.col(value).isNotNull())
             .groupBy(F.struct(F.col(first).alias("group")).alias("a"), F.struct(*second).alias("b"))
             .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(value).cast("double").alias("v"))
             .checkpoint())
    cars = cells.groupBy("b").agg(F.sum("n").alias("m")).withColumn("m", F.col("m") + penalty)

    def beyond_second(totals: DataFrame) -> DataFrame:
        """Per group of ``first``, what its cells' totals ``v`` hold besides the best effects of the second grouping."""
        shared = totals.groupBy("b").agg((F.sum("v") / (F.sum("n") + penalty)).alias("t"))
        return totals.join(shared, "b").groupBy("a").agg(F.sum(F.col("v") - F.col("n") * F.col("t")).alias("g"))

    weight = F.sum(F.col("n") - F.col("n") * F.col("n") / F.col("m"))
    state = (cells.join(cars, "b").groupBy("a").agg((weight + penalty).alias("w")).join(beyond_second(cells), "a")
             .select("a", "w", F.lit(0.0).alias("x"), F.col("g").alias("r"), (F.col("g") / F.col("w")).alias("p")).checkpoint())
    size = F.coalesce(F.sum(F.col("r") * F.col("r") / F.col("w")), F.lit(0.0))
    rest, left = state.agg(F.coalesce(F.sum("r"), F.lit(0.0)), size).first()
    constant_weight = cars.agg(F.sum((F.col("m") - penalty) * penalty / F.col("m"))).first()[0] or 1.0
    step, left = rest / constant_weight, left + rest * rest / constant_weight
    constant, at_start = 0.0, left
    for _ in range(most_rounds):
        if left <= tolerance ** 2 * at_start:
            break
        moved = cells.join(state.select("a", "p"), "a").select("a", "b", "n", (F.col("n") * (F.col("p") + step)).alias("v"))
        state = state.join(beyond_second(moved), "a").withColumn("q", F.col("g") + penalty * F.col("p")).checkpoint()
        along, rest_moved = state.agg(F.sum(F.col("p") * F.col("q")), F.sum("g")).first()
        length = left / (along + step * rest_moved)
        constant, rest = constant + length * step, rest - length * rest_moved
        state = state.select("a", "w", (F.col("x") + length * F.col("p")).alias("x"),
                             (F.col("r") - length * F.col("q")).alias("r"), "p")
        before, left = left, state.agg(size).first()[0] + rest * rest / constant_weight
        step = rest / constant_weight + left / before * step
        state = state.withColumn("p", F.col("r") / F.col("w") + left / before * F.col("p"))
    return constant, state.select(F.col("a.group").alias(first), F.col("x").alias("effect"))
