"""Looking back along a key's time order without putting the whole key in one task.

``with_previous`` adds, to every row, the values of the k rows just before it in its key's
order (a ``lag`` over the key).  A plain window would gather all of a key's rows into one task;
a busy plate or camera then becomes a straggler.  Here the order is cut into time slices (days
by default) and the window runs per (key, slice).  The first rows of a slice get their
predecessors from the tails of earlier slices: each slice contributes its last k rows as one array to
a small table, in which a window per key picks up the k rows before each slice.  Every window over
whole rows therefore holds one slice of one key, plus at most k carried rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["action_time", "passage_id"]


def day_slice(col: str = "action_time") -> Column:
    return F.to_date(F.col(col))


def with_previous(df: DataFrame, keys: list[str], cols: list[str], k: int = 1, order: list[str] = ORDER,
                  slice_expr: Column | None = None, lies_together: bool = False, reach: int | None = None) -> DataFrame:
    """``df`` plus ``prev{j}_{col}`` for j = 1..k: the values of the j-th previous row of the same keys.

    Rows are ordered by ``order`` (ascending, unique within the keys); a row's slice must not
    decrease along that order, which holds for a time slice of the first order column.  Rows that are
    stored by their keys already lie together: then one window over each key needs no shuffle.

    Where only previous rows up to ``reach`` seconds back matter, name it: ``df`` is then read once, since each
    day needs no more than the last seconds of the day before.  Values from further back may be NULL.
    """
    k = int(k)
    if lies_together:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.select("*", *[F.lag(c, j).over(w).alias(f"prev{j}_{c}") for j in range(1, k + 1) for c in cols])
    if reach is not None:
        time = F.col(order[0])
        days = F.sequence(F.to_date(time), F.to_date(time + F.make_dt_interval(secs=F.lit(int(reach)))))
        both = df.select("*", F.posexplode(days).alias("_later", "_slice"))
        w = Window.partitionBy(*keys, "_slice").orderBy(*order)
        lags = [F.lag(c, j).over(w).alias(f"prev{j}_{c}") for j in range(1, k + 1) for c in cols]
        return both.select("*", *lags).where("_later = 0").drop("_later", "_slice")
    slice_expr = slice_expr if slice_expr is not None else day_slice(order[0])
    carried = list(dict.fromkeys([*order, *cols]))
    rows = df.withColumn("_slice", slice_expr)
    last_first = Window.partitionBy(*keys, "_slice").orderBy(*[F.col(f"_row.{o}").desc() for o in order])
    tails = (rows.select(*keys, "_slice", F.struct(*carried).alias("_row"))
             .withColumn("_r", F.row_number().over(last_first))
             .where(F.col("_r") <= k).groupBy(*keys, "_slice").agg(F.collect_list("_row").alias("_last")))
    # One array of at most k rows per key and slice: the k slices before hold the k rows before.
    before = F.array_sort(F.flatten(F.collect_list("_last").over(
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-k, -1))))
    carry = (tails.select(*keys, "_slice", before.alias("_before"))
             .select(*keys, "_slice", F.explode(F.slice("_before", F.greatest(F.size("_before") - k + 1, F.lit(1)), k)).alias("_row"))
             .select(*keys, "_slice", *[F.col(f"_row.{c}").alias(c) for c in carried if c not in keys], F.lit(True).alias("_carry")))
    both = rows.withColumn("_carry", F.lit(False)).unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    lags = [F.lag(c, j).over(w).alias(f"prev{j}_{c}") for j in range(1, k + 1) for c in cols]
    return both.select("*", *lags).where(~F.col("_carry")).drop("_carry", "_slice")


def running_count(df: DataFrame, keys: list[str], flag: str, out: str, order: list[str] = ORDER,
                  slice_expr: Column | None = None) -> DataFrame:
    """``out``: the number of rows with ``flag`` = 1 up to and including this row, per key.

    Counted per (key, slice) and offset by the totals of earlier slices, so no window holds more
    than one slice of a key.
    """
    slice_expr = slice_expr if slice_expr is not None else day_slice(order[0])
    rows = df.withColumn("_slice", slice_expr)
    local = rows.withColumn("_local", F.sum(flag).over(
        Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = rows.groupBy(*keys, "_slice").agg(F.sum(flag).alias("_t"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select(*keys, "_slice", "_off"), [*keys, "_slice"])
            .withColumn(out, (F.col("_local") + F.col("_off")).cast("int")).drop("_local", "_off", "_slice"))
