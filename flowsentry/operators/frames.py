"""DataFrame helpers used by several operators: scalar attachment, bounded broadcast,
top-k ranking and a distributed global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension table (rows) we are willing to ship to every executor.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only after checking that it holds at most `limit` rows.

    Above the limit the frame is returned unchanged and the join shuffles instead.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of `df`.

    `one_row` is a global aggregate, so it has exactly one row; it is computed first and
    its values are attached as typed literals, which needs no join at all.
    """
    row = one_row.first()
    values = {}
    for field in one_row.schema.fields:
        v = row[field.name] if row is not None else None
        values[field.name] = F.lit(v).cast(field.dataType)
    return df.withColumns(values)


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered from 1.

    row_number under a limit filter is planned as a per-partition group limit followed by
    one small final sort, so no task sees more than k rows per input partition.
    """
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def _value_buckets(df: DataFrame, column: str, bucket_rows: int) -> Column:
    """A column that numbers ranges of `column` from 0 up, each of about `bucket_rows` rows.

    The split points are found once and then are literals, so a row's bucket depends on its value
    alone, however Spark lays out the data. Equal values share a bucket; null comes first.
    """
    value = F.col(column).cast("double")
    n = df.count() // bucket_rows
    if n == 0:
        return F.lit(0)
    splits = df.agg(F.percentile_approx(value, [k / (n + 1) for k in range(1, n + 1)], 10_000)).first()[0]
    points = F.array(*[F.lit(x) for x in sorted(set(splits or []))]).cast("array<double>")
    return F.when(value.isNull(), 0).otherwise(F.size(F.filter(points, lambda x: x < value)))


def global_rank(df: DataFrame, order: list[str], rank_col: str = "rank", bucket_rows: int = 500_000) -> DataFrame:
    """Number every row of `df` from 1, largest values of the `order` columns first.

    Rows are ranked within ranges of the first column, a number or time, and shifted by the sizes of
    the ranges above, so no task sorts the whole table.
    """
    rows = df.withColumn("__bucket", _value_buckets(df, order[0], bucket_rows))
    sizes = sorted((tuple(r) for r in rows.groupBy("__bucket").count().collect()), reverse=True)
    shifts, total = [], 0
    for bucket, size in sizes:
        shifts += [F.lit(bucket), F.lit(total).cast("long")]
        total += size
    within = F.row_number().over(Window.partitionBy("__bucket").orderBy(*[F.col(c).desc() for c in order]))
    above = F.create_map(*shifts)[F.col("__bucket")] if shifts else F.lit(0)
    return rows.withColumn(rank_col, (within + above).cast("long")).drop("__bucket")


def running_sum_before(df: DataFrame, group: list[str], order: str, value: str, out: str,
                       bucket_rows: int = 500_000) -> DataFrame:
    """Per group, the sum of `value` over all rows with a smaller `order` value.

    Sums run within ranges of `order` and are shifted by the group's totals of the ranges before, so
    no task has to hold a whole group. Rows must be distinct in (group, order).
    """
    rows = df.withColumn("__bucket", _value_buckets(df, order, bucket_rows))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*group, "__bucket").agg(F.sum(value).alias("__total"))
    earlier = before.partitionBy(*group).orderBy("__bucket")
    shifts = totals.select(*group, "__bucket", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__shift"))
    within = before.partitionBy(*group, "__bucket").orderBy(order)
    return (
        rows.join(shifts, [*group, "__bucket"])
        .withColumn(out, F.col("__shift") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("__bucket", "__shift")
    )
