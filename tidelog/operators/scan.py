"""Running results per key in arrival order, safe for hot keys.

A stream application emits an aggregate after every record: a word seen three
times gives 1, 2, 3. On a table that is a window function ordered by arrival
within each key -- but a plain ``Window.partitionBy(key)`` sends all of a key's
rows to one task, and a single colour, account or word may hold a third of all
rows.

The scan here splits every key's history into arrival-time buckets whose
boundaries are quantiles of the whole log, so no (key, bucket) group is larger
than one bucket of the log:

1. inside each (key, bucket): an ordinary running window;
2. per (key, bucket): the bucket's total (sum, or last non-null value) --
   a small table with at most one row per key and bucket;
3. per key over its buckets: the total of all earlier buckets (a window over
   the small table; a hot key contributes one row per bucket);
4. join 3 back on (key, bucket) and combine.

Step 1's shuffle is by (key, bucket); step 4's join reuses that partitioning,
so only the small carry table moves again. With a single bucket (small input)
steps 2 to 4 are skipped. Copies of a row share its key and bucket, so the same
shuffle can serve to drop them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per arrival bucket; a (key, bucket) window never exceeds it.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Tasks for each bucket of the log, so that a task's rows do not grow with the log.
TASKS_PER_BUCKET = 2
# The same for rows with copies, whose totals are added up in these tasks too.
TASKS_PER_BUCKET_WITH_COPIES = 4
# Upper bound on buckets, which bounds the split list sent to executors.
MAX_BUCKETS = 100_000
# Sampled rows per bucket used to place the boundaries.
SAMPLE_ROWS_PER_BUCKET = 200

BUCKET = "_arrival_bucket"


def arrival_splits(source: DataFrame, ts_col: str = "kafka_ts",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   max_buckets: int = MAX_BUCKETS, weight: Column | None = None) -> list[float]:
    """Boundaries (epoch microseconds) cutting ``source`` into equal-count buckets.

    ``source`` should be a cheap scan of the raw log: its row count comes from
    file metadata and the quantiles from a bounded sample, so the cost is one
    sampled read of a single timestamp column. The returned list has fewer
    than ``max_buckets`` entries; an empty list means one bucket.

    ``weight`` is the number of rows that each row of ``source`` becomes before
    the scan; buckets then hold equal numbers of those.
    """
    rows = source.count()
    n = rows if weight is None else source.agg(F.sum(weight)).first()[0] or 0
    buckets = min(max_buckets, math.ceil(n / max(1, rows_per_bucket)))
    if buckets <= 1:
        return []
    fraction = min(1.0, SAMPLE_ROWS_PER_BUCKET * buckets / rows)
    probs = [i / buckets for i in range(1, buckets)]
    micros = source.select(F.unix_micros(F.col(ts_col)).alias("t"), *([] if weight is None else [weight.alias("n")]))
    if fraction < 1.0:
        micros = micros.sample(fraction=fraction, seed=7)
    if weight is not None:
        micros = micros.select("t", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))))
    row = micros.agg(F.percentile_approx("t", probs, max(10_000, 20 * buckets)).alias("q")).first()
    points = row["q"] or []
    return sorted({float(p) for p in points if p is not None})


def with_arrival_bucket(df: DataFrame, splits: list[float], ts_col: str = "kafka_ts",
                        out: str = BUCKET) -> DataFrame:
    """Add an integer bucket that never decreases along arrival order."""
    if not splits:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    staged = df.withColumn("_bucket_t", F.unix_micros(F.col(ts_col)).cast("double"))
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf],
                            inputCol="_bucket_t", outputCol=out)
    return (bucketizer.transform(staged)
            .withColumn(out, F.col(out).cast("int"))
            .drop("_bucket_t"))


def _cols(items: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _without_copies(df: DataFrame, first: list[str]) -> DataFrame:
    """One of each set of equal rows, which must lie in one partition.

    The rows are sorted by the columns ``first`` and then the others, so windows
    in the order of ``first`` need no second sort.
    """
    equal = Window.partitionBy(*dict.fromkeys([*first, *df.columns])).orderBy(first[0])
    return df.withColumn("_copy", F.row_number().over(equal)).where(F.col("_copy") == 1).drop("_copy")


def running(df: DataFrame, keys: list[str], order: list[str | Column],
            splits: list[float] | None = None, ts_col: str = "kafka_ts",
            sums: dict[str, Column] | None = None,
            lasts: dict[str, Column] | None = None,
            prior_lasts: dict[str, Column] | None = None,
            copies: bool = False) -> DataFrame:
    """Add running results per ``keys`` along ``order``.

    * ``sums``: name -> value; the sum of values up to and including the row.
    * ``lasts``: name -> value; the last non-null value up to and including
      the row (wrap a value in a struct to carry an explicit null).
    * ``prior_lasts``: like ``lasts`` but strictly before the row.

    ``order`` must be a total order within each key, and ``splits`` (from
    :func:`arrival_splits`) must be boundaries on ``ts_col``, whose ordering
    agrees with ``order``. Keys must be non-null. With ``copies``, rows that are
    equal in all columns count once; ``order`` must then be column names.
    """
    sums, lasts, prior_lasts = sums or {}, lasts or {}, prior_lasts or {}
    order_cols = _cols(order)
    staged = with_arrival_bucket(df, splits or [], ts_col)
    part = [*keys, BUCKET]
    if copies:
        staged = (staged.repartition(TASKS_PER_BUCKET_WITH_COPIES * (len(splits) + 1), *part) if splits
                  else staged.repartition(*keys))
        staged = _without_copies(staged, [*part, *order])
    for name, value in {**sums, **lasts, **prior_lasts}.items():
        staged = staged.withColumn(f"_in_{name}", value)

    local = staged.repartition(TASKS_PER_BUCKET * (len(splits) + 1), *part) if splits and not copies else staged
    w_upto = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_before = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    for name in sums:
        local = local.withColumn(f"_loc_{name}", F.sum(f"_in_{name}").over(w_upto))
    for name in lasts:
        local = local.withColumn(f"_loc_{name}", F.last(f"_in_{name}", True).over(w_upto))
    for name in prior_lasts:
        local = local.withColumn(f"_loc_{name}", F.last(f"_in_{name}", True).over(w_before))

    if not splits:
        out = local
        for name in sums:
            out = out.withColumn(name, F.col(f"_loc_{name}"))
        for name in [*lasts, *prior_lasts]:
            out = out.withColumn(name, F.col(f"_loc_{name}"))
    else:
        order_key = F.struct(*order_cols)
        aggs = [F.sum(f"_in_{n}").alias(f"_tot_{n}") for n in sums]
        for n in [*lasts, *prior_lasts]:
            v = F.col(f"_in_{n}")
            aggs.append(F.max_by(v, F.when(v.isNotNull(), order_key)).alias(f"_tot_{n}"))
        totals = staged.groupBy(*part).agg(*aggs)
        w_prev = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(
            Window.unboundedPreceding, -1)
        carry = totals.select(
            *part,
            *[F.sum(f"_tot_{n}").over(w_prev).alias(f"_car_{n}") for n in sums],
            *[F.last(f"_tot_{n}", True).over(w_prev).alias(f"_car_{n}")
              for n in [*lasts, *prior_lasts]])
        out = local.join(carry, on=part, how="left")
        for name in sums:
            out = out.withColumn(name, F.col(f"_loc_{name}") + F.coalesce(F.col(f"_car_{name}"), F.lit(0)))
        for name in [*lasts, *prior_lasts]:
            out = out.withColumn(name, F.coalesce(F.col(f"_loc_{name}"), F.col(f"_car_{name}")))
    temp = [c for c in out.columns if c.startswith(("_in_", "_loc_", "_car_"))] + [BUCKET]
    return out.drop(*temp)
