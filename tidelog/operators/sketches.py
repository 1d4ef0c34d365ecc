"""Bounded-memory frequency sketches.

``heavy_hitters`` finds every item holding at least ``support`` of all rows in
one pass. Each task keeps a Misra-Gries summary of at most ``k`` counters over
its rows (fed by Arrow batches, so the per-row work is vectorised pandas);
summaries merge by summing counters, which keeps the guarantee that an
estimate falls short of the true count by at most ``N / (k + 1)``. The merge
is an ordinary grouped sum, so no summary ever passes through the driver.
"""

from __future__ import annotations

import sys
import math
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, n bigint, total bigint"

# Functions below run inside Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            counters = counters.add(batch[column].value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest counter from every counter and
                # keep the positive ones: the Misra-Gries reduction step.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"item": counters.index.astype(object),
                            "n": counters.values.astype("int64"),
                            "total": 0})
        yield pd.DataFrame({"item": [None], "n": [0], "total": [total]})
    return summarize


def heavy_hitters(items: DataFrame, column: str, support: float,
                  epsilon: float | None = None) -> DataFrame:
    """Items with count >= ``support * N``, with estimates short by < ``epsilon * N``.

    Every item whose exact count reaches ``support * N`` is returned; items
    below ``(support - epsilon) * N`` never are. ``epsilon`` defaults to
    ``support / 20``. Returns ``item, count_estimate`` (the merged counter).
    """
    epsilon = epsilon or support / 20
    k = math.ceil(1 / epsilon)
    summaries = items.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(column, k), SUMMARY_SCHEMA)
    merged = summaries.groupBy("item").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    # Write the merged summary (at most k rows per task) to the shared
    # checkpoint folder, so the input is sketched once: the total row count
    # is then read from the small written table. Without a checkpoint folder
    # the summary is computed twice instead.
    if merged.sparkSession.sparkContext.getCheckpointDir():
        merged = merged.checkpoint(eager=True)
    n_total = merged.where(F.col("item").isNull()).agg(F.sum("total")).first()[0] or 0
    threshold = (support - epsilon) * n_total
    return (merged.where(F.col("item").isNotNull() & (F.col("n") >= F.lit(threshold)))
                  .select(F.col("item"), F.col("n").alias("count_estimate")))
