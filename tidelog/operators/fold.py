"""A caller's own order-sensitive fold per key, over a whole table.

A sequential fold would need all rows of a key in one task. Given also a function
that merges two states, the history of each key is cut into arrival-time slices
that are folded apart. Merging the slices' states in order gives the state at the
start of every slice, from which a second pass folds the slice for good. A busy
key is thus spread over as many tasks as it has slices.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.scan import BUCKET, with_arrival_bucket

# Functions below run inside Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

State = tuple
Fold = Callable[[tuple, State, pd.DataFrame], tuple[State, pd.DataFrame]]


def fold_table(rows: DataFrame, key: str, order: list[str], fold: Fold, merge: Callable[[State, State], State],
               initial: State, state_schema: str, output_schema: str, splits: list[float] | None = None,
               ts_col: str = "kafka_ts") -> DataFrame:
    """Rows that ``fold`` emits when it takes each key's rows by ``order``, starting from ``initial``.

    ``fold(key, state, rows)`` returns the new state and the rows to emit, as in
    :func:`tidelog.streaming.running.fold_stream`. ``merge(a, b)`` returns the state
    after some rows, given the state ``a`` before them and the state ``b`` that
    they lead to from ``initial``. ``splits`` (from
    :func:`tidelog.operators.scan.arrival_splits`) cuts the history; without it
    each key is folded in one piece.
    """
    sliced = with_arrival_bucket(rows, splits or [], ts_col)
    columns = rows.columns
    names = T.StructType.fromDDL(state_schema).names

    def in_order(part: pd.DataFrame) -> pd.DataFrame:
        return part.sort_values(order, kind="stable")[columns].reset_index(drop=True)

    if not splits:
        return sliced.groupBy(key).applyInPandas(lambda k, part: fold(k, initial, in_order(part))[1], output_schema)

    def end_of_slice(k: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*k, *fold(k[:1], initial, in_order(part))[0])], columns=[key, BUCKET, *names])

    def starts(k: tuple, ends: pd.DataFrame) -> pd.DataFrame:
        state, found = initial, []
        for number, *end in ends.sort_values(BUCKET)[[BUCKET, *names]].itertuples(index=False):
            found.append((*k, number, *state))
            state = merge(state, tuple(end))
        return pd.DataFrame(found, columns=[key, BUCKET, *names])

    def fold_slice(k: tuple, part: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        return fold(k[:1], tuple(start[names].itertuples(index=False, name=None))[0], in_order(part))[1]

    slice_schema = f"{key} {rows.schema[key].dataType.simpleString()}, {BUCKET} int, {state_schema}"
    begun = sliced.groupBy(key, BUCKET).applyInPandas(end_of_slice, slice_schema).groupBy(key).applyInPandas(starts, slice_schema)
    return sliced.groupBy(key, BUCKET).cogroup(begun.groupBy(key, BUCKET)).applyInPandas(fold_slice, output_schema)
