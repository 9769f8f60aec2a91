"""Folding new values into per-key state with a user function.

``update_state_by_key`` keeps, for every key, a 64-bit state value that a
user function updates from the key's new values in each micro-batch:
``update(values, previous) -> new`` where ``previous`` is None for a new key
and returning None removes the key.  It runs on Spark's state store through
``applyInPandasWithState``: keys are hash-partitioned across tasks, state is
checkpointed, and only keys with new rows are visited.

The update function gets every value of the key.  Where values may be combined
before (sums, greatest values), name the way in ``combine``: each input task
then sends one row per key (and ordering value) and Arrow batch, so a key
holding a large share of the rows is never gathered raw.  The default running
sum does so.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

Update = Callable[[list[int], "int | None"], "int | None"]


def update_state_by_key(stream: DataFrame, key_col: str, value_col: str,
                        update: Update | None = None, order_col: str | None = None,
                        state_col: str = "total", combine: str | None = None) -> DataFrame:
    """Fold each key's new values into its state; emit the updated state.

    ``update`` defaults to a running sum (previous total plus the new
    values).  ``combine`` names a pandas aggregation ("sum", "max", ...) that may
    be applied to a key's values before they reach ``update``.  Without ``order_col`` one row ``(key, state)`` is emitted per
    key and micro-batch.  With ``order_col`` (for example a recorded batch
    number) values are folded in ascending order of that column and one row
    ``(order, key, state)`` is emitted per order value, so a replay that
    packs many recorded batches into one micro-batch still reports the
    state after each of them.

    The function shipped to the executors defines its helpers inside it, so
    it needs only pandas there (not this package).
    """
    group_cols = [key_col] + ([order_col] if order_col else [])
    narrow = stream.select(*group_cols, value_col)
    narrow_schema = ", ".join(f"{c} {t}" for c, t in narrow.dtypes)

    early = combine or (None if update else "sum")

    def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # map-side combine: one row per key (and order) per Arrow batch
        for frame in batches:
            yield frame.groupby(group_cols, sort=False, dropna=False)[value_col].agg(early).reset_index()

    stream = narrow.mapInPandas(combined, narrow_schema) if early else narrow
    key_type = dict(stream.dtypes)[key_col]
    fields = [f"{key_col} {key_type}", f"{state_col} BIGINT"]
    if order_col:
        fields.insert(0, f"{order_col} {dict(stream.dtypes)[order_col]}")
    output_schema = ", ".join(fields)
    columns = [f.split(" ")[0] for f in fields]

    def running_sum(values, previous):
        return (previous or 0) + int(sum(values))

    fold_values = update or running_sum

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        partials: dict = {}
        for frame in frames:
            orders = frame[order_col].tolist() if order_col else [None] * len(frame)
            for order, value in zip(orders, frame[value_col].tolist()):
                partials.setdefault(order, []).append(value)
        previous = int(state.get[0]) if state.exists else None
        out_orders, out_states = [], []
        for order in sorted(partials, key=lambda o: (o is None, o)):
            previous = fold_values(partials[order], previous)
            if previous is not None:
                out_orders.append(order)
                out_states.append(previous)
        if previous is None:
            if state.exists:
                state.remove()
        else:
            state.update((previous,))
        data = {key_col: [key[0]] * len(out_states), state_col: out_states}
        if order_col:
            data[order_col] = out_orders
        yield pd.DataFrame(data, columns=columns)

    return stream.groupBy(key_col).applyInPandasWithState(
        fold, output_schema, f"{state_col} BIGINT", "append", GroupStateTimeout.NoTimeout)
