"""State and timeout handling for the deadline stream.

Calling Python costs milliseconds per key, so state is keyed by a hash *shard* of orders rather than by order. Each
shard evaluates all its orders at once and sets its single timeout for the earliest pending one.
"""

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value, so executors need pandas and PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dates are epoch days. Event time advances one tick (a second) per day and is offset by this many ticks, because
# watermarks cannot be negative and pandas timestamps cannot represent all dates. It is independent of time zone.
FIRST_TICK = 2**31

# The watermark lags event time by half a tick, so further notices for the latest day are not treated as late.
WATERMARK_DELAY = "500 milliseconds"

# Sentinel completion day for an order that has not been completed.
NEVER = 2**31 - 1

# An order's key and status columns. Input notices, state and output rows all share this schema.
_ORDER_KEY_COLUMNS = {
    "workorderid": "bigint",
    "aircraft_id": "string",
    "melcategory": "string",
    "reported": "int",
    "due": "int",
}
ORDER_COLUMNS = {**_ORDER_KEY_COLUMNS, "raised": "boolean", "completed": "int"}


def track_orders(
    shard: tuple, notices: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a shard's new notices, if any, into its state and evict expired orders.

    An order that may still miss its deadline expires after that deadline and is emitted if it missed it. Any other
    order expires after its reporting day, when no notice can raise it again. A completion with no matching raised
    order is also emitted, as it may belong to an alert that is already stored. The state holds one list per column.
    """
    current_day = math.ceil(state.getCurrentWatermarkMs() / 1000) - FIRST_TICK
    frames = (
        [pd.DataFrame(dict(zip(ORDER_COLUMNS, state.get, strict=True)))]
        if state.exists
        else []
    )
    for pdf in () if state.hasTimedOut else notices:
        frames.append(pdf[list(ORDER_COLUMNS)])
        current_day = max(
            current_day, pdf.reported.where(pdf.raised, pdf.completed).max()
        )
    orders = (
        pd.concat(frames)
        .groupby(list(_ORDER_KEY_COLUMNS), as_index=False)
        .agg({"raised": "any", "completed": "min"})
    )

    may_miss_deadline = orders.raised & (orders.completed > orders.due)
    expiry_day = orders.due.where(may_miss_deadline, orders.reported)
    if (is_pending := expiry_day >= current_day).any():
        state.update(tuple(orders[is_pending].to_dict("list").values()))
        state.setTimeoutTimestamp(
            (int(expiry_day[is_pending].min()) + FIRST_TICK) * 1000
        )
    else:
        state.remove()
    yield orders[~is_pending & (may_miss_deadline | ~orders.raised)]
