"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows;
# beyond it the join is left to the planner (shuffle join, or AQE's own
# runtime broadcast when statistics show the side is small).
BROADCAST_MAX_ROWS = 1_000_000


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join `facts` with a dimension, broadcasting it if it is proven small.

    The row count is one cheap aggregation over the dimension. Broadcasting a
    small dimension keeps a join on a low-cardinality key (such as the metric
    name, where one hot value can hold a third of the facts) from turning
    into a skewed shuffle.
    """
    n = dim.limit(max_rows + 1).count()
    side = F.broadcast(dim) if n <= max_rows else dim
    return facts.join(side, on=on, how=how)
