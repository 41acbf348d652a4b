"""Columns that an operator carries along without using them."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_columns(*used: str) -> Callable:
    """For operators that return the columns of their first argument, of which they read ``used``.

    All other columns have numbered names while the operator runs, so that none can clash with
    a column that it adds, and get their own names back in its result.
    """
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
            names = [c.lower() if c.lower() in used else f"carried_{i}" for i, c in enumerate(documents.columns)]
            return operator(documents.toDF(*names), *args, **kwargs).toDF(*documents.columns)
        return run
    return wrap
