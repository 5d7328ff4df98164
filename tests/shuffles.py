"""Test spy for counting the rows that an operator passes to one of its helper functions."""

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def spy_on_row_counts(
    monkeypatch,
    module: ModuleType,
    function_name: str,
    select_df: Callable[..., DataFrame],
) -> list[int]:
    """Patch a function and return a list that records one row count per call.

    ``select_df`` receives the call's arguments and returns the DataFrame to count.
    """
    original = getattr(module, function_name)
    row_counts = []

    def spy(*args):
        row_counts.append(select_df(*args).count())
        return original(*args)

    monkeypatch.setattr(module, function_name, spy)
    return row_counts
