"""Binary search over a sorted array column."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def find_floor_index(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Binary-search for the index of the last element <= ``value``; return -1 if there is none."""
    steps = [2**power for power in reversed(range(max_size.bit_length()))]
    return aggregate(
        lit(steps),
        lit(-1),
        lambda idx, step: when(
            get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
