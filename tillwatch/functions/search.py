"""Per-row binary search over a constant sorted array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, lit, when


def with_count_below(
    df: DataFrame, output_col: str, key: Column, sorted_array: Column, size: int
) -> DataFrame:
    """Add a column counting the elements of ``sorted_array`` (ascending, length ``size``) below the non-null ``key``.

    The binary search is unrolled into one projection per step so that it runs entirely in generated code.
    """
    steps = [1 << bit for bit in reversed(range(size.bit_length()))]
    search_df = df.withColumns({"_sought": key, "_below": lit(0)})
    count_below = col("_below")
    for step in steps:
        is_below = get(sorted_array, count_below + (step - 1)) < col("_sought")
        search_df = search_df.withColumn(
            "_below", count_below + when(is_below, step).otherwise(0)
        )
    # The explode blocks predicate pushdown, which would inline each step's expression into the next.
    return search_df.withColumn(output_col, explode(array(count_below))).drop(
        "_sought", "_below"
    )
