"""Cleaning, validity filters and chronological sort keys for transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType

from tillwatch.functions.numbers import finite, is_finite, nulls_last

HAS_LABEL = is_finite("double(is_fraud)")


def nullify_non_finite(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns, or in all double columns by default.

    Operators already do this for the few columns they use. Cleaning every column of a wide table is
    only worth the cost when the table is written out.
    """
    columns = columns or [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: expr(finite(f"`{name}`")) for name in columns})


def filter_valid_rows(transactions: DataFrame) -> DataFrame:
    """Keep rows with a finite amount and a label. Duplicates and rows with other missing values are retained."""
    return transactions.filter(f"{is_finite('amount')} AND {HAS_LABEL}")


def filter_binary_labeled(transactions: DataFrame) -> DataFrame:
    """Keep rows labeled 0 or 1 and cast the label to an integer."""
    labeled = transactions.filter("is_fraud IN (0, 1)")
    return labeled.withColumn("is_fraud", labeled["is_fraud"].cast("int"))


def time_sort_keys(*tie_breakers: str) -> list[str]:
    """Return sort keys that order by time_s with nulls last, then by the tie-breakers."""
    return [nulls_last("time_s"), *tie_breakers]
