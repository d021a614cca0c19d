"""One-hot encoding. Each column's first category is dropped as the reference, since the others imply it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from punctual.operators.ordered import max_before, scan_in_chunks, sum_before


def fit_one_hot_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the one-hot vocabulary for string or integer columns.

    Returns ``column``, ``value`` (as a string), ``position`` and ``name``. Positions start at 0 and are
    ordered by column, then by value. The vocabulary remains a DataFrame, so it can be arbitrarily large.
    """

    def build_category_struct(index: int, name: str) -> Column:
        numeric_sort_key = (
            F.col(name)
            if isinstance(df.schema[name].dataType, IntegralType)
            else F.lit(0)
        )
        value = F.col(name).cast("string")
        return F.struct(
            F.lit(index).alias("index"),
            numeric_sort_key.cast("bigint").alias("number"),
            value.alias("value"),
        )

    exploded = F.inline(
        F.array(
            *[build_category_struct(index, name) for index, name in enumerate(columns)]
        )
    )
    categories = df.select(exploded).dropna(subset="value").distinct()
    is_non_reference = F.col("index").eqNullSafe(F.col("index_before"))
    indexed_categories = scan_in_chunks(
        categories,
        [],
        ["index", "number", "value"],
        {"index_before": max_before(F.col("index"))},
        {"position": sum_before(is_non_reference.cast("int"))},
    )
    column = F.get(F.lit(list(columns)), F.col("index"))
    return indexed_categories.filter(is_non_reference).select(
        column.alias("column"),
        "value",
        F.col("position").cast("int"),
        F.concat_ws("_", column, "value").alias("name"),
    )


def with_one_hot_encoding(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``width`` (the vocabulary size) and the sorted ``positions`` and ``names`` of the active indicators.

    Nulls, reference categories and unseen values activate no indicator.
    """
    indicator_cols = [f"_indicator{index}" for index in range(len(columns))]
    for name, indicator_col in zip(columns, indicator_cols):
        indicators = vocabulary.filter(F.col("column") == name).select(
            F.col("value").try_cast(df.schema[name].dataType).alias(name),
            F.struct("position", "name").alias(indicator_col),
        )
        df = df.join(indicators, name, "left")
    active_indicators = F.array_compact(F.array(*indicator_cols))
    width = vocabulary.agg(F.count("*").cast("int")).scalar()
    return df.withColumns(
        {
            "width": width,
            "positions": active_indicators["position"],
            "names": active_indicators["name"],
        }
    ).drop(*indicator_cols)


def get_reference_categories(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | None]:
    """Return each column's reference category, which ``fit_one_hot_vocabulary`` drops, as a string."""
    return (
        df.agg(*[F.min(name).cast("string").alias(name) for name in columns])
        .first()
        .asDict()
        if columns
        else {}
    )


def with_saved_one_hot_encoding(
    df: DataFrame, vocabulary: DataFrame, reference_categories: Mapping[str, str | None]
) -> DataFrame:
    """Apply ``with_one_hot_encoding`` to new data and add ``unseen``, the columns with values not seen in fitting."""

    def get_name_if_unseen(column: str, reference: str | None) -> Column:
        has_indicator = F.exists("names", lambda name: name.startswith(f"{column}_"))
        return F.when(
            F.isnotnull(column)
            & ~F.col(column).cast("string").eqNullSafe(reference)
            & ~has_indicator,
            column,
        )

    unseen = F.array_compact(
        F.array(
            *(
                get_name_if_unseen(column, reference)
                for column, reference in reference_categories.items()
            )
        )
    )
    return with_one_hot_encoding(df, vocabulary, list(reference_categories)).withColumn(
        "unseen", unseen
    )


def list_categories(df: DataFrame, column: str, limit: int) -> list:
    """Collect a column's distinct non-null values in ascending order, for use as literals in a query plan."""
    values = (
        df.select(column)
        .dropna()
        .distinct()
        .limit(limit + 1)
        .toArrow()[column]
        .to_pylist()
    )
    if len(values) > limit:
        raise ValueError(
            f"Column '{column}' has more than {limit} categories; raise the limit or use sparse ones."
        )
    return sorted(values)


def one_hot_array(value: Column, categories: Sequence) -> Column:
    """Encode ``value`` as a dense 0/1 array over the sorted ``categories``, dropping the first category."""
    category_array = F.array(*map(F.lit, sorted(categories)[1:]))
    return F.transform(
        category_array, lambda category: category.eqNullSafe(value).cast("int")
    )
