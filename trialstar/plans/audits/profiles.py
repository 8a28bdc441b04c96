"""Raw table profiles that show what staging and the bridge tables silently clean or drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    transform,
    when,
    zeroifnull,
)

from trialstar.functions import lists
from trialstar.functions.aggregates import sum_where
from trialstar.functions.dates import (
    DAY_OR_MONTH_PATTERN,
    DAY_PATTERN,
    parse_partial_date,
)
from trialstar.functions.text import trim_spaces
from trialstar.operators.reshape import compute_once, union_all
from trialstar.schemas import DATE_TEXT_COLUMNS
from trialstar.settings import DEFAULTS, Settings

_DIGEST_LENGTH = 64


def profile_dates(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the values that staging keeps, imputes or drops, by date column and reason."""
    text = col("text")
    parsed_date = parse_partial_date("text")
    category = (
        when(text.isNull() | (text == ""), "missing")
        .when(~text.rlike(DAY_OR_MONTH_PATTERN), "bad_shape")
        .when(parsed_date.isNull(), "impossible")
        .when(parsed_date < settings.window.first.isoformat(), "too_early")
        .when(parsed_date > settings.window.last.isoformat(), "too_late")
        .when(~text.rlike(DAY_PATTERN), "month_only")
        .otherwise("full_date")
    )
    return (
        raw.unpivot([], DATE_TEXT_COLUMNS, "column_name", "text")
        .groupBy("column_name", text)
        .count()
        .groupBy("column_name", category.alias("verdict"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.min(text).alias("min_text"),
            F.max(text).alias("max_text"),
        )
    )


def profile_lists(raw: DataFrame) -> DataFrame:
    """Count missing or malformed lists and blank, padded or duplicate elements per list column."""
    categorical_cols = (lists.PHASES, lists.COUNTRIES, lists.INTERVENTION_TYPES)
    free_text_cols = (lists.CONDITIONS, lists.KEYWORDS)
    # Categorical lists have low cardinality, so pre-aggregate them. Free text would not benefit.
    return union_all(
        [
            *(
                _profile_list_column(raw.groupBy(column.name).count(), column)
                for column in categorical_cols
            ),
            *(
                _profile_list_column(raw.withColumn("count", lit(1)), column)
                for column in free_text_cols
            ),
        ]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty and distinct counts and max string length in one pass."""
    columns = df.columns
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    as_strings = df.selectExpr(
        *(f"CAST(`{name}` AS STRING) AS `{name}`" for name in columns)
    )
    value, row_count = col("value"), col("count")
    # Group long strings by their SHA-256 digest to avoid shuffling the whole table.
    group_key = when(octet_length(value) < _DIGEST_LENGTH, value).otherwise(
        sha2(value, 256)
    )
    value_counts = (
        as_strings.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", group_key.alias("value"), length(value).alias("length"))
        .count()
    )
    # Zero-count rows keep every column in the profile even when the table is empty.
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("count")
    )
    return (
        union_all([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("n_rows"),
            sum_where(value.isNull(), "count").alias("n_null"),
            sum_where(value == "", "count").alias("n_empty"),
            count(value).alias("n_distinct"),
            when(is_string, F.max("length")).cast("bigint").alias("max_length"),
        )
        .withColumn("all_null", col("n_null") == col("n_rows"))
    )


def _profile_list_column(
    value_counts: DataFrame, column: lists.ListColumn
) -> DataFrame:
    """Return a one-row profile of a list column, weighting each raw value by its ``count``."""
    parsed = compute_once(value_counts, written=column.elements())
    trimmed = compute_once(parsed, trimmed=transform("written", trim_spaces))
    cleaned = compute_once(
        trimmed, filled=expr("filter(trimmed, element -> element != '')")
    )

    text = col(column.name)
    row_count = col("count").cast("bigint")
    n_elements = array_size("written")
    n_non_blank = array_size("filled")
    padded = expr(
        "filter(trimmed, (element, i) -> element != '' AND element != written[i])"
    )
    has_duplicates = array_size(array_distinct("filled")) < n_non_blank
    return cleaned.agg(
        lit(column.name).alias("column_name"),
        sum_where(text.isNull() | (text == ""), "count").alias("missing_lists"),
        sum_where((text != "") & n_elements.isNull(), "count").alias("malformed_lists"),
        zeroifnull(F.sum(row_count * n_elements)).alias("n_elements"),
        zeroifnull(F.sum(row_count * (n_elements - n_non_blank))).alias(
            "blank_elements"
        ),
        zeroifnull(F.sum(row_count * array_size(padded))).alias("padded_elements"),
        sum_where(has_duplicates, "count").alias("lists_with_repeats"),
        zeroifnull(F.max(n_elements)).cast("bigint").alias("max_elements"),
    )
