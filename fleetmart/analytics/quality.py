"""Data quality profiles of the raw feeds, for review before a build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from fleetmart.jobs import job
from fleetmart.operators.joins import union_by_name
from fleetmart.sources.inputs import read_input
from fleetmart.sources.schemas import FEEDS


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts of duplicate rows and of null, distinct and padded values per column.

    Duplicate rows are grouped and counted in a single scan. Each distinct row is then unpivoted
    into one row per column, with a value field for each data type, and aggregated by value.
    """
    data_types = sorted({data_type for _, data_type in df.dtypes} | {"string"})
    value_fields = {
        data_type: f"value_{index}" for index, data_type in enumerate(data_types)
    }

    def build_column_struct(name: str, column_type: str) -> Column:
        values = (
            (
                col(name) if data_type == column_type else lit(None).cast(data_type)
            ).alias(field)
            for data_type, field in value_fields.items()
        )
        return struct(
            lit(name).alias("column_name"), isnull(name).alias("is_null"), *values
        )

    text = col(value_fields["string"])
    row_count = col("rows")
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .select(
            "_copies",
            inline(array(*(build_column_struct(*column) for column in df.dtypes))),
        )
        .groupBy("column_name", "is_null", *value_fields.values())
        .agg(F.sum("_copies").alias("rows"), count("*").alias("distinct_rows"))
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_cnt"),
            F.sum(when(col("is_null"), row_count)).alias("null_cnt"),
            count_if(~col("is_null")).alias("distinct_cnt"),
            F.sum(when(text.startswith(" ") | text.endswith(" "), row_count)).alias(
                "padded_cnt"
            ),
            F.sum(row_count - col("distinct_rows")).alias("repeated_row_cnt"),
        )
        .join(_column_names(df), "column_name", "right")
        .fillna(0)
    )


@job
def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns of the four feeds for nulls, cardinality, padding and duplicates."""
    return union_by_name(
        profile_columns(read_input(spark, data_dir, feed.name)).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed in FEEDS
    )


def _column_names(df: DataFrame) -> DataFrame:
    """Return one row per column name, so that an empty DataFrame's columns are still reported."""
    one_row = df.sparkSession.range(1, numPartitions=1)
    return one_row.select(explode(lit(df.columns)).alias("column_name"))
