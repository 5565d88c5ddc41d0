"""Audit the data loss that would result from reading deliveries with inferred or declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.csv_text import NULL_STRINGS, csv_fields, is_number
from cohortcast.functions.names import file_name
from cohortcast.functions.sql import aliased_exprs, string_array_literal
from cohortcast.operators.joins import join_on, lookup_join
from cohortcast.plans.ingestion.deliveries import (
    EXTRACT_SUFFIX,
    delivery_headers,
    read_deliveries,
    well_formed_records,
)
from cohortcast.schemas import SUBJECTS
from cohortcast.sources.registry import DELIVERY_KEY


def profile_columns(lines: DataFrame) -> DataFrame:
    """Count the values in well-formed records by category, returning one row per delivery and header column."""
    headers = delivery_headers(lines)
    field = F.col("field")
    conditions = {
        "n_missing": field.isin(*NULL_STRINGS),
        "n_values": ~field.isin(*NULL_STRINGS),
        "n_integers": is_number(field, "bigint"),
        "n_decimals": is_number(field, "double"),
        "n_zero_padded": field.rlike("^0[0-9]"),
    }
    counts = (
        well_formed_records(lines, headers)
        .select(*DELIVERY_KEY, F.posexplode("fields").alias("position", "field"))
        .groupBy(*DELIVERY_KEY, "position")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    columns = headers.select(
        *DELIVERY_KEY,
        F.posexplode(csv_fields("header")).alias("position", "column_name"),
    )
    return join_on(columns, counts, [*DELIVERY_KEY, "position"], "left").fillna(
        0, list(conditions)
    )


def infer_delivery_schemas(
    spark: SparkSession, tables_dir: str, *, incoming_dir: str | None = None
) -> DataFrame:
    """Infer each delivered column's type from all its values, and flag columns that would lose leading zeros."""
    lines = read_deliveries(spark, tables_dir, incoming_dir).filter(
        F.col("file_path").endswith(".csv")
    )
    inferred_type = """CASE n_values
        WHEN 0 THEN 'empty' WHEN n_integers THEN 'bigint' WHEN n_decimals THEN 'double' ELSE 'string'
    END"""
    return profile_columns(lines).select(
        "delivery_id",
        *aliased_exprs(column_no="position + 1"),
        "column_name",
        "n_values",
        *aliased_exprs(
            inferred_type=inferred_type,
            loses_zeros="n_decimals = n_values AND n_zero_padded > 0",
        ),
    )


def cast_loss_report(
    spark: SparkSession, tables_dir: str, *, incoming_dir: str | None = None
) -> DataFrame:
    """For each numeric column, count the delivered values that would become null when cast to its declared type.

    Fields are mapped to columns by each delivery's header, so reordered columns are handled correctly.
    """
    lines = read_deliveries(spark, tables_dir, incoming_dir).filter(
        F.col("file_path").endswith(EXTRACT_SUFFIX)
    )
    profiles = profile_columns(lines).withColumn(
        "sujet", F.substring_index(file_name("file_path"), "_", 1)
    )
    declared = _declared_numeric_columns(spark)
    n_cast = "if(declared_type = 'bigint', n_integers, n_decimals)"
    # Aggregate per delivery first, so a delivery with a duplicate column name is counted only once.
    delivery_aggs = aliased_exprs(
        n_missing="sum(n_missing)",
        n_cast=f"sum({n_cast})",
        n_lost=f"sum(n_values - {n_cast})",
    )
    total_aggs = aliased_exprs(
        n_missing="sum(n_missing)",
        n_cast="sum(n_cast)",
        n_lost="sum(n_lost)",
        n_deliveries_hit="count_if(n_lost > 0)",
    )
    totals = (
        lookup_join(profiles, declared, ["sujet", "column_name"], "inner")
        .groupBy(*declared.columns, *DELIVERY_KEY)
        .agg(*delivery_aggs)
        .groupBy(*declared.columns)
        .agg(*total_aggs)
    )
    return join_on(declared, totals, declared.columns, "left").fillna(0)


def _declared_numeric_columns(spark: SparkSession) -> DataFrame:
    entries_sql = ", ".join(
        string_array_literal([subject.code, field.name, field.dataType.simpleString()])
        for subject in SUBJECTS
        for field in subject.schema
    )
    entries = spark.range(1).select(
        *aliased_exprs(entry=f"explode(array({entries_sql}))")
    )
    columns = entries.select(
        *aliased_exprs(
            sujet="entry[0]", column_name="entry[1]", declared_type="entry[2]"
        )
    )
    return columns.filter("declared_type != 'string'")
