"""Readers for CSV and text files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.functions.csv_text import csv_fields, field_count
from cohortcast.functions.sql import aliased_exprs, string_array_literal
from cohortcast.operators.checks import DataError
from cohortcast.operators.grouping import add_row_number
from cohortcast.operators.joins import LookupTable, lookup_join
from cohortcast.operators.lineage import materialize, materialize_measuring
from cohortcast.sources import files

# RFC 4180 with a header and no whitespace trimming. Null is an empty field; an empty string is a pair of quotes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV reader only distinguishes empty strings from nulls when nullValue is non-empty.
_NULL_SENTINEL = "\uffff"

# A record spanning more lines than this is treated as an unclosed quote, which would absorb the records after it.
MAX_RECORD_LINES = 10_000


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or record that does not match it."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(
        path,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
    )


def read_lines(
    spark: SparkSession, folder: str, name_pattern: str = "*", ending: str | None = None
) -> DataFrame:
    """Recursively read the lines of matching files under ``folder``. A missing folder gives an empty DataFrame.

    Returns ``file_path`` (relative to the folder), ``modified_at``, ``line_no`` (1-based) and ``line_text``. Lines
    are split on ``ending`` if given, otherwise on any standard line separator.
    """
    if not files.exists(spark, folder):
        return spark.createDataFrame(
            [],
            "file_path string, modified_at timestamp, line_no bigint, line_text string",
        )
    text_df = spark.read.text(
        folder, lineSep=ending, recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return number_lines(with_file_origin(text_df, folder))


def read_records(
    spark: SparkSession,
    folder: str,
    name_pattern: str = "*",
    max_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read multiline CSV like ``read_lines``, but return one row per record, numbered by its first line.

    Spark's CSV reader uses a single task per multiline file. Reading it as text keeps the file splittable.
    """
    return join_quoted_lines(
        read_lines(spark, folder, name_pattern, ending="\n"), max_lines
    )


def join_quoted_lines(
    lines: DataFrame,
    max_lines: int = MAX_RECORD_LINES,
    refuse: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Reassemble CSV records from numbered lines that were split on line feeds only.

    A line ends inside a quoted field when the file's running quote count is odd, so lines with an odd quote count
    alternately open and close multiline records. Only those lines are ranked, and only the lines in each span are
    grouped. A quote left open until the end of the file, or for more than ``max_lines``, raises ``DataError`` with its
    location. If ``refuse`` is given, such files are dropped instead and it receives their ``file_path`` and ``line_no``.
    """
    odd_quote_lines = lines.filter(
        """(octet_length(line_text) - octet_length(replace(line_text, '"', ''))) % 2 = 1"""
    )
    boundaries = add_row_number(
        odd_quote_lines.select("file_path", "line_no"),
        ["file_path"],
        ["line_no"],
        "turn",
    )
    is_closed = f"last - first BETWEEN 1 AND {max_lines - 1}"
    spans, metrics = materialize_measuring(
        boundaries.groupBy("file_path", F.expr("(turn - 1) DIV 2")).agg(
            *aliased_exprs(first="min(line_no)", last="max(line_no)")
        ),
        unclosed=f"min(if({is_closed}, NULL, 'line ' || first || ' of ' || file_path))",
    )
    if metrics["unclosed"]:
        if refuse is None:
            raise DataError(f"The quote in {metrics['unclosed']} is not closed")
        malformed_files = (
            spans.filter(f"NOT {is_closed}")
            .groupBy("file_path")
            .agg(*aliased_exprs(line_no="min(first)"))
        )
        refuse(malformed_files)
        rejected_paths = LookupTable(malformed_files.select("file_path"), ["file_path"])
        lines = rejected_paths.attach(lines, "left_anti")
        spans = rejected_paths.attach(spans, "left_anti")
    span_lines = spans.selectExpr(
        "file_path", "first", "explode(sequence(first, last)) AS line_no"
    )
    tagged_lines = lookup_join(lines, span_lines, ["file_path", "line_no"])
    multiline_records = (
        tagged_lines.filter("first IS NOT NULL")
        .groupBy("file_path", "modified_at", "first")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
                    "line_text"
                ],
                "\n",
            )
        )
    )
    records = (
        tagged_lines.filter("first IS NULL")
        .select(*lines.columns)
        .union(multiline_records)
    )
    return records.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def read_csv_in_splits(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV like ``read_csv``, but split large files across tasks. Empty lines are skipped.

    Raises ``DataError`` with the file and line if a header's names or a record's field count do not match the schema.
    """
    is_header = F.col("line_no") == 1
    header_matches = csv_fields("line_text") == F.expr(
        string_array_literal(schema.names)
    )
    is_valid = F.when(is_header, header_matches).otherwise(
        field_count("line_text") == len(schema)
    )
    records, metrics = materialize_measuring(
        read_records(spark, path)
        .filter(is_header | (F.col("line_text") != ""))
        .withColumn("fits", is_valid),
        n_misfits="count_if(NOT fits)",
    )
    if metrics["n_misfits"]:
        first_invalid = (
            records.filter("NOT fits")
            .select("file_path", "line_no")
            .orderBy("file_path", "line_no")
            .first()
        )
        raise DataError(
            f"Line {first_invalid.line_no} of {first_invalid.file_path or path} does not have the columns {schema.names}"
        )
    options = {**CSV_OPTIONS, "mode": "FAILFAST", "nullValue": _NULL_SENTINEL}
    parsed_record = F.from_csv("line_text", schema.toDDL(), options).alias("record")
    return records.filter(~is_header).select(parsed_record).select("record.*")


def with_file_origin(text_df: DataFrame, folder: str) -> DataFrame:
    """Add the relative file path, modification time and split offset to text lines read from ``folder``."""
    relative_path_start = (
        len(files.absolute_path(text_df.sparkSession, folder).rstrip("/")) + 2
    )
    path_sql = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^:]+:(//[^/]*)?', ''), '+', '%2B'))"
    metadata_columns = aliased_exprs(
        file_path=f"substring({path_sql}, {relative_path_start})",
        modified_at="_metadata.file_modification_time",
        split_start="_metadata.file_block_start",
    )
    return text_df.select(*metadata_columns, F.col("value").alias("line_text"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``with_file_origin``, which must still be in read order.

    Large files are read in several splits, so each line number is offset by the line counts of the preceding splits.
    """
    # Materialize because the generated IDs are not stable across scans.
    indexed_lines = materialize(
        lines.withColumn("position", F.monotonically_increasing_id())
    )
    split_key = ["file_path", "split_start"]
    split_stats = indexed_lines.groupBy(*split_key).agg(
        *aliased_exprs(n_lines="count(*)", last_position="max(position)")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_key, (last_line_no - F.col("last_position")).alias("shift")
    )
    lines_with_offsets = lookup_join(indexed_lines, offsets, split_key)
    return lines_with_offsets.select(
        "file_path",
        "modified_at",
        *aliased_exprs(line_no="position + shift"),
        "line_text",
    )
