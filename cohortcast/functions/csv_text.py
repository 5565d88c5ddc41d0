"""Column expressions for parsing and validating CSV lines.

Spark's CSV reader pads short records and accepts numbers such as ``1e3`` or `` 12``. Deliveries need stricter
validation, so their lines are split here and each field is validated before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.functions.sql import aliased_exprs

# Match a comma and the field after it. Possessive quantifiers keep matching linear on very long lines.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f",({_QUOTED_FIELD_PATTERN}|[^,]*+)"

# Accepted format for each numeric type. Eighteen digits always fit in a bigint.
_UNANCHORED_NUMBER_PATTERNS = {
    "bigint": "-?[0-9]{1,18}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
}
NUMBER_PATTERNS = {
    type_name: rf"^{pattern}\z"
    for type_name, pattern in _UNANCHORED_NUMBER_PATTERNS.items()
}

# Strings that represent a missing numeric value in an extract.
NULL_STRINGS = ("", "NaN")


def _raw_fields_sql(line_col: str) -> str:
    return f"regexp_extract_all(concat(',', {line_col}), r'{_FIELD_PATTERN}', 1)"


def csv_fields(line_col: str) -> Column:
    """Split ``line_col`` into fields, removing RFC 4180 quoting and preserving whitespace."""
    unquote_sql = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), r'""', '"'), f)"""
    return F.expr(
        f"""if(contains({line_col}, '"'), transform({_raw_fields_sql(line_col)}, f -> {unquote_sql}), split({line_col}, ','))"""
    )


def field_count(line_col: str) -> Column:
    """Count the fields in the line. An empty line counts as one field."""
    unquoted_count_sql = (
        f"octet_length({line_col}) - octet_length(replace({line_col}, ',', '')) + 1"
    )
    return F.expr(
        f"""if(contains({line_col}, '"'), size({_raw_fields_sql(line_col)}), {unquoted_count_sql})"""
    )


def is_number(field: Column, type_name: str) -> Column:
    """Check whether the field is a ``bigint`` or ``double`` in plain decimal notation."""
    return field.rlike(NUMBER_PATTERNS[type_name])


def is_plain_record(line_col: str, schema: StructType, n_required: int) -> Column:
    """Check whether the line matches the schema, with its numeric and first ``n_required`` fields unquoted.

    The required fields must be non-empty. Matching the whole line once is much cheaper than validating each field.
    """
    required_patterns = {**_UNANCHORED_NUMBER_PATTERNS, "string": '[^,"]++'}
    optional_patterns = {
        **required_patterns,
        "double": "|".join([_UNANCHORED_NUMBER_PATTERNS["double"], *NULL_STRINGS]),
        "string": f'{_QUOTED_FIELD_PATTERN}|[^,"]*+',
    }
    type_names = (column.dataType.simpleString() for column in schema)
    field_patterns = (
        f"(?:{(required_patterns if i < n_required else optional_patterns)[type_name]})"
        for i, type_name in enumerate(type_names)
    )
    return F.col(line_col).rlike(rf"^{','.join(field_patterns)}\z")


def typed_columns(fields_col: str, schema: StructType) -> list[Column]:
    """Cast the array ``fields_col`` to the columns of ``schema``. Empty fields and invalid numbers become null."""
    expressions = {}
    for position, column in enumerate(schema):
        field = f"get({fields_col}, {position})"
        type_name = column.dataType.simpleString()
        if type_name == "string":
            expressions[column.name] = f"nullif({field}, '')"
        else:
            expressions[column.name] = (
                f"if({field} RLIKE r'{NUMBER_PATTERNS[type_name]}', {type_name}({field}), NULL)"
            )
    return aliased_exprs(**expressions)
