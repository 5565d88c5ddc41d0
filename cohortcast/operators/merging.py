"""Three-way merge: apply edits made on a snapshot to a table that has changed since the snapshot was taken."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs, quoted

WHOLE_ROW = "row"


def merge_edits(
    base_df: DataFrame,
    stored_df: DataFrame,
    edited_df: DataFrame,
    keys: Sequence[str],
    column_groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Apply the changes between ``base_df`` and ``edited_df`` to ``stored_df``.

    All three must have the same columns and unique keys. Each entry in ``column_groups`` names columns that are
    merged atomically. An edit to a group is applied if its stored values still match the base. If both sides changed
    it differently, the stored values are kept and a conflict is reported. A row is treated as a single group,
    ``WHOLE_ROW``, if either side inserted or deleted it or changed an ungrouped column. Nulls and empty strings
    compare equal, since spreadsheets do not distinguish them.

    Returns the keys from all three inputs; ``merged`` and ``edited`` structs of the non-key columns, null where the
    row does not exist; and sorted group names in ``taken`` (applied edits) and ``conflicts``. Requires one shuffle.
    """
    value_columns = [name for name in stored_df.columns if name not in keys]
    group_by_column = {
        column: group for group, members in column_groups.items() for column in members
    }
    sides = {"base": base_df, "stored": stored_df, "edited": edited_df}
    struct_dfs = (
        df.select(*keys, F.struct(*map(quoted, value_columns)).alias(side))
        for side, df in sides.items()
    )
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    aligned_df = unioned_df.groupBy(*keys).agg(
        *(F.max(side).alias(side) for side in sides)
    )

    ungrouped_columns = [
        column for column in value_columns if column not in group_by_column
    ]
    can_merge_by_group = f"{_sides_match_sql('base', 'stored', ungrouped_columns)} AND {_sides_match_sql('base', 'edited', ungrouped_columns)}"

    def build_outcome_map_sql(groups: Mapping[str, Sequence[str]]) -> str:
        return (
            "map("
            + ", ".join(
                f"'{name}', {_merge_outcome_sql(members)}"
                for name, members in groups.items()
            )
            + ")"
        )

    outcomes_df = aligned_df.selectExpr(
        "*",
        f"if({can_merge_by_group}, {build_outcome_map_sql(column_groups)}, {build_outcome_map_sql({WHOLE_ROW: value_columns})}) AS verdicts",
    )
    outcome_filter_template = (
        "sort_array(map_keys(map_filter(verdicts, (part, verdict) -> verdict = '{}')))"
    )
    classified_df = outcomes_df.select(
        "*",
        *aliased_exprs(
            taken=outcome_filter_template.format("taken"),
            conflicts=outcome_filter_template.format("conflict"),
        ),
    )

    def build_merged_field_sql(column: str) -> str:
        name = quoted(column)
        group = group_by_column.get(column, WHOLE_ROW)
        return f"if(array_contains(taken, '{group}'), edited.{name}, stored.{name}) AS {name}"

    merged_sql = f"""CASE
        WHEN size(taken) = 0 THEN stored
        WHEN array_contains(taken, '{WHOLE_ROW}') THEN edited
        ELSE struct({", ".join(map(build_merged_field_sql, value_columns))})
    END"""
    return classified_df.select(
        *keys, *aliased_exprs(merged=merged_sql), "edited", "taken", "conflicts"
    )


def _merge_outcome_sql(columns: Sequence[str]) -> str:
    return f"""CASE
        WHEN {_sides_match_sql("base", "edited", columns)} OR {_sides_match_sql("stored", "edited", columns)} THEN 'settled'
        WHEN {_sides_match_sql("base", "stored", columns)} THEN 'taken'
        ELSE 'conflict'
    END"""


def _sides_match_sql(left: str, right: str, columns: Sequence[str]) -> str:
    """Build a predicate that is true if both sides lack the row, or both have it with ``columns`` equal as strings."""

    def build_string_values_sql(side: str) -> str:
        fields = (
            f"coalesce(string({side}.{quoted(column)}), '')" for column in columns
        )
        return f"array({', '.join([f'string({side} IS NULL)', *fields])})"

    return f"{build_string_values_sql(left)} = {build_string_values_sql(right)}"
