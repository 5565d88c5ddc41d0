from cohortcast.operators.encoding import apply_target_encoding
from cohortcast.operators.lineage import materialize_table
from tests.support.compare import to_sorted_rows


def test_passthrough_columns_are_not_projected_per_attribute(spark, capsys):
    df = materialize_table(
        spark.sql("SELECT 'x' AS a, 71.5D AS mark, 'x' AS b, 'y' AS c, 'x' AS d")
    )
    encodings_df = spark.createDataFrame(
        [(name, "x", 0.5) for name in "abcd"],
        "attribute string, value string, code double",
    )
    reference_counts = []
    for attributes in ("ab", "abcd"):
        encoded_df = apply_target_encoding(df, encodings_df, [], list(attributes))
        encoded_df.explain()
        reference_counts.append(capsys.readouterr().out.count("mark#"))
    assert reference_counts[0] == reference_counts[1]
    assert encoded_df.columns == [*df.columns, "a_code", "b_code", "c_code", "d_code"]
    assert to_sorted_rows(encoded_df) == [
        ("x", 71.5, "x", "y", "x", 0.5, 0.5, 0.0, 0.5)
    ]
