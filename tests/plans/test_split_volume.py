from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from cohortcast.plans import preparation
from tests.support.tables import append_file, make_cohort_rows


def test_rows_are_shuffled_once_before_exploding_into_splits(
    spark, tables, work, capsys
):
    append_file(tables, "pupils_g4", make_cohort_rows("007"))
    append_file(tables, "pupils_g6", [])
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        assert preparation.split_cohort_datasets(spark, tables, work).count() == 50
    (writer,) = (
        call.args[0]
        for call in parquet_spy.call_args_list
        if "/ERE4P/raw_splits/" in call.args[1]
    )
    writer._df.explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" not in plan and plan.count("hashpartitioning") == 1
    assert plan.index("Generate") < plan.index("hashpartitioning")
