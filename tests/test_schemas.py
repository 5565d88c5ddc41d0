import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from cohortcast.schemas import GRADE_4, GRADE_6, LABEL, PASS_MARK, TABLE_SCHEMAS
from tests.support.session import sample_tables_dir


@pytest.mark.parametrize("name", TABLE_SCHEMAS)
def test_declared_schema_matches_sample_table(name):
    assert TABLE_SCHEMAS[name] == from_arrow_schema(
        pq.read_table(f"{sample_tables_dir('sf0.001')}/{name}.parquet").schema
    )


@pytest.mark.parametrize(
    "subject, n_flags, n_measures",
    [(GRADE_4, 3, 19), (GRADE_6, 24, 128)],
    ids=["4", "6"],
)
def test_features_have_no_target_leakage(subject, n_flags, n_measures):
    assert (len(subject.flags), len(subject.measures)) == (n_flags, n_measures)
    assert not {LABEL, PASS_MARK, subject.exam_mark} & set(subject.features)
    assert set(subject.writing_marks) <= set(subject.measures)
