"""Join scores to pupils without a shuffle, using copies of both tables bucketed by row key.

Extracts change rarely and scores change often. Each copy is rebuilt only when its source changes, so only the scores
are shuffled after a release, and further analyses between releases shuffle neither side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.grouping import get_latest_records
from cohortcast.operators.matching import BUCKET_KEY, bucket_key
from cohortcast.schemas import PROBABILITY, SCORE_KEY, SUBJECT_ROW_KEY
from cohortcast.settings import SHUFFLE_PARTITIONS
from cohortcast.sources.buckets import BucketedTable
from cohortcast.sources.current import (
    extracts_fingerprint,
    read_all_pupils,
    read_scores,
    scores_fingerprint,
)
from cohortcast.sources.workspace import Workspace


def pair_scores_with_pupils(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each pupil row's latest score of each type to its label, marks and flags, for ad hoc analysis.

    ``has_pupil`` is false for scores with no matching pupil row. The bucket count equals the shuffle partition count.
    """
    workspace = Workspace.open(spark, work_dir)

    def read_latest_scores() -> DataFrame:
        latest = get_latest_records(
            read_scores(spark, tables_dir, workspace.root),
            SCORE_KEY,
            ["scored_at", "score_id"],
        )
        return latest.select(bucket_key(), *SCORE_KEY, "score_id", PROBABILITY)

    pupils = read_bucketed_pupils(spark, tables_dir, workspace.root).drop(
        *SUBJECT_ROW_KEY
    )
    scores = _get_bucketed_table(workspace, "scores").version(
        scores_fingerprint(workspace, tables_dir), read_latest_scores
    )
    joined = scores.join(
        pupils.withColumn("has_pupil", F.lit(True)).hint("merge"), BUCKET_KEY, "left"
    )
    return joined.drop(BUCKET_KEY).fillna({"has_pupil": False})


def read_bucketed_pupils(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read a deduplicated, bucketed copy of ``read_all_pupils`` that ``with_pupil_rows`` does not need to shuffle."""
    workspace = Workspace.open(spark, work_dir)

    def read_distinct_pupils() -> DataFrame:
        return (
            read_all_pupils(spark, tables_dir, workspace.root)
            .select("*", bucket_key())
            .dropDuplicates([BUCKET_KEY])
        )

    return _get_bucketed_table(workspace, "pupils").version(
        extracts_fingerprint(workspace, tables_dir), read_distinct_pupils
    )


def _get_bucketed_table(workspace: Workspace, table_name: str) -> BucketedTable:
    spark = workspace.spark
    return BucketedTable(
        spark,
        f"{workspace.root}/bucketed/{table_name}",
        BUCKET_KEY,
        SHUFFLE_PARTITIONS.of(spark),
    )
