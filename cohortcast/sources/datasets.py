"""Datasets partitioned by cohort, so that each cohort can be read and overwritten independently.

Each dataset is stored at ``<subject>/<stage>/<batch>/client=../year=../number=..``. Raw splits add a ``split=..``
subpartition. A cohort's prepared splits share files because a run reads them together; so do their labels.

A cohort's current dataset is in the latest complete batch containing its partition. The cohort columns are also
stored in the files, so codes cannot lose leading zeros to partition type inference. A dataset that becomes empty
still gets a partition, with one all-null placeholder row that the readers in this module skip.
"""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.operators.grouping import repartition_evenly
from cohortcast.operators.joins import join_on
from cohortcast.operators.lineage import materialize
from cohortcast.schemas import (
    COHORT_KEY,
    PREDICTION_FILE_SCHEMA,
    SUBJECTS,
    Cohort,
    Subject,
)
from cohortcast.sources import files
from cohortcast.sources.batches import BatchFolder
from cohortcast.sources.csv_files import CSV_OPTIONS, read_csv

# Pipeline stages of a cohort's data. Predictions are CSV because they go to end users; the rest are Parquet.
RAW = "raw"
CLEANED = "raw_remove_impute"
RAW_SPLITS = "raw_splits"
PREPARED = "prepared"
FAIRNESS = "prepared_fairness"
LABELS = "label"
PREDICTIONS = "prediction"

# This split's prepared dataset has a different schema from the others, so it is stored as a separate stage.
FAIRNESS_SPLIT = "subset_test_fairness"

_DATASET_NAME_PATTERN = re.compile(
    rf"([^_]+)_(.*)_([0-9]{{4}})_([012])_(?:({FAIRNESS_SPLIT}|(?:subset_)?(?:train|test))_)?([a-z_]+)",
    re.DOTALL,
)

# Client IDs matching this pattern are used as folder names directly. Others are hashed to make them path-safe.
_SAFE_ID_PATTERN = "[A-Za-z0-9-]{1,64}"

_HAS_CLIENT_ID = "id_client IS NOT NULL"


def in_cohort(cohort: Cohort | None) -> Column:
    """Build a predicate matching the cohort's rows, or all rows if ``cohort`` is None."""
    condition = F.lit(True)
    for column, value in zip(COHORT_KEY, cohort or ()):
        condition &= F.col(column) == value
    return condition


def client_folder(client: str) -> str:
    return (
        client
        if re.fullmatch(_SAFE_ID_PATTERN, client)
        else "_" + hashlib.sha256(client.encode()).hexdigest()
    )


class DatasetStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(
        self,
        df: DataFrame,
        subject: Subject,
        stage: str,
        key_columns: Sequence[str] = COHORT_KEY,
        overwrite_keys: DataFrame | None = None,
        is_gathered: bool = False,
        populated_keys: DataFrame | None = None,
    ) -> None:
        """Write ``df`` as one dataset per cohort, atomically replacing those cohorts' previous datasets.

        ``key_columns`` names the client, year and moment columns; any not in ``COHORT_KEY`` are dropped from the
        output. Cohorts in ``overwrite_keys`` are replaced even if they have no rows. If ``df`` has a ``split_name``,
        each split is a dataset. Set ``is_gathered`` after ``repartition_bounded`` to avoid another shuffle.
        If the keys present in ``df`` are known, pass them as ``populated_keys`` to avoid computing ``df`` twice.
        """
        client, year, moment = key_columns
        partition_columns = {
            "client": F.expr(
                rf"if({client} RLIKE r'^{_SAFE_ID_PATTERN}\z', {client}, '_' || sha2({client}, 256))"
            ),
            "year": F.col(year),
            "number": F.col(moment),
        }
        output_df = df.withColumns(partition_columns).drop(
            *(name for name in key_columns if name not in COHORT_KEY)
        )
        if overwrite_keys is not None:
            present_keys = (
                (df if populated_keys is None else populated_keys)
                .select(*key_columns)
                .distinct()
            )
            target_keys = overwrite_keys.select(*key_columns).distinct()
            empty_partitions = (
                join_on(target_keys, present_keys, key_columns, "left_anti")
                .withColumns(partition_columns)
                .select(*partition_columns)
            )
            output_df = output_df.unionByName(
                materialize(empty_partitions), allowMissingColumns=True
            )
        if stage == RAW_SPLITS and "split_name" in df.columns:
            partition_columns["split"] = F.coalesce("split_name", F.lit("none"))
            output_df = output_df.withColumn("split", partition_columns["split"])
        writer = (
            output_df
            if is_gathered
            else repartition_evenly(output_df, list(partition_columns))
        ).write.partitionBy(*partition_columns)
        path = self._batches(subject, stage).next_batch("datasets").path
        if stage == PREDICTIONS:
            writer.options(**CSV_OPTIONS).csv(path)
        else:
            writer.parquet(path)

    def read(
        self, subject: Subject, stage: str, cohort: Cohort, split: str | None = None
    ) -> DataFrame:
        """Read a cohort's current dataset, or one split of it, without listing or scanning other cohorts."""
        path = self.locate(subject, stage, cohort)
        if stage == PREDICTIONS:
            return read_csv(self.spark, path, PREDICTION_FILE_SCHEMA)
        if split and not files.exists(self.spark, f"{path}/split={split}"):
            cohort_df = self.read(subject, stage, cohort)
            splits_share_files = (
                stage != RAW_SPLITS and "split_name" in cohort_df.columns
            )
            return (
                cohort_df.filter(F.col("split_name") == split)
                if splits_share_files
                else cohort_df.limit(0)
            )
        df = self.spark.read.parquet(
            f"{path}/split={split}" if split else path, recursiveFileLookup=True
        )
        return df.filter(_HAS_CLIENT_ID)

    def fetch(self, name: str) -> DataFrame:
        """Read a dataset by name, such as ``ERE4P_048213_2021_0_raw`` or ``ERE4P_048213_2021_0_train_label``."""
        subjects_by_code = {subject.code: subject for subject in SUBJECTS}
        name_match = _DATASET_NAME_PATTERN.fullmatch(name)
        if not name_match or name_match[1] not in subjects_by_code:
            raise ValueError(f"{name} is not the name of a dataset")
        code, *cohort, split, stage = name_match.groups()
        if split and stage == RAW:
            stage = RAW_SPLITS
        elif split == FAIRNESS_SPLIT and stage == PREPARED:
            stage = FAIRNESS
        return self.read(subjects_by_code[code], stage, Cohort(*cohort), split)

    def exists(self, subject: Subject, stage: str) -> bool:
        return self._batches(subject, stage).newest() is not None

    def read_all(self, subject: Subject, stage: str, schema: StructType) -> DataFrame:
        """Read every cohort's current Parquet dataset for a stage, without listing or scanning superseded files."""
        batches, paths, seen_partitions = (
            list(self._batches(subject, stage).complete()),
            [],
            set(),
        )
        for batch in batches:
            partitions = set(
                files.list_paths_at_depth(self.spark, batch.path, len(COHORT_KEY))
                if len(batches) > 1
                else ()
            )
            paths += (
                [
                    f"{batch.path}/{partition}"
                    for partition in sorted(partitions - seen_partitions)
                ]
                if partitions & seen_partitions
                else [batch.path]
            )
            seen_partitions |= partitions
        return (
            self.spark.read.schema(schema)
            .parquet(*paths, recursiveFileLookup=True)
            .filter(_HAS_CLIENT_ID)
        )

    def read_last_written(
        self, subject: Subject, stage: str, schema: StructType
    ) -> DataFrame:
        """Read the Parquet datasets in a stage's latest batch, without listing older datasets."""
        path = self._batches(subject, stage).newest().path
        return (
            self.spark.read.schema(schema)
            .parquet(path, recursiveFileLookup=True)
            .filter(_HAS_CLIENT_ID)
        )

    def locate(self, subject: Subject, stage: str, cohort: Cohort) -> str:
        """Return the partition path of a cohort's current dataset."""
        client, year, moment = cohort
        for batch in self._batches(subject, stage).complete():
            path = f"{batch.path}/client={client_folder(client)}/year={year}/number={moment}"
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"There is no {subject.code} {stage} dataset for {cohort} in {self.root}"
        )

    def _batches(self, subject: Subject, stage: str) -> BatchFolder:
        return BatchFolder(self.spark, f"{self.root}/{subject.code}/{stage}")
