"""Registry of named datasets with immutable, numbered versions."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import (
    repartition_evenly,
    get_latest_records,
    add_row_number,
)
from cohortcast.operators.joins import join_on, lookup_join
from cohortcast.operators.lineage import materialize, materialize_measuring
from cohortcast.sources.batches import BatchTable

DELIVERY_KEY = ("file_path", "delivery_id")
VERSION_KEY = ("dataset_name", "version_no")

_VERSION_FOLDER_SQL = "md5(dataset_name) || '-' || version_no"


class DatasetRegistry:
    """A catalogue of dataset versions, each created from one delivery and stored in its own folder.

    Data is written before the catalogue entry, so readers never see a partially written version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._catalogue = BatchTable(spark, f"{root}/catalogue")
        self._contents = BatchTable(spark, f"{root}/contents")

    def exists(self) -> bool:
        return self._catalogue.exists()

    def register(
        self, deliveries: DataFrame, contents: DataFrame, size_expr: str = "0"
    ) -> None:
        """Register a new version for each delivery not yet in the catalogue, in ``delivery_id`` order.

        ``deliveries`` has one row per ``file_path`` and ``delivery_id``, with its ``dataset_name`` and any other
        metadata to store in the catalogue. ``contents`` holds the rows of those deliveries. A delivery that arrives
        incrementally gets another version whenever the value of ``size_expr`` increases.
        """
        pending = deliveries.withColumn("last_version", F.lit(0))
        if self.exists():
            registered = (
                self._catalogue.read()
                .groupBy(*DELIVERY_KEY)
                .agg(*aliased_exprs(known=f"max({size_expr})"))
            )
            changed = join_on(deliveries, registered, DELIVERY_KEY, "left").filter(
                f"known IS NULL OR {size_expr} > known"
            )
            pending = lookup_join(
                changed.drop("known"), self._last_versions(), ["dataset_name"]
            ).fillna({"last_version": 0})
        pending, metrics = materialize_measuring(pending, n_new="count(*)")
        if self.exists() and not metrics["n_new"]:
            return
        numbered = add_row_number(
            pending, ["dataset_name"], ["delivery_id", "file_path"], "version_no"
        )
        versions = materialize(
            numbered.withColumn("version_no", F.expr("int(last_version + version_no)"))
        )
        rows = lookup_join(
            contents,
            versions.select(
                *DELIVERY_KEY, *VERSION_KEY, *aliased_exprs(folder=_VERSION_FOLDER_SQL)
            ),
            DELIVERY_KEY,
            "inner",
        )
        self._contents.append(
            repartition_evenly(rows, ["folder"]), subfolder_by="folder"
        )
        batch_number = F.lit(self._contents.batches.newest().number)
        self._catalogue.append(
            versions.drop("last_version").withColumn("stored_in", batch_number)
        )

    def versions(self) -> DataFrame:
        return self._catalogue.read()

    def current_versions(self) -> DataFrame:
        """Return the version created by the latest delivery of each file path."""
        return get_latest_records(
            self.versions(), ["file_path"], ["delivery_id", "version_no"]
        )

    def catalogue(self) -> DataFrame:
        """Return one row per version, with ``is_latest`` flagging the version of each dataset's latest delivery."""
        latest = get_latest_records(
            self.versions(), ["dataset_name"], ["delivery_id", "version_no"]
        )
        flagged = lookup_join(
            self.versions(),
            latest.select(*VERSION_KEY, *aliased_exprs(is_latest="true")),
            VERSION_KEY,
        )
        return flagged.fillna({"is_latest": False})

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read one version of a dataset. Defaults to the highest ``delivery_id``, regardless of arrival order."""
        versions = self.versions().filter(F.col("dataset_name") == name)
        if version is not None:
            versions = versions.filter(F.col("version_no") == version)
        if versions.isEmpty():
            raise LookupError(f"Dataset {name} has no version {version or 'at all'}")
        latest = get_latest_records(
            versions, ["dataset_name"], ["delivery_id", "version_no"]
        )
        return self.read_versions(latest).drop(*DELIVERY_KEY, *VERSION_KEY)

    def read_versions(self, versions: DataFrame) -> DataFrame:
        """Read the rows of the given versions with their delivery and version keys, scanning no other files.

        Only the folder names are collected to the driver, which has to hold them anyway to plan the scan.
        """
        folders_by_batch = defaultdict(list)
        for batch_number, folder in versions.selectExpr(
            "stored_in", _VERSION_FOLDER_SQL
        ).collect():
            folders_by_batch[
                self._contents.batches.locate(batch_number, "rows")
            ].append(folder)
        return self._contents.read_subfolders_of(folders_by_batch).drop("folder")

    def _last_versions(self) -> DataFrame:
        return (
            self.versions()
            .groupBy("dataset_name")
            .agg(F.max("version_no").alias("last_version"))
        )
