"""Path utilities backed by the same Hadoop FileSystem that Spark uses."""

import hashlib

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def claim(spark: SparkSession, folder: str, token: str) -> bool:
    """Atomically create ``folder`` with an empty marker file named ``token``. Exactly one competing caller gets True.

    The folder is staged under a temporary name and then renamed. If it already exists, the staging folder is moved
    inside it, which is harmless. Requires atomic directory renames, as on HDFS and POSIX file systems.
    """
    file_system, staging_path = _get_filesystem_and_path(spark, f"{folder}-{token}")
    file_system.create(
        _get_filesystem_and_path(spark, f"{folder}-{token}/{token}")[1]
    ).close()
    if not file_system.rename(
        staging_path, _get_filesystem_and_path(spark, folder)[1]
    ) and not exists(spark, folder):
        raise OSError(f"Could not make {folder}")
    return exists(spark, f"{folder}/{token}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return _extract_relative_paths(spark, file_system.listStatus(hadoop_path), 1)


def list_paths_at_depth(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Return the sorted relative paths of entries exactly ``depth`` levels below the folder."""
    file_system, pattern = _get_filesystem_and_path(spark, folder + "/*" * depth)
    return _extract_relative_paths(spark, file_system.globStatus(pattern), depth)


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of Spark output files in the folder from ``old`` to ``new`` to match their format."""
    for name in child_names(spark, folder):
        if name.endswith(old):
            file_system, hadoop_path = _get_filesystem_and_path(
                spark, f"{folder}/{name}"
            )
            if not file_system.rename(
                hadoop_path,
                _get_filesystem_and_path(
                    spark, f"{folder}/{name.removesuffix(old)}{new}"
                )[1],
            ):
                raise OSError(f"Could not rename {folder}/{name}")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, including scheme and host."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def fingerprint_paths(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the paths and their sizes, file counts and modification times."""
    path_stats = []
    for path in paths:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        summary = file_system.getContentSummary(hadoop_path)
        modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
        path_stats.append(
            (path, summary.getLength(), summary.getFileCount(), modified_at)
        )
    return hashlib.sha256(repr(path_stats).encode()).hexdigest()[:16]


def _extract_relative_paths(
    spark: SparkSession, statuses: object, depth: int
) -> list[str]:
    """Return sorted relative paths, fetched as one string because per-entry JVM calls are slow for large folders."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined.split("\0") if path
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
