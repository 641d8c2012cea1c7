"""Small file-system helpers over Hadoop's FileSystem API.

They work on any file system the cluster's Hadoop configuration knows
(HDFS, object stores, local files), through the session's JVM. They are
used only for metadata steps on small folders: listing, renaming a report
file, and removing folders the library created in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str, child: str | None = None):
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(path)
    return jvm.org.apache.hadoop.fs.Path(parent, child) if child else parent


def file_system(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path``."""
    hpath = hadoop_path(spark, path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def is_checksummed(fs) -> bool:
    """Whether ``fs`` keeps hidden checksum files beside data files."""
    jvm_class = fs.getClass()
    while jvm_class is not None:
        if jvm_class.getName() == "org.apache.hadoop.fs.ChecksumFileSystem":
            return True
        jvm_class = jvm_class.getSuperclass()
    return False


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = file_system(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, taking the place of a file of that name."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    fs, from_path = file_system(spark, source)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(from_path), fs.makeQualified(hadoop_path(spark, target)), options)


def move_into(spark: SparkSession, fs, path, folder: str) -> None:
    """Move a file or folder of ``fs`` into ``folder``, which may lie on another file system."""
    target_fs, target = file_system(spark, folder)
    target_fs.mkdirs(target)
    moved = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, path, target_fs, target, True, spark.sparkContext._jsc.hadoopConfiguration())
    if not moved:
        raise RuntimeError(f"could not move {path} to {folder}")
