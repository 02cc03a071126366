"""Files and folders on any file system that Spark reaches through Hadoop."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path and its file system."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def holds_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file, or a folder with any file in or below it, hidden ones included."""
    located, system = _located(spark, path)
    return system.exists(located) and system.listFiles(located, True).hasNext()


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that a pattern with ``*`` for parts of names matches."""
    located, system = _located(spark, pattern)
    return [found.getPath().toString() for found in system.globStatus(located) or () if found.isDirectory()]


def publish_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Give a finished folder its name in one step; fails where ``target`` holds anything."""
    jvm = spark.sparkContext._jvm
    source, system = _located(spark, staged)
    goal, _ = _located(spark, target)
    system.mkdirs(goal.getParent())
    option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(option, 1)
    # Only an empty folder can be in the way of a rename with this option.
    options[0] = option.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(system.makeQualified(source), system.makeQualified(goal), options)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run."""
    located, system = _located(spark, path)
    system.delete(located, True)
