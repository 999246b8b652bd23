"""File operations not provided by Spark's writers, for any Hadoop-compatible file system."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path, then rename it. The target must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def names_in(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted entry names matching a regex, or an empty list if the directory is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(re.findall(rf"/({pattern})(?=,|}}$)", listing))


class UniqueDirectory:
    """A directory with a unique random name, so it contains only this run's output."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
