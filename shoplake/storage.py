"""File and directory operations for any Hadoop-compatible file system (local, HDFS, S3A, etc.)."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# The private-use character that file servers commonly store in place of a colon.
ESCAPED_COLON = "\uf03a"


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters, which Spark's readers would otherwise expand."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def escape_file_name(name: str) -> str:
    """Escape colons, which Hadoop does not allow in file names."""
    return name.replace(":", ESCAPED_COLON)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files with this name, even when given the path explicitly."""
    return name.startswith(("_", "."))


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes, or (0, 0) if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file, or a directory of part files, into a `value` column.

    Spark skips hidden files, so they are read in place through a ViewFs mount that exposes them under another name.
    """
    if not (is_hidden(path.rpartition("/")[2]) and is_file(spark, path)):
        return spark.read.text(escape_glob(path))
    fs, hadoop_path = _get_fs_and_path(spark, path)
    mount = uuid.uuid4().hex
    target = fs.makeQualified(hadoop_path).toUri().toString()
    return spark.read.option(f"fs.viewfs.mounttable.{mount}.link./file", target).text(
        f"viewfs://{mount}/file"
    )


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty line of a file, or of a directory's part files in name order, and stop reading."""
    if not is_file(spark, path):
        part_files = [
            f"{path}/{name}" for name in list_folder(spark, path) if not is_hidden(name)
        ]
        return next(
            filter(None, (first_line(spark, part_file) for part_file in part_files)),
            None,
        )
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        line = (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")
        return line or next(filter(None, iter(reader.readLine, None)), None)
    finally:
        reader.close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line to a file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # A table may have thousands of partitions, so join the paths in the JVM to avoid one Py4J call per path.
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(children).mkString("\0")
    )
    return sorted(
        child.rpartition("/")[2] for child in joined_paths.split("\0") if child
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}")


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename `source` to `destination`, which must not already exist."""
    fs, target = _get_fs_and_path(spark, destination)
    if fs.exists(target):
        raise FileExistsError(destination)
    fs.mkdirs(target.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target):
        raise OSError(f"Cannot move {source} to {destination}")


class ManagedFolder:
    """A directory created by the current run. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)
