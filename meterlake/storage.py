"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem that Spark resolves for a path, so every scheme and credential
configured on the session works here too.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Error messages that object stores return for a prefix with no objects.
_NOT_FOUND_PATTERN = re.compile(
    r"^java\.io\.FileNotFoundException|NoSuchKey|Status Code: 404"
)
_BAD_REQUEST_PATTERN = re.compile(r"BadRequest|Status Code: 400")


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _to_scala_seq(spark: SparkSession, array):
    return _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(array)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(directory: str, name: str) -> str:
    """Return the path of ``name`` inside ``directory``."""
    return f"{directory.rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def byte_count(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def _call_or_none_if_missing(
    spark: SparkSession, path: str, operation: Callable[[Any, Any], Any]
) -> Any:
    """Run a file system operation, returning None if it fails because the path is missing.

    A bad request error counts as missing only if the parent directory does not list the path.
    Wrongly treating a table as missing would overwrite its date partitions.
    """
    file_system, hadoop_path = _resolve(spark, path)
    try:
        return operation(file_system, hadoop_path)
    except Py4JJavaError as error:
        message = error.java_exception.toString()
        parent = hadoop_path.getParent()
        if _NOT_FOUND_PATTERN.search(message):
            return None
        if (
            _BAD_REQUEST_PATTERN.search(message)
            and parent
            and hadoop_path.getName() not in list_children(spark, parent.toString())
        ):
            return None
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    return bool(
        _call_or_none_if_missing(
            spark,
            path,
            lambda file_system, hadoop_path: file_system.exists(hadoop_path),
        )
    )


def list_children(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return the sorted child names that start with ``prefix``, or [] if ``directory`` is missing."""
    if not exists(spark, directory):
        return []
    statuses = _call_or_none_if_missing(
        spark,
        directory,
        lambda file_system, hadoop_path: file_system.listStatus(hadoop_path),
    )
    if not statuses:
        return []
    # Fetch all paths as a single string, since each Py4J call is a round trip to the JVM.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    names = (
        path.rpartition("/")[2]
        for path in _to_scala_seq(spark, paths).mkString("\0").split("\0")
    )
    return sorted(name for name in names if name.startswith(prefix))


def list_visible_children(spark: SparkSession, directory: str) -> list[str]:
    """Like :func:`list_children`, but skip the hidden entries that Spark's readers ignore."""
    return [
        name
        for name in list_children(spark, directory)
        if not name.startswith(("_", "."))
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if the path already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a staged file or directory to its final path, failing if that path already exists."""
    file_system, hadoop_path = _resolve(spark, target)
    file_system.mkdirs(hadoop_path.getParent())
    if exists(spark, target) or not file_system.rename(
        _resolve(spark, source)[1], hadoop_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Like :func:`move`, but for each non-hidden file in a staging directory."""
    file_system, target_dir = _resolve(spark, target)
    staging_dir = _resolve(spark, source)[1]
    file_system.mkdirs(target_dir)
    for name in list_visible_children(spark, source):
        target_file = target_dir.suffix(f"/{name}")
        if file_system.exists(target_file) or not file_system.rename(
            staging_dir.suffix(f"/{name}"), target_file
        ):
            raise OSError(f"Could not move {name} from {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    if not exists(spark, path):
        return None
    with ReadableFile(spark, path) as file:
        return file.read().decode()


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``path`` of every non-hidden file in ``paths``, searching directories recursively.

    A scan would skip zero-byte files, so the list is taken from Spark's file index, inside the JVM.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    input_files = _to_scala_seq(spark, files_df._jdf.inputFiles())
    uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    decoded = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    return DataFrame(uris.toDF(), spark).select(
        F.regexp_replace(decoded, "^(\\w+):///", "$1:/").alias("path")
    )


class ReadableFile(io.RawIOBase):
    """A read-only, random-access file backed by the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._file_system, self._location = _resolve(spark, path)
        self._size = byte_count(spark, path)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def read(self, size: int = -1) -> bytes:
        remaining = self._size - self._position
        if remaining <= 0:
            return b""
        stream = self._file_system.open(self._location)
        try:
            stream.seek(self._position)
            content = bytes(
                stream.readNBytes(remaining if size < 0 else min(size, remaining))
            )
        finally:
            stream.close()
        self._position += len(content)
        return content


class ScratchFolder:
    """A uniquely named temporary directory created by the current run.

    The library deletes nothing else, so a path supplied by a caller, the configuration or the
    data can never be deleted by mistake.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self._name = f"{prefix}{uuid.uuid4().hex}"
        self._path = join(parent, self._name)
        file_system, hadoop_path = _resolve(spark, self._path)
        file_system.mkdirs(hadoop_path)

    @property
    def name(self) -> str:
        """The directory's base name."""
        return self._name

    @property
    def path(self) -> str:
        """The directory's full path."""
        return self._path

    def hand_over(self, child: str, destination: ScratchFolder) -> None:
        """Move one entry of this directory into ``destination``."""
        move(self._spark, join(self._path, child), join(destination.path, child))

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, hadoop_path = _resolve(self._spark, self._path)
        file_system.delete(hadoop_path, True)
