"""File access from Python tasks, where Spark's Hadoop file systems are unavailable."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps each Arrow S3 option to the Hadoop config key it is read from.
_S3_SETTINGS = {
    "access_key": "spark.hadoop.fs.s3a.access.key",
    "secret_key": "spark.hadoop.fs.s3a.secret.key",
    "endpoint_override": "spark.hadoop.fs.s3a.endpoint",
    "region": "spark.hadoop.fs.s3a.endpoint.region",
}


@dataclass
class TaskFileSystem:
    """Opens fully qualified Hadoop paths through Arrow, with the session's S3 settings."""

    s3_options: dict[str, str]

    @classmethod
    def of(cls, spark: SparkSession) -> TaskFileSystem:
        """Create a serializable instance from the session's configuration, for use on executors."""
        options = {
            option: spark.conf.get(key, None) for option, key in _S3_SETTINGS.items()
        }
        return cls({option: value for option, value in options.items() if value})

    def can_reach(self, path: str) -> bool:
        """Return whether Arrow supports an existing path's file system and is allowed to access it."""
        try:
            file_system, fs_path = self._locate(path)
            return file_system.get_file_info(fs_path).type != fs.FileType.NotFound
        except (pa.ArrowException, OSError):
            return False

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, fs_path = self._locate(path)
        return file_system.open_input_file(fs_path)

    def create(self, path: str) -> pa.NativeFile:
        """Create a file for sequential writes."""
        file_system, fs_path = self._locate(path)
        file_system.create_dir(posixpath.dirname(fs_path))
        return file_system.open_output_stream(fs_path, compression=None)

    @cached_property
    def _s3(self) -> fs.FileSystem:
        return fs.S3FileSystem(**self.s3_options)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = path.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), rest
        if scheme in ("s3", "s3a"):
            return self._s3, rest.lstrip("/")
        return fs.FileSystem.from_uri(path)
