"""Helpers for shared cluster storage and small-file I/O on any Hadoop file system."""

import json
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    This is the session's checkpoint directory. It must be configured except in local mode, which
    falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="formsift-"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, prefix: str, output_dir: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Files:
    """Minimal wrapper around the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop
        self._conf = sc._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def _java_array(self, java_class, values: Sequence):
        array = self._gateway.new_array(java_class, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array

    def exists(self, pattern: str) -> bool:
        """Return whether a path exists or a glob has any matches."""
        fs, path = self._locate(pattern)
        return bool(fs.globStatus(path))

    def is_file(self, location: str) -> bool:
        """Return whether a path exists and is a file."""
        fs, path = self._locate(location)
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob, fetched from the JVM as a single string."""
        fs, path = self._locate(pattern)
        matches = self._hadoop.fs.FileUtil.stat2Paths(fs.globStatus(path))
        if not matches:
            return []
        # Py4J can't pass a Path[] where Java expects an Object[].
        java = self._gateway.jvm.java
        object_array = self._gateway.new_array(java.lang.Object, len(matches))
        java.lang.System.arraycopy(matches, 0, object_array, 0, len(matches))
        path_list = java.util.Arrays.asList(object_array)
        return sorted(self._hadoop.util.StringUtils.join("\n", path_list).split("\n"))

    def size(self, location: str) -> int:
        """Return the total size of a file or folder in bytes."""
        fs, path = self._locate(location)
        return fs.getContentSummary(path).getLength()

    def version(self, location: str) -> str:
        """Return a fingerprint that changes when a path is rewritten or has data added or removed."""
        fs, path = self._locate(location)
        status = fs.getFileStatus(path)
        summary = fs.getContentSummary(path)
        fingerprint = (
            status.getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )
        return f"{status.getPath().toString()} {fingerprint}"

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._locate(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, location: str, text: str) -> None:
        """Write a small UTF-8 file."""
        fs, path = self._locate(location)
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())

    def read_json(self, location: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text(location))

    def write_json(self, location: str, value: Any) -> None:
        """Write a small JSON file atomically."""
        temp_path = f"{location}.{uuid.uuid4().hex}"
        self.write_text(temp_path, json.dumps(value, ensure_ascii=False, indent=1))
        self.publish(temp_path, location)

    def local_path(self, location: str) -> str | None:
        """Return the OS path for a location, or None if it isn't on the local file system."""
        fs, path = self._locate(location)
        uri = fs.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def can_relink(self, location: str) -> bool:
        """Return whether the file system supports concat without copying data, as HDFS does."""
        fs, path = self._locate(location)
        return fs.hasPathCapability(path, "fs.capability.paths.concat")

    def relink(self, target: str, sources: Sequence[str]) -> None:
        """Concatenate non-empty files onto `target` in the same folder by moving their blocks."""
        fs, path = self._locate(target)
        if sources:
            fs.concat(
                path, self._java_array(self._path, list(map(self._path, sources)))
            )

    def publish(self, source: str, target: str) -> None:
        """Atomically rename `source` to `target`, overwriting any existing file."""
        fs, path = self._locate(target)
        rename = self._hadoop.fs.Options.Rename
        context = self._hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf)
        context.rename(
            self._path(source), path, self._java_array(rename, [rename.OVERWRITE])
        )

    def staging_folder_beside(self, location: str) -> "StagingFolder":
        """Return a new hidden staging folder next to `location`, on the same file system."""
        fs, path = self._locate(location)
        parent = fs.makeQualified(path).getParent()
        return StagingFolder(fs, self._path(parent, f"_staging-{uuid.uuid4().hex}"))


class StagingFolder:
    """Context manager that creates a uniquely named folder and deletes it on exit."""

    def __init__(self, fs, path):
        self._system = fs
        self._folder = path

    def __enter__(self) -> str:
        self._system.mkdirs(self._folder)
        return self._folder.toString()

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._folder, True)
