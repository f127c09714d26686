"""Utilities for small files and directories on any file system Spark is configured for."""

import json
import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem API for local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession):
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8", "replace")
        finally:
            stream.close()

    def read_json(self, path: str):
        return json.loads(self.read_text(path))

    def write_json(self, path: str, document, indent: int | None = 2) -> None:
        """Write the document as JSON, overwriting any existing file."""
        content = json.dumps(document, ensure_ascii=False, indent=indent).encode(
            "utf-8"
        )
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_json(self, path: str, document) -> None:
        """Atomically create a single-line JSON file, failing if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        self.write_json(temp_path, document, indent=None)
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(temp_path), hadoop_path
        ):
            raise FileExistsError(f"{path} was published by another writer")

    def new_folder(self, parent_dir: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory under ``parent_dir``."""
        path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        return OwnFolder(path, fs, hadoop_path)

    def move_data_files(
        self, staging_dir: "OwnFolder", subdir: str, target_dir: str
    ) -> None:
        """Move data files from a staging subdirectory to ``target_dir`` on the same file system."""
        fs, source_path = self._resolve(f"{staging_dir.path}/{subdir}")
        for status in fs.listStatus(source_path):
            file_path = status.getPath()
            if file_path.getName().startswith(("_", ".")):
                continue
            if not fs.rename(
                file_path, self._path_class(f"{target_dir}/{file_path.getName()}")
            ):
                raise OSError(
                    f"{file_path.toString()} could not be moved to {target_dir}"
                )

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class OwnFolder:
    """Handle to a directory created by this process. Only these directories can be deleted."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self.name = path.rpartition("/")[2]
        self._system = fs
        self._location = hadoop_path

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


class Journal:
    """Append-only log of versioned JSON entries, where the latest holds the current state.

    Data is written before the entry that references it, so a writer that fails midway leaves no
    changes visible to readers.
    """

    def __init__(self, fs: Files, folder: str):
        self._files = fs
        self._folder = folder
        self._known = 0

    def latest(self) -> dict | None:
        """Return the latest entry with its version in ``number``, or None if the log is empty."""
        version = self._newest_number()
        return (
            self._files.read_json(self._entry(version)) | {"number": version}
            if version
            else None
        )

    def append(self, entry: dict, after: int | None = None) -> None:
        """Commit a new entry. If ``after`` is given, fail if that version has been superseded."""
        version = self._newest_number() if after is None else after
        self._files.publish_json(self._entry(version + 1), entry)

    def _newest_number(self) -> int:
        """Return the latest version.

        Versions are contiguous, so exponential search finds it without listing the directory.
        """
        version, stride = self._known, 1
        while stride:
            if self._files.exists(self._entry(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._known = version
        return version

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
