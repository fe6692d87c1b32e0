"""File listing and small text file I/O on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the session's Hadoop FileSystem API that accepts string paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop_class("Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._locate(path)[1].toString()

    def any_match(self, pattern: str) -> bool:
        """Return whether any file or folder matches a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def file_names(self, folder: str) -> list[str]:
        """Return the sorted names of the files in a folder (non-recursive)."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def folder_names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's immediate subfolders."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str, *, replace: bool) -> None:
        """Write UTF-8 text to a temp file and rename it, so readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        if not replace and fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._hadoop_class("FileContext").getFileContext(
            fs.getUri(), self._settings
        )
        context.rename(temp_path, hadoop_path, options)

    def copy(self, source: str, target: str) -> None:
        """Copy a file within or across file systems. The target must not already exist."""
        copy_args = (*self._locate(source), *self._locate(target))
        self._hadoop_class("FileUtil").copy(*copy_args, False, False, self._settings)

    def make_application_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        return fs, fs.makeQualified(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
