"""File listing and small metadata file I/O on any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

ESTIMATED_GZIP_RATIO = 4


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def resolve_named_folder(parent: str, name: str) -> str:
    """Return the folder for a table or output. The name must be a simple identifier to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits and underscores."
        )
    return f"{parent}/{name}"


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder. ``uri`` is its path as Spark reports it in ``_metadata.file_path``."""

    name: str
    path: str
    uri: str
    size: int
    is_folder: bool


class Storage:
    """Wrapper around the session's Hadoop file systems. The data itself is only read and written by Spark jobs."""

    def __init__(self, spark: SparkSession):
        hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = hadoop.fs.Path
        self._codec_factory_class = hadoop.io.compress.CompressionCodecFactory

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _describe(self, status) -> FileEntry:
        path = status.getPath().toString()
        uri = self._path_class(path).toUri().toString()
        return FileEntry(
            path.rpartition("/")[2], path, uri, status.getLen(), status.isDirectory()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme. The path does not need to exist."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def entry(self, path: str) -> FileEntry:
        """Return metadata for a file or folder, raising ``FileNotFoundError`` if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        return self._describe(fs.getFileStatus(hadoop_path))

    def list(self, folder: str) -> list[FileEntry]:
        """List a folder's entries sorted by name, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entries = [self._describe(status) for status in fs.listStatus(hadoop_path)]
        visible_entries = [
            entry for entry in entries if not entry.name.startswith(("_", "."))
        ]
        return sorted(visible_entries, key=lambda entry: entry.name)

    def names(self, folder: str) -> Sequence[str]:
        """Like :meth:`list`, but return only the entry names."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = [
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        ]
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or folder. The destination must not already exist."""
        fs, hadoop_path = self._locate(path)
        if self.exists(new_path) or not fs.rename(
            hadoop_path, self._path_class(new_path)
        ):
            raise OSError(f"Cannot move {path} to {new_path}.")

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Only use this on paths written by the running job."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(text.encode())

    def first_line(self, path: str) -> str:
        """Read the text up to the first line feed, detecting compression from the file extension."""
        fs, hadoop_path = self._locate(path)
        codec = self._codec_factory_class(self._settings).getCodec(hadoop_path)
        buffer = b""
        try:
            with closing(fs.open(hadoop_path)) as raw_stream:
                with closing(
                    raw_stream if codec is None else codec.createInputStream(raw_stream)
                ) as stream:
                    while b"\n" not in buffer and (
                        chunk := stream.readNBytes(max(len(buffer), 1024))
                    ):
                        buffer += chunk
        except Py4JJavaError as error:
            raise OSError(
                f"Cannot read {path}: {error.java_exception.getMessage()}"
            ) from error
        return buffer.partition(b"\n")[0].decode("utf-8-sig", errors="replace")

    def text_size(self, file: FileEntry) -> int:
        """Estimate the uncompressed size in bytes of a plain or gzip file.

        The gzip trailer stores the size modulo 2 ** 32, so a typical CSV compression ratio provides a lower bound.
        """
        if not file.name.endswith(".gz") or file.size < 4:
            return file.size
        fs, hadoop_path = self._locate(file.path)
        with closing(fs.open(hadoop_path)) as stream:
            stream.seek(file.size - 4)
            return max(
                int.from_bytes(stream.readNBytes(4), "little"),
                ESTIMATED_GZIP_RATIO * file.size,
            )
