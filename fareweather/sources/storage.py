"""File and folder operations for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_HIDDEN = ("_", ".")
_RENAMES_IN_ONE_STEP = ("file", "hdfs", "viewfs")

# Match Spark's encoding of partition values in folder names.
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_IN_PARTITION_VALUE = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def partition_folder(folder: str, column: str, value: object) -> str:
    """Return the partition path that ``partitionBy(column)`` writes for ``value``."""
    escaped = _ESCAPED_IN_PARTITION_VALUE.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{folder}/{column}={escaped or _EMPTY_PARTITION_VALUE}"


class Entry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    path: str
    size: int
    modified_at: int


class Storage:
    """Hadoop FileSystem wrapper that uses a Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_complete(self, path: str) -> bool:
        """Return whether a path is a regular file or a folder with a ``_SUCCESS`` marker."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path) or self.exists(f"{path}/{SUCCESS_MARKER}")

    def entries(self, folder: str) -> list[Entry]:
        """Return non-hidden entries sorted by name, or an empty list if the folder is missing."""
        return sorted(self._visible_entries(folder))

    def is_empty(self, path: str) -> bool:
        """Return whether a path has no entries visible to Spark."""
        return next(self._visible_entries(path), None) is None

    def _visible_entries(self, folder: str) -> Iterator[Entry]:
        fs, hadoop_path = self._locate(folder)
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if not name.startswith(_HIDDEN):
                yield Entry(name, path, status.getLen(), status.getModificationTime())

    def names(self, folder: str, hidden: bool = False) -> list[str]:
        """List the entry names visible to Spark, or only the hidden ones if ``hidden`` is set."""
        fs, hadoop_path = self._locate(folder)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(_HIDDEN) == hidden)

    def partition_folders(self, folder: str) -> dict[str, str]:
        """Map each partition value to its Hive-style ``column=value`` subfolder."""
        folders = {}
        for name in self.names(folder):
            if escaped := name.partition("=")[2]:
                value = "" if escaped == _EMPTY_PARTITION_VALUE else unquote(escaped)
                folders[value] = f"{folder}/{name}"
        return folders

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, content: str) -> None:
        """Write a small text file, atomically replacing any existing version."""
        with self.temporary_path(path.rpartition("/")[0]) as temp_path:
            fs, hadoop_path = self._locate(temp_path)
            with closing(fs.create(hadoop_path)) as stream:
                stream.write(content.encode())
            self.publish_file(temp_path, path)

    def make_folder(self, folder: str) -> None:
        """Create a folder and any missing parents."""
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def touch(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        fs, hadoop_path = self._locate(path)
        fs.createNewFile(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to ``target``, which must not exist."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path) or not fs.rename(
            self._path_class(source), target_path
        ):
            raise OSError(f"Could not move {source} to {target}")

    def publish_folder(self, source: str, target: str) -> None:
        """Move a folder to a new path, where ``_SUCCESS`` appears only once all files are moved."""
        fs, _ = self._locate(target)
        # Folder renames are not atomic on object stores, so there the marker must be written last.
        if fs.getScheme() in _RENAMES_IN_ONE_STEP:
            self.touch(f"{source}/{SUCCESS_MARKER}")
        self.move(source, target)
        self.touch(f"{target}/{SUCCESS_MARKER}")

    def publish_file(self, source: str, target: str) -> None:
        """Publish a completed file to ``target``, atomically replacing any existing version."""
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        fs, target_path = self._locate(target)
        source_path = self._path_class(source)
        if not fs.exists(target_path):
            self.move(source, target)
        elif fs.getScheme() in _RENAMES_IN_ONE_STEP:
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            file_context = hadoop.FileContext.getFileContext(
                fs.getUri(), self._settings
            )
            file_context.rename(source_path, target_path, options)
        else:
            # Object stores lack atomic renames, but uploads are atomic, so copy instead.
            hadoop.FileUtil.copy(
                fs, source_path, fs, target_path, False, self._settings
            )

    @contextmanager
    def temporary_path(self, parent: str, name: str | None = None) -> Iterator[str]:
        """Yield an unused path under ``parent`` and delete it when the block succeeds.

        Without a ``name`` the path is hidden from Spark's readers. If the block raises, its files
        are kept for inspection or recovery.
        """
        path = f"{parent}/{name or f'_work-{uuid.uuid4().hex}'}"
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        yield path
        fs.delete(hadoop_path, True)
