"""Path operations for any file system Spark is configured to use: local, HDFS or object storage."""

from contextlib import closing
from copy import copy
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A fully qualified path with file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._system.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "StoragePath":
        child_path = copy(self)
        vars(child_path).pop("_path", None)
        child_path._text = f"{self._text.removesuffix('/')}/{child}"
        return child_path

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """List the names in this folder, skipping those Spark ignores (starting with "_" or ".")."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM: one Py4J call per entry is much slower than the listing itself.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        names = f",{listing}".split(f",{self / ''}")
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file."""
        self.write_bytes(b"")

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this path. Intended for small files."""
        with closing(self._system.create(self._path)) as stream:
            stream.write(content)

    def read_text(self) -> str:
        """Read a small UTF-8 file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def remove(self) -> None:
        """Recursively delete this path. Intended for files and folders the caller just created."""
        self._system.delete(self._path, True)

    @cached_property
    def _path(self):
        return self._new_path(self._text)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
