"""Directory listing and small metadata file I/O on any file system that Spark can write to."""

import re
import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

# A local rename overwrites its target, so check-then-rename must be atomic across threads.
_NAME_RESERVATION_LOCK = threading.Lock()


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", text)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._fs.listStatus(self._path(directory))
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def partitions(self, directory: str, partition_cols: Iterable[str]) -> list[str]:
        """List the leaf partition paths of a ``directory`` partitioned by ``partition_cols``."""
        pattern = escape_glob(directory) + "".join(
            f"/{column}=*" for column in partition_cols
        )
        statuses = self._fs.globStatus(self._path(pattern))
        return sorted(
            statuses[index].getPath().toString() for index in range(len(statuses))
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if ``path`` already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".pending-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _NAME_RESERVATION_LOCK:
            renamed = not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )
        if not renamed:
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def remove(self, directory: str) -> None:
        """Recursively delete ``directory``, which must have been created by this run."""
        self._fs.delete(self._path(directory), True)

    def remove_on_exit(self, directory: str) -> None:
        """Delete ``directory`` on application exit. It must have been created by this run."""
        self._fs.deleteOnExit(self._path(directory))
