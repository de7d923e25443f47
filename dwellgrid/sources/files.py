"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the file system scheme."""
        return (
            self._files.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def partitions(self, subfolder: str, column: str) -> dict[str, str]:
        """Map partition values to relative paths for a subfolder partitioned by ``column``."""
        statuses = self._files.listStatus(self._entry(subfolder))
        names = sorted(status.getPath().getName() for status in statuses)
        return {
            name.removeprefix(f"{column}="): f"{subfolder}/{name}"
            for name in names
            if name.startswith(f"{column}=")
        }

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths under this folder that match a glob pattern."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = (
            self._files.globStatus(self._to_path(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def file_stamp(self) -> str:
        """Return the file's size and modification time, or an empty string for a folder or glob."""
        if not self._files.isFile(self._to_path(self.path)):
            return ""
        status = self._files.getFileStatus(self._to_path(self.path))
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Write a new file as ``temp_name``, then rename it so readers never see a partial file."""
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        self._files.mkdirs(self._entry(dst).getParent())
        if self.has(dst) or not self._files.rename(self._entry(src), self._entry(dst)):
            raise FileExistsError(f"{self.child(dst)} was written by another job")

    def make(self, subfolder: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._entry(subfolder))

    def remove(self, name: str) -> None:
        """Recursively delete an entry created by this run."""
        self._files.delete(self._entry(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Mark an entry created by this run for deletion when the application exits."""
        self._files.deleteOnExit(self._entry(name))

    def _entry(self, name: str):
        return self._to_path(self.child(name))
