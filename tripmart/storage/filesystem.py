"""Basic file operations on any file system that Spark can read: local, HDFS or an object store."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system with a minimal ``pathlib``-style interface."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching files and folders, sorted."""
        statuses = self._files.globStatus(self._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def mkdir(self) -> None:
        """Create this folder and any missing parents."""
        self._files.mkdirs(self._path)

    def mkdir_until_exit(self) -> None:
        """Create a new temporary folder that is deleted recursively when the application exits."""
        if self.exists():
            raise FileExistsError(self._text)
        self.mkdir()
        self._files.deleteOnExit(self._path)

    def expire_now(self) -> None:
        """Immediately delete a folder created by ``mkdir_until_exit``. No-op for other paths."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new UTF-8 file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Move this path to ``target``, creating parent folders. Fails if ``target`` exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
