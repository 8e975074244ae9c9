"""Basic file operations for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. All paths are relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root_path = self._new_path(root)
        self._fs = root_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root: str = self._fs.makeQualified(root_path).toString().rstrip("/")

    def url(self, path: str) -> str:
        """Return the fully qualified URL of ``path`` for Spark readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``, in ascending order."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.root) + 1 :] for match in matches
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.url(target))
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {self.url(source)} to {self.url(target)}")

    def _path(self, path: str):
        return self._new_path(self.url(path))


class CommonFolder(Folder):
    """A shared folder in which only paths created through this instance can be deleted."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._drawn: set[str] = set()

    def draw_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and record it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._drawn.add(name)
        return name

    def remove_if_own(self, path: str) -> None:
        """Delete ``path`` if one of its components is a name generated by this instance."""
        if self._drawn.intersection(path.split("/")):
            self._fs.delete(self._path(path), True)


class PrivateFolder(Folder):
    """A uniquely named folder whose contents are all owned by this instance."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, path: str = "") -> None:
        """Recursively delete ``path``, or the whole folder by default."""
        self._fs.delete(self._path(path), True)
