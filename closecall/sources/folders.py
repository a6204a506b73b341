"""List and rename files through the Hadoop FileSystem API, to support any storage Spark can read."""

from pyspark.sql import SparkSession

# Writer options that force a _SUCCESS marker even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._store = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob ``pattern``."""
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString()
            for status in self._store.globStatus(self._at(pattern)) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._store.exists(self._at(name))

    def size(self) -> int:
        """Return the total size in bytes under this path, or 0 if it does not exist."""
        return (
            self._store.getContentSummary(self._root).getLength()
            if self.has(".")
            else 0
        )

    def stamp(self) -> str:
        """Return a fingerprint that changes when a file directly under this path is added, replaced or removed."""
        return f"{self.size()}.{self._store.getFileStatus(self._root).getModificationTime()}"

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry within the folder. Fail if the destination already exists."""
        if self.has(new_name) or not self._store.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def _at(self, name: str):
        return self._hadoop_path(self._root, name)
