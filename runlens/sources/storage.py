"""Path operations on any file system available to the session: local, HDFS or an object store."""

from itertools import islice

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark._jvm
        self._make_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def require(self) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.uri()} does not exist")
        return self

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def has_subfolder(self) -> bool:
        return any(
            status.isDirectory()
            for status in _iter_remote(self._system.listStatusIterator(self._path))
        )

    def file_sizes(self, at_most: int) -> list[int]:
        """List file sizes recursively, stopping after ``at_most`` files."""
        return [
            status.getLen()
            for status in islice(
                _iter_remote(self._system.listFiles(self._path, True)), at_most
            )
        ]

    def file_count(self) -> int:
        """Count files recursively without transferring their names to Python."""
        return self._system.getContentSummary(self._path).getFileCount()

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths under this folder that match a glob ``pattern``, fetched from the JVM in bulk."""
        statuses = self._system.globStatus(self._make_path(self._path, pattern))
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = getattr(
            self._java, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{self.uri()}/")[1:]

    def touch(self) -> None:
        self._system.create(self._path, True).close()

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist yet, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


def _iter_remote(remote_iterator):
    while remote_iterator.hasNext():
        yield remote_iterator.next()
