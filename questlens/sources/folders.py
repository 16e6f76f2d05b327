"""File system operations that Spark's readers and writers don't provide."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path(path).getFileSystem(hadoop_conf)
        self._root = self._file_system.makeQualified(self._path(path)).toString()

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._path(self._root).toUri().toASCIIString()

    def make(self, name: str) -> None:
        """Create a subfolder if it doesn't exist."""
        self._file_system.mkdirs(self._path(f"{self._root}/{name}"))

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._file_system.exists(self._path(f"{self._root}/{name}"))

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on folders that the caller has just created."""
        self._file_system.delete(self._path(f"{self._root}/{name}"), True)

    def write(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        with closing(
            self._file_system.create(self._path(f"{self._root}/{name}"), False)
        ) as file:
            file.write(text.encode())

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(
            self._file_system.open(self._path(f"{self._root}/{name}"))
        ) as file:
            return bytes(file.readAllBytes()).decode()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        matches = self._file_system.globStatus(self._path(f"{self._root}/{pattern}"))
        if not matches:
            return []
        # Fetch all paths as one "{path,path}" string, since a JVM call per path is slow.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{listing[1:-1]}".split(f",{self._root}/")[1:]
