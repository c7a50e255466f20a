"""File operations for the warehouse. The file system is resolved from each path."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, matching the file paths Spark reports."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def count_data_files(self, path: str) -> int:
        """Recursively count the files Spark would read at `path`, without transferring their names from the JVM."""
        files_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        return len(files_df._jdf.inputFiles())

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise (
                FileExistsError(target)
                if fs.exists(hadoop_path)
                else OSError(f"Cannot move {source} to {target}")
            )
