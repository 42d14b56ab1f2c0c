"""Small-file I/O and directory listing on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, so object stores and HDFS work like local paths."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._locate(name))

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._locate(name))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a new file by writing a temporary file and renaming it."""
        parent = name.rpartition("/")[0]
        temp_path = self._locate(f"{parent}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"Another run wrote {self.path(name)} first")

    def delete(self, name: str) -> None:
        self._system.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_class(self.path(name))


class TemporaryHadoopDirectory(HadoopDirectory):
    """A temporary directory under `parent` that is unique to this run and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}")
        self._system.mkdirs(self._locate(""))
        self._system.deleteOnExit(self._locate(""))

    def remove(self) -> None:
        self.delete("")
        self._system.cancelDeleteOnExit(self._locate(""))
