"""Small-file I/O on any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_CONCURRENT_READS = 16


class Folder:
    """A folder for commit records and log entries, which are too small to justify a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._at("").getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def full_path(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._at("")).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._at(name))

    def read(self, name: str) -> bytes:
        """Read the contents of a file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically by renaming a temp file. Never overwrites an existing file."""
        parent, _, _ = name.rpartition("/")
        temp_path = self._at(f"{parent}/_draft-{uuid4().hex}")
        target_path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete it on context exit."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._at(name), True)


def read_first_bytes(
    spark: SparkSession, files: Sequence[str], size: int
) -> list[bytes]:
    """Read up to ``size`` bytes from the start of each file, decompressing by file extension."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    )

    def read_prefix(file: str) -> bytes:
        path = hadoop_path(file)
        stream = path.getFileSystem(hadoop_conf).open(path)
        try:
            if codec := codec_factory.getCodec(path):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return list(pool.map(read_prefix, files))
