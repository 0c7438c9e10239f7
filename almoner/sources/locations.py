"""Small-file I/O and directory listing on any file system Spark is configured for (HDFS, S3, local, ...)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from uuid import uuid4

from pyspark.sql import SparkSession

_BLOCK_CHARACTERS = 1 << 19
_SAMPLED_FILES = 6


@dataclass(frozen=True)
class Location:
    """A file or folder accessible from every cluster node. ``location / "name"`` returns a child location."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds. For a folder, this is when its listing last changed."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def glob(self, pattern: str) -> list[Location]:
        """Return the children that match a glob pattern, sorted by name."""
        file_system, path = (self / pattern)._resolve()
        names = sorted(
            status.getPath().getName() for status in file_system.globStatus(path) or ()
        )
        return [self / name for name in names]

    def sample_file(self) -> Location | None:
        """Return this file, or the largest of the first few in this folder. Skip empty, hidden and metadata files."""
        _, path = max(islice(self._data_files(), _SAMPLED_FILES), default=(0, None))
        return Location(self.spark, path) if path else None

    def read_blocks(self) -> Iterator[str]:
        """Lazily yield the file's UTF-8 text in blocks, inferring the compression codec from its extension."""
        file_system, path = self._resolve()
        codec_factory = self._hadoop_class("io.compress.CompressionCodecFactory")(
            file_system.getConf()
        )
        codec = codec_factory.getCodec(path)
        raw_stream = file_system.open(path)
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        buffer = self._java_class("java.nio.CharBuffer").allocate(_BLOCK_CHARACTERS)
        with closing(
            self._java_class("java.io.InputStreamReader")(stream, "UTF-8")
        ) as reader:
            while reader.read(buffer.clear()) > 0:
                yield buffer.flip().toString()

    def read_text(self) -> str:
        return "".join(self.read_blocks())

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite the file, creating parent folders as needed."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(bytearray(content))

    def _data_files(self) -> Iterator[tuple[int, str]]:
        file_system, path = self._resolve()
        statuses = file_system.listStatusIterator(path)
        while statuses.hasNext():
            status = statuses.next()
            file = Location(self.spark, status.getPath().toString())
            if (
                not file.name.startswith(("_", "."))
                and status.isFile()
                and (size := status.getLen())
            ):
                yield size, file.path

    def _resolve(self):
        path = self._hadoop_class("fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _hadoop_class(self, name: str):
        return self._java_class(f"org.apache.hadoop.{name}")

    def _java_class(self, name: str):
        """Look up a JVM class by its fully qualified name, avoiding a full classpath search per package segment."""
        return getattr(self.spark._jvm, name)


class TempFolderManager:
    """Allocates unique folder paths under a parent and deletes only the folders it allocated."""

    def __init__(self, parent: Location):
        self._parent = parent
        self._made: set[str] = set()

    def new(self, prefix: str) -> Location:
        name = f"{prefix}-{uuid4().hex[:16]}"
        self._made.add(name)
        return self._parent / name

    def discard(self, name: str) -> None:
        """Delete the named folder if this manager allocated it; otherwise do nothing."""
        if name in self._made:
            self._made.remove(name)
            file_system, path = (self._parent / name)._resolve()
            file_system.delete(path, True)

    def discard_all(self) -> None:
        for name in list(self._made):
            self.discard(name)
