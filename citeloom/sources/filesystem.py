"""Helpers for any Hadoop-compatible file system the session can access (HDFS, object stores, local disk)."""

from contextlib import closing

from pyspark.sql import SparkSession

_HEAD = "_head"
_UNFINISHED = "_unfinished"
_BUFFER_BYTES = 1 << 20


class SharedPath:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def children(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def rename_child(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} in {self._path.toString()}")

    def join_parts(self, file_name: str, header: bytes) -> None:
        """Merge the part files this run just wrote to the directory into one file that starts with ``header``.

        Uses native concat where the file system supports it, which moves no data. Otherwise streams the bytes.
        """
        names = [name for name in self.children() if name.startswith("part-")]
        parts = [
            self._child(name)
            for name in [
                _HEAD,
                *sorted(names, key=lambda name: int(name.split("-")[1])),
            ]
        ]
        temp_path = self._child(_UNFINISHED)
        self._write(parts[0], header)
        if self._files.hasPathCapability(self._path, "fs.capability.paths.concat"):
            self._concatenate(parts, temp_path)
        else:
            self._stream(parts, temp_path)
        for part in parts:
            self._files.delete(part, False)
        self.rename_child(_UNFINISHED, file_name)

    def _concatenate(self, parts: list, target) -> None:
        self._write(target, b"")
        if non_empty_parts := [
            part for part in parts if self._files.getFileStatus(part).getLen()
        ]:
            sources = self._gateway.new_array(self._path_class, len(non_empty_parts))
            sources[:] = non_empty_parts
            self._files.concat(target, sources)

    def _stream(self, parts: list, target) -> None:
        copy_bytes = getattr(
            self._gateway.jvm, "org.apache.hadoop.io.IOUtils"
        ).copyBytes
        with closing(self._files.create(target, True)) as sink:
            for part in parts:
                with closing(self._files.open(part)) as source:
                    copy_bytes(source, sink, _BUFFER_BYTES, False)

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def write(self, content: bytes = b"") -> None:
        self._write(self._path, content)

    def _write(self, path, content: bytes) -> None:
        with closing(self._files.create(path, True)) as stream:
            stream.write(content)


class TemporaryFolder(SharedPath):
    """A temporary directory that is created by this run and is therefore safe to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
