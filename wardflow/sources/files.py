"""File listing and small metadata file I/O for any file system that Spark can access."""

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

from wardflow.operators.frames import union_all


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("fs.Path")(self.path)
        self._fs = self._path.getFileSystem(self._conf)

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path, URI-encoded to match Spark's file metadata."""
        return (
            self._fs.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def file_state(self) -> str | None:
        """Return this file's path, size and modification time as a string, or None for a directory."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        status = self._fs.getFileStatus(self._path)
        return (
            None
            if status.isDirectory()
            else f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
        )

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def data_files(self) -> list[str]:
        """List this file, or all files under this directory sorted by path, excluding marker and hidden files."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        files = []
        stack = [self._fs.getFileStatus(self._path)]
        while stack:
            status = stack.pop()
            if status.isDirectory():
                children = self._fs.listStatus(status.getPath())
                stack += [
                    child
                    for child in children
                    if child.getPath().getName()[0] not in "._"
                ]
            else:
                files.append(status.getPath().toString())
        return sorted(files)

    def head(self, num_bytes: int) -> bytes:
        """Read the first `num_bytes` bytes, decompressing the file if its extension indicates a codec."""
        codec = self._hadoop("io.compress.CompressionCodecFactory")(
            self._conf
        ).getCodec(self._path)
        raw_stream = self._fs.open(self._path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str) -> None:
        """Atomically write `text` to this file, which must not already exist."""
        temp_file = HadoopPath(self.spark, f"{self.path}.{uuid4().hex}.draft")
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self.path)

    def move_to(self, path: str) -> None:
        """Rename this file or directory to `path`, which must not already exist."""
        target = HadoopPath(self.spark, path)
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{path} was written by another job")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories that the caller created."""
        self._fs.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


def signatures(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return a fingerprint for each path that changes when a data file is added, removed or rewritten.

    Spark lists the directories and aggregates their file metadata in a single job. No files are opened.
    """
    fingerprints = {
        index: HadoopPath(spark, path).file_state() for index, path in enumerate(paths)
    }
    if dir_indices := [
        index for index, fingerprint in fingerprints.items() if fingerprint is None
    ]:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        hashes_df = union_all(
            reader.load(paths[index]).selectExpr(
                f"{index} AS at", "xxhash64(path, length, modificationTime) AS mark"
            )
            for index in dir_indices
        )
        (digests,) = hashes_df.selectExpr(
            *(f"bit_xor(if(at = {index}, mark, 0))" for index in dir_indices)
        ).collect()
        fingerprints |= {
            index: str(digest or 0)
            for index, digest in zip(dir_indices, digests, strict=True)
        }
    return list(fingerprints.values())
