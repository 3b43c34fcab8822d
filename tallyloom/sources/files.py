"""File utilities built on the Hadoop FileSystem API, so that they work on any storage that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from tallyloom.runtime import new_run_folder, run_folders_under, materialise_to_parquet

_MAX_HEADER_LENGTH = 1 << 20


class Folder:
    """A folder on a Hadoop-compatible filesystem. This class never deletes files."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._storage = self._path(self.location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        return f"{self.location}/{name}"

    def holds(self, name: str) -> bool:
        return self._storage.exists(self._path(self.child(name)))

    def n_bytes(self) -> int:
        return self._storage.getContentSummary(self._path(self.location)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries that match a glob pattern."""
        matches = self._storage.globStatus(self._path(self.child(pattern))) or ()
        return sorted(match.getPath().getName() for match in matches)

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._path(self.child(name)))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def first_record(self, uri: str) -> str:
        """Read the header of the CSV file at ``uri`` on this filesystem. The file may be compressed."""
        path = self._path(self._java("java.net.URI")(uri))
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._storage.getConf())
        codec = codec_factory.getCodec(path)
        stream = (
            codec.createInputStream(self._storage.open(path))
            if codec
            else self._storage.open(path)
        )
        try:
            reader = self._java("java.io.BufferedReader")(
                self._java("java.io.InputStreamReader")(stream, "UTF-8")
            )
            record = next(filter(str.strip, iter(reader.readLine, None)), "")
            while (
                record.count('"') % 2
                and len(record) < _MAX_HEADER_LENGTH
                and (line := reader.readLine()) is not None
            ):
                record += "\n" + line
            return record
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(self.child(f"_draft-{uuid.uuid4().hex}"))
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._storage.rename(temp_path, self._path(self.child(name))):
            raise OSError(f"could not create {self.child(name)}")


class ScratchFolder(Folder):
    """A temporary subfolder of the shared folder for intermediate results, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_run_folder(spark))

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self._storage.delete(self._path(self.location), True)

    def discard(self, name: str) -> None:
        """Delete an entry that this run wrote and no longer needs."""
        self._storage.delete(self._path(self.child(name)), True)


def clears_scratch(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialise its result as Parquet, then delete its intermediate files.

    A multi-step job then needs scratch space only for its largest step. The step's inputs are not deleted.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        destination = new_run_folder(df.sparkSession)
        with ScratchFolder(df.sparkSession) as scratch, run_folders_under(
            scratch.location
        ):
            # select("*") forces a write even if the result is already materialised in the scratch folder.
            return materialise_to_parquet(
                step(df, *args, **kwargs).select("*"), destination
            )

    return wrapper
