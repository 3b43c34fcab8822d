"""Versioned tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode deletes a table before it writes the new one, and cannot write to a table it is
reading. Here every write goes to a new directory and is committed by writing a small manifest last::

    <root>/<table>/data-<id>/part-*          immutable Parquet or CSV data files
    <root>/<table>/version-<number>.json     manifest: the directories, format and schema of one version

No directory is renamed or deleted, so commits are also atomic on object stores, and a query that is
reading an older version can finish. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.errors import MissingSourceError
from tallyloom.runtime import new_run_folder, run_concurrently
from tallyloom.sources.files import Folder

log = logging.getLogger(__name__)

_PARQUET_WRITE_OPTIONS = {"compression": "zstd"}
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An empty field is null and "" is an empty string. Spark distinguishes them only if nullValue is neither.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0"}


def _manifest_file_name(version_number: int) -> str:
    return f"version-{version_number:010d}.json"


def _escape_partition_value(value: str) -> str:
    """Percent-encode a partition value for use in a directory name."""
    return re.sub(r"[^\w\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", value)


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one committed table version."""

    number: int
    folders: list[str]
    format: str
    schema: dict
    options: dict
    tags: dict


class Piece(NamedTuple):
    """A data directory holding part of one bucket of an incrementally written table."""

    bucket: int
    folder: str
    n_bytes: int


class TableStore:
    """Versioned tables under a root directory, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_run_folder(spark)

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> TableVersion | None:
        """Return the latest committed version of a table, or None if there is none.

        Version numbers are consecutive, so a binary search finds the latest without listing every manifest.
        """
        table_dir = Folder(self.spark, self.location(name))
        upper_bound = 1
        while table_dir.holds(_manifest_file_name(upper_bound)):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not table_dir.holds(_manifest_file_name(n)),
            )
            - 1
        )
        return (
            TableVersion(**json.loads(table_dir.read_text(_manifest_file_name(latest))))
            if latest
            else None
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table using the schema it was written with."""
        version = self.current(name)
        if version is None:
            raise MissingSourceError(name, self.location(name))
        return self.read_version(name, version)

    def read_version(self, name: str, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.location(name)}/{data_dir}" for data_dir in version.folders]
        df = self.spark.read.schema(schema).load(
            paths, format=version.format, **version.options
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def publish(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        known_values: Sequence[str] = (),
        tags: Mapping | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new Parquet version of the table and return the stored rows.

        Spark sorts whole rows for a partitioned write, and wide rows spill many times their stored size. To avoid
        the sort, each of the few ``known_values`` of the first partition column is written in a separate pass.
        Use this when ``df`` is cheap to filter on that column. Rows with other values are still written.
        """
        if known_values:
            data_dir = self._write_apart(name, df, partition_by, known_values)
        else:
            data_dir = self._write(
                name, df, "parquet", _PARQUET_WRITE_OPTIONS, partition_by
            )
        return self._commit(name, [data_dir], "parquet", df.schema, {}, tags)

    def publish_csv(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        line_breaks: bool = False,
    ) -> DataFrame:
        """Write ``df`` as a new CSV version of the table, with headers, and return the stored rows.

        Set ``line_breaks`` if values may contain newlines; multiline CSV files are not splittable on read.
        """
        data_dir = self._write(name, df, "csv", _CSV_WRITE_OPTIONS, partition_by)
        return self._commit(
            name,
            [data_dir],
            "csv",
            df.schema,
            {**_CSV_READ_OPTIONS, "multiLine": line_breaks},
            None,
        )

    def publish_report(
        self, name: str, report_df: DataFrame, sort_cols: Sequence = ()
    ) -> DataFrame:
        """Publish a small report as a single human-readable CSV file, sorted by ``sort_cols`` if given."""
        single_partition_df = report_df.repartition(1)
        return self.publish_csv(
            name,
            (
                single_partition_df.sortWithinPartitions(*sort_cols)
                if sort_cols
                else single_partition_df
            ),
        )

    def publish_reports(self, reports: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute and publish independent reports concurrently."""

        def publish(name: str) -> None:
            self.publish_report(name, reports[name]())

        run_concurrently(self.spark, (partial(publish, name) for name in reports))

    def write_pieces(self, name: str, df: DataFrame, bucket: Column) -> list[Piece]:
        """Write one Parquet segment per value of ``bucket``. Segments are not visible to readers until published."""
        data_dir = self._write(
            name, df.withColumn("_bucket", bucket), "parquet", {}, ["_bucket"]
        )
        output_dir = Folder(self.spark, f"{self.location(name)}/{data_dir}")
        return [
            Piece(
                int(entry.partition("=")[2]),
                f"{data_dir}/{entry}",
                Folder(self.spark, output_dir.child(entry)).n_bytes(),
            )
            for entry in output_dir.names("_bucket=*")
        ]

    def publish_pieces(
        self, name: str, segments: Sequence[Piece], schema: StructType, tags: Mapping
    ) -> None:
        """Commit already written segments as a new table version, listing them in its ``pieces`` tag."""
        self._commit(
            name,
            [segment.folder for segment in segments],
            "parquet",
            schema,
            {},
            {**tags, "pieces": segments},
        )

    def update(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to a Parquet table and publish the result as a new version."""
        return self.publish(name, transform(self.read(name)))

    def superseded(self, name: str) -> list[str]:
        """Return the directories not referenced by the current version, for a retention job to expire."""
        table_dir = Folder(self.spark, self.location(name))
        version = self.current(name)
        referenced_dirs = version.folders if version else ()
        unreferenced_paths = []
        for data_dir in table_dir.names("data-*"):
            segment_dirs = [
                f"{data_dir}/{bucket_dir}"
                for bucket_dir in table_dir.names(f"{data_dir}/_bucket=*")
            ]
            unreferenced_paths += [
                table_dir.child(entry)
                for entry in segment_dirs or [data_dir]
                if entry not in referenced_dirs
            ]
        return unreferenced_paths

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        options: Mapping,
        partition_by: Sequence[str],
    ) -> str:
        data_dir = f"data-{uuid.uuid4().hex}"
        df.write.save(
            f"{self.location(name)}/{data_dir}",
            file_format,
            partitionBy=list(partition_by) or None,
            **options,
        )
        return data_dir

    def _write_apart(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        values: Sequence[str],
    ) -> str:
        partition_col, *subpartition_cols = partition_by
        remaining_df = df.filter(
            df[partition_col].isNull() | ~df[partition_col].isin(*values)
        )
        data_dir = self._write(
            name, remaining_df, "parquet", _PARQUET_WRITE_OPTIONS, partition_by
        )

        def write_partition(value: str) -> None:
            writer = (
                df.filter(df[partition_col] == value)
                .drop(partition_col)
                .write.options(**_PARQUET_WRITE_OPTIONS)
            )
            writer.parquet(
                f"{self.location(name)}/{data_dir}/{partition_col}={_escape_partition_value(value)}",
                partitionBy=subpartition_cols or None,
            )

        run_concurrently(
            self.spark, (partial(write_partition, value) for value in values)
        )
        return data_dir

    def _commit(
        self,
        name: str,
        data_dirs: list[str],
        file_format: str,
        schema: StructType,
        options: dict,
        tags: Mapping | None,
    ) -> DataFrame:
        previous_version = self.current(name)
        version_number = previous_version.number + 1 if previous_version else 1
        version = TableVersion(
            version_number,
            data_dirs,
            file_format,
            schema.jsonValue(),
            options,
            dict(tags or {}),
        )
        Folder(self.spark, self.location(name)).write_text(
            _manifest_file_name(version_number), json.dumps(asdict(version))
        )
        log.info("published version %d of %s", version_number, self.location(name))
        return self.read_version(name, version)
