"""Readers that conform raw tables to their declared schemas."""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import MissingColumnsError, MissingSourceError
from tallyloom.functions.quoting import identifier
from tallyloom.operators.columns import stack
from tallyloom.runtime import content_hash, run_concurrently, create_small_dataframe
from tallyloom.sources.files import Folder
from tallyloom.sources.schemas import Source

log = logging.getLogger(__name__)

# Source CSV files follow RFC 4180.
_RAW_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"'}
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def _candidate_file_names(source: Source) -> tuple[str, str]:
    return f"{source.name}.parquet", f"{source.name}.csv"


def _locate(folder: Folder, source: Source) -> str:
    for file_name in _candidate_file_names(source):
        if folder.holds(file_name):
            return file_name
    raise MissingSourceError(source.name, folder.child(f"{source.name}.parquet"))


def declared_schema(source: Source) -> str:
    """Return the declared schema as a DDL string."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in source.columns.items()
    )


def _read_csv(spark: SparkSession, header: str, files: Iterable[str]) -> DataFrame:
    (names,) = csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")])
    paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file)) for file in files]
    df = spark.read.csv(
        paths,
        ", ".join(f"_c{index} string" for index in range(len(names))),
        **_RAW_CSV_OPTIONS,
    )
    return df.toDF(
        *(name or default_name for name, default_name in zip(names, df.columns))
    )


def _read_csv_by_header(
    spark: SparkSession, source_folder: Folder, path: str
) -> list[DataFrame]:
    """Read one DataFrame per distinct header, since Spark would apply one file's header to all files."""
    files = sorted(spark.read.text(path).inputFiles())
    files_by_header = defaultdict(list)
    for file, header in zip(
        files,
        run_concurrently(
            spark, (partial(source_folder.first_record, file) for file in files)
        ),
    ):
        files_by_header[header].append(file)
    return [
        _read_csv(spark, header, group)
        for header, group in files_by_header.items()
        if header
    ]


def read_stored_parts(
    spark: SparkSession, folder: str, source: Source
) -> list[DataFrame]:
    """Read a table without applying its declared schema: one DataFrame for Parquet, or one per distinct CSV header."""
    source_folder = Folder(spark, folder)
    path = source_folder.child(_locate(source_folder, source))
    parts = (
        _read_csv_by_header(spark, source_folder, path)
        if path.endswith(".csv")
        else [spark.read.parquet(path)]
    )
    if not parts:
        raise MissingSourceError(source.name, path)
    return parts


def conform_to_schema(
    df: DataFrame, source: Source, *, undeclared: bool = False
) -> DataFrame:
    """Select the declared columns present in ``df``, renaming and casting them without cleaning their values.

    Name matching ignores case and surrounding whitespace. Raises ``MissingColumnsError`` listing all missing
    required columns. Set ``undeclared`` to keep every column in its original order.
    """
    fields_by_name = {field.name.strip().lower(): field for field in df.schema}
    if missing := [name for name in source.required if name not in fields_by_name]:
        raise MissingColumnsError(source.name, missing)
    if missing := [name for name in source.columns if name not in fields_by_name]:
        log.warning(
            "%s lacks the columns %s; going on without them",
            source.name,
            ", ".join(missing),
        )
    declared_types = {**source.columns, **source.alternatives}

    def cast_expr(name: str) -> str:
        column = identifier(fields_by_name[name].name)
        actual_type = fields_by_name[name].dataType.simpleString()
        return (
            column
            if declared_types.get(name, actual_type) == actual_type
            else f"try_cast({column} AS {declared_types[name]})"
        )

    names = (
        fields_by_name
        if undeclared
        else [name for name in declared_types if name in fields_by_name]
    )
    return df.selectExpr(
        *(f"{cast_expr(name)} AS {identifier(name)}" for name in names)
    )


def scan(
    spark: SparkSession, folder: str, source: Source, *, undeclared: bool = False
) -> DataFrame:
    """Union a table's files after :func:`conform_to_schema`. Raises ``MissingSourceError`` if the table is missing."""
    return stack(
        conform_to_schema(part, source, undeclared=undeclared)
        for part in read_stored_parts(spark, folder, source)
    )


def scan_stream(
    spark: SparkSession, folder: str, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream with the declared schema."""
    source_folder = Folder(spark, folder)
    file_name = f"{source.name}.parquet"
    if not source_folder.holds(file_name):
        raise MissingSourceError(source.name, source_folder.child(file_name))
    # Late-arriving files may keep their original timestamps, so never skip a file because of its age.
    reader = spark.readStream.schema(declared_schema(source)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can only stream a single file through a glob pattern. The same pattern also matches a directory.
    return reader.parquet(source_folder.child("{" + file_name + "}"))


def value_or_null(name: str, data_type: str, available_columns: Iterable[str]) -> str:
    """Build a SQL expression that selects a column, returning null for NaN or if the column is missing."""
    if name not in available_columns:
        return f"CAST(NULL AS {data_type})"
    return (
        f"nanvl({identifier(name)}, NULL)"
        if data_type == "double"
        else identifier(name)
    )


def read(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read exactly the declared columns, using null for NaN values and missing optional columns."""
    df = scan(spark, folder, source)
    available_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"{value_or_null(name, data_type, available_columns)} AS {identifier(name)}"
            for name, data_type in source.columns.items()
        )
    )


def read_if_present(
    spark: SparkSession, folder: str, source: Source
) -> DataFrame | None:
    """Read an optional table with :func:`read`, logging a warning and returning None if it is missing."""
    try:
        return read(spark, folder, source)
    except MissingSourceError as error:
        log.warning("%s; skipping it", error)
        return None


def create_empty_table(spark: SparkSession, source: Source) -> DataFrame:
    """Create an empty DataFrame with the declared schema."""
    return create_small_dataframe(spark, [], declared_schema(source))


def fingerprint(spark: SparkSession, folder: str, sources: Iterable[Source]) -> str:
    """Hash the tables' file metadata to detect added, removed or rewritten files without opening them."""
    source_folder = Folder(spark, folder)
    paths = [
        source_folder.child(file_name)
        for source in sources
        for file_name in _candidate_file_names(source)
        if source_folder.holds(file_name)
    ]
    if not paths:
        return "absent"
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return content_hash(files_df.select("path", "length", "modificationTime"))
