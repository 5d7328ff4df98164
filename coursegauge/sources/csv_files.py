"""CSV readers and writers that interoperate with other tools and round-trip any text losslessly.

The dialect is RFC 4180 in UTF-8: embedded quotes are doubled, a backslash is an ordinary character
and quoted fields may span lines. Null is an empty field and an empty string is ``""``.
"""

import csv
import re
import secrets
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from coursegauge import settings
from coursegauge.functions.numbers import whole_number
from coursegauge.sources import storage
from coursegauge.sources.csv_ranges import split_records
from coursegauge.sources.schemas import require_columns

BYTE_ORDER_MARK = "\ufeff"

# Cap the file size because most tools read a multi-line CSV file in a single task.
ROWS_PER_FILE = 1_000_000

_MIN_TASKS = 8

# Approximate cost of a byte-range read relative to a plain read.
_RANGE_READ_COST_FACTOR = 6

_DIALECT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Spark reads any string equal to the null marker as null, so the marker must not occur in the data.
_NULL_MARKER = uuid.uuid4().hex

# from_csv treats this character as a record terminator, so it is replaced with a placeholder during parsing.
_RECORD_END = "\uffff"
_RECORD_END_MARKER = f"<{uuid.uuid4().hex}>"


# Without charToEscapeQuoteEscaping, the parser treats U+0000 as an additional escape character and drops it.
_READ_OPTIONS = _DIALECT_OPTIONS | {
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    "charToEscapeQuoteEscaping": '"',
}


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_READ_OPTIONS)


def trim_header(name: str) -> str:
    """Strip the byte-order mark and surrounding whitespace from a column name."""
    return name.removeprefix(BYTE_ORDER_MARK).strip()


def trim_headers(rows: DataFrame) -> DataFrame:
    """Apply :func:`trim_header` to every column name."""
    names = [trim_header(name) for name in rows.columns]
    return rows if names == rows.columns else rows.toDF(*names)


def _to_storage_field(field: StructField) -> StructField:
    """Map integer and array fields to strings, since IDs are often exported as ``4715.0`` and arrays as JSON."""
    return (
        StructField(field.name, StringType())
        if isinstance(field.dataType, IntegralType | ArrayType)
        else field
    )


def _cast_to_declared_type(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return whole_number(field.name).try_cast(field.dataType).alias(field.name)
    if isinstance(field.dataType, ArrayType):
        return F.from_json(field.name, field.dataType).alias(field.name)
    return F.col(field.name)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that share a header, matching schema columns by trimmed name.

    Extra columns are ignored, missing columns raise an error, and values that cannot be cast become null.
    Files too large for one task, including those inside a folder, are read in parallel byte ranges. Without a
    schema, types are inferred, which costs an extra pass and reads each file in a single task.
    """
    if schema is None:
        return trim_headers(_reader(spark).csv(path, inferSchema=True))
    large_files, other_paths = _split_paths_by_size(
        spark, [path] if isinstance(path, str) else path
    )
    dfs = [
        df.drop("_file", "_place")
        for df in _read_present_in_ranges(spark, large_files, schema, {})
    ]
    if other_paths:
        dfs.append(_read_available_columns(spark, other_paths, schema, {}))
    for df in dfs:
        require_columns(df.columns, schema.names, str(path))
    return reduce(DataFrame.unionByName, dfs)


def read_csv_in_ranges(
    spark: SparkSession, path: str, schema: StructType, min_ranges: int = 1
) -> DataFrame:
    """Read one file like :func:`read_csv`, but in parallel byte ranges and with a ``record_no`` column.

    ``record_no`` is the record's 1-based position after the header. The ranges do not affect the result.
    """
    (df,) = _read_present_in_ranges(spark, [path], schema, {}, min_ranges)
    require_columns(df.columns, schema.names, path)
    return df.drop("_file").withColumnRenamed("_place", "record_no")


def _split_paths_by_size(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the files to read in byte ranges and the remaining paths.

    A file is not split if a single task would finish it before the cluster could read the whole table in ranges.
    A folder containing a file that needs splitting is expanded into its files.
    """
    bytes_per_task = settings.csv_bytes_per_task(spark)
    path_sizes = {
        path: storage.get_size_bytes(spark, path) if storage.exists(spark, path) else 0
        for path in paths
    }
    threshold = max(
        bytes_per_task,
        sum(path_sizes.values())
        / max(_MIN_TASKS, settings.shuffle_partitions(spark) / _RANGE_READ_COST_FACTOR),
    )
    large_files, other_paths = [], []
    for path, path_size in path_sizes.items():
        file_sizes = (
            storage.get_file_sizes(spark, path) if path_size > threshold else {}
        )
        files_to_split = [file for file, size in file_sizes.items() if size > threshold]
        large_files += files_to_split
        other_paths += (
            [file for file, size in file_sizes.items() if size <= threshold]
            if files_to_split
            else [path]
        )
    return large_files, other_paths


def _read_present_in_ranges(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    renames: Mapping[str, str],
    min_ranges: int = _MIN_TASKS,
) -> list[DataFrame]:
    """Run a byte-range :func:`_read_available_columns` per distinct header, adding ``_file`` and ``_place``."""
    if not paths:
        return []
    records_df = split_records(spark, paths, min_ranges, mark_headers=True)
    files_by_header = defaultdict(list)
    for file, header in records_df.filter("header").select("file", "record").collect():
        files_by_header[header].append(file)
    if len(files_by_header) <= 1:
        return [
            _parse_records(
                records_df, next(iter(files_by_header), '""'), schema, renames
            )
        ]
    return [
        _parse_records(
            records_df.filter(records_df.file.isin(files)), header, schema, renames
        )
        for header, files in files_by_header.items()
    ]


def _parse_records(
    records_df: DataFrame,
    header_record: str,
    schema: StructType,
    renames: Mapping[str, str],
) -> DataFrame:
    (header,) = csv.reader([header_record])
    names = [renames.get(name, name) for name in map(trim_header, header)]
    available_fields = [field for field in schema if field.name in names]
    read_schema = _build_read_schema(
        [f"_{index}" for index in range(len(names))], names, schema
    )
    terminator = F.lit(_RECORD_END)
    placeholder = F.lit(_RECORD_END_MARKER)
    parsed_struct = F.from_csv(
        F.replace("record", terminator, placeholder),
        read_schema.toDDL(),
        _READ_OPTIONS | {"header": "false"},
    )
    # Use a generator (inline) so each record is parsed once, however many columns and filters reference the result.
    parsed_df = records_df.filter("number > 0").select(
        "file", "number", F.inline(F.array(parsed_struct))
    )
    renamed_df = parsed_df.toDF("_file", "_place", *names)
    restored_cols = {
        field.name: F.replace(field.name, placeholder, terminator)
        for field in available_fields
        if field.dataType == StringType()
    }
    return renamed_df.withColumns(restored_cols).select(
        "_file", "_place", *map(_cast_to_declared_type, available_fields)
    )


def _build_read_schema(
    raw_names: Sequence[str], declared_names: Sequence[str], schema: StructType
) -> StructType:
    """Build the schema for parsing a file, using storage types for declared columns and strings for the rest."""
    types = {field.name: _to_storage_field(field).dataType for field in schema}
    name_pairs = zip(raw_names, declared_names, strict=True)
    return StructType(
        [
            StructField(raw_name, types.get(name, StringType()))
            for raw_name, name in name_pairs
        ]
    )


def _read_available_columns(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    renames: Mapping[str, str],
) -> DataFrame:
    """Read the schema columns that are present in the header after trimming and renaming."""
    header = _reader(spark).csv(path).columns
    names = [renames.get(name, name) for name in map(trim_header, header)]
    df = (
        _reader(spark)
        .csv(
            path, schema=_build_read_schema(header, names, schema), enforceSchema=False
        )
        .toDF(*names)
    )
    return df.select(
        *[_cast_to_declared_type(field) for field in schema if field.name in names]
    )


def _group_paths_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> list[list[str]]:
    """Deduplicate the paths and group those that exist by their first line."""
    groups: dict[bytes | str, list[str]] = {}
    for path in dict.fromkeys(paths):
        if storage.exists(spark, path):
            groups.setdefault(storage.read_first_line(spark, path) or path, []).append(
                path
            )
    return list(groups.values())


def read_csv_many(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read several CSV outputs into one DataFrame, skipping duplicate and missing paths.

    Headers may differ in column order and extra columns. Files with identical headers share a scan.
    """
    dfs = [
        read_csv(spark, path_group, schema)
        for path_group in _group_paths_by_header(spark, paths)
    ]
    return (
        reduce(DataFrame.unionByName, dfs) if dfs else spark.createDataFrame([], schema)
    )


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    renames: Mapping[str, str],
) -> DataFrame:
    """Read and stage the schema columns present in the files, with each record's ``_file`` and ``_place``.

    ``_place`` values are consecutive within a file, whether it is read in byte ranges or by a single task.
    """
    lineage_cols = {
        "_file": F.input_file_name(),
        "_place": F.monotonically_increasing_id(),
    }
    large_files, other_paths = _split_paths_by_size(spark, paths)
    dfs = [
        _read_available_columns(spark, path_group, schema, renames).withColumns(
            lineage_cols
        )
        for path_group in _group_paths_by_header(spark, other_paths)
    ]
    dfs += _read_present_in_ranges(spark, large_files, schema, renames)
    return storage.stage(
        reduce(
            lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
        )
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset that :func:`write_csv` wrote with this schema, without inspecting headers."""
    return _reader(spark).csv(path, schema=schema).select(*schema.names)


def write_csv(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    folder_per: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    **options: str,
) -> None:
    """Write a CSV dataset in parallel. Every file has a header, so appending is also safe.

    ``folder_per`` is the column to partition the output by. ``options`` are passed to Spark's writer.
    """
    # Hadoop commits everything in the attempt's working directory. With the default attempt ID,
    # an append would also commit files left there by a killed run, duplicating their rows.
    unique_attempt_options = {
        "mapreduce.job.application.attempt.id": secrets.randbits(31)
    }
    rows.write.options(
        **unique_attempt_options,
        **_DIALECT_OPTIONS,
        **storage.SUCCESS_MARKER_OPTIONS,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=rows_per_file,
        partitionOverwriteMode="static",
    ).save(path, "csv", mode, folder_per, **options)


def export_csv(rows: DataFrame, path: str, bom: bool = False) -> DataFrame:
    """Write a single-file CSV dataset for spreadsheets and loaders, and return the written rows.

    Rows are computed and encoded in parallel as headerless part files. Only concatenating the
    parts is sequential, and the success marker is written afterwards.
    """
    spark = rows.sparkSession
    first_column = rows.columns[0]
    parts_dir = f"{storage.create_scratch_dir(spark)}/parts"
    write_csv(rows, parts_dir, header="false")
    header_df = rows.withColumnRenamed(
        first_column, BYTE_ORDER_MARK * bom + first_column
    ).limit(0)
    write_csv(header_df, path, **dict.fromkeys(storage.SUCCESS_MARKER_OPTIONS, "false"))
    (output_file,) = storage.glob(spark, f"{path}/part-*")
    part_files = sorted(
        storage.glob(spark, f"{parts_dir}/part-*"),
        key=lambda part: int(re.findall(r"/part-(\d+)", part)[-1]),
    )
    storage.write_file(
        spark,
        output_file,
        storage.read_text(spark, output_file),
        followed_by=part_files,
    )
    storage.write_file(spark, f"{path}/{storage.SUCCESS_MARKER}", "")
    return _reader(spark).csv(parts_dir, schema=rows.schema, header=False)
