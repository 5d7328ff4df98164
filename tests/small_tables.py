"""Helpers for writing small Parquet tables as job input and reading existing tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coursegauge.sources.schemas import declared


def rows_to_dicts(columns: list[str], rows: list[tuple]) -> list[dict]:
    """Convert rows to dictionaries, filling missing trailing values with null."""
    return [
        dict.fromkeys(columns) | dict(zip(columns, row, strict=False)) for row in rows
    ]


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write Parquet tables from rows keyed by specs like ``"table: col1 col2"``; unlisted columns are null."""
    directory.mkdir(exist_ok=True)
    for table_spec, rows in tables.items():
        table_name, columns = table_spec.split(": ")
        table = pa.Table.from_pylist(
            rows_to_dicts(columns.split(), rows), to_arrow_schema(declared(table_name))
        )
        pq.write_table(table, directory / f"{table_name}.parquet")
    return str(directory)


def read_parquet_rows(directory: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()
