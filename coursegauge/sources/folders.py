"""Read and write tables in a job's input and output folders.

A table called ``name`` is stored as the file or dataset ``name.parquet`` or ``name.csv``, or as the numbered
shards ``name_1.csv``, ``name_2.csv`` and so on. Outputs follow the same convention, so the output
folder of one job can be an input folder of the next.
"""

import json
import logging
import os
import re
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursegauge.sources import csv_files, storage
from coursegauge.sources.built_in import OPTIONAL_TABLES, get_built_in_table
from coursegauge.sources.parquet_files import read_parquet
from coursegauge.sources.schemas import declared

Source = str | Sequence[str]

log = logging.getLogger(__name__)


class BuiltInTableWarning(UserWarning):
    """Emitted when no input folder has the lexicon or word lists and a small built-in table is used instead."""

    def __init__(self, table: str, folders: Sequence[str]):
        super().__init__(
            f"No table {table} in {list(map(str, folders))}; using the small built-in one"
        )
        self.table = table


def list_numbered_shards(spark: SparkSession, base_path: str) -> list[str]:
    """List shards such as ``base_1.csv`` and ``base_2.csv``, excluding samples such as ``base_5000rows.csv``."""
    shard_pattern = re.compile(
        rf"/{re.escape(base_path.rpartition('/')[2])}_[0-9]+\.csv$"
    )
    return [
        path
        for path in storage.glob(spark, f"{base_path}_[0-9]*.csv")
        if shard_pattern.search(path)
    ]


class InputReader:
    """Reads each declared table from the first input folder that contains it."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.folders = (
            [source] if isinstance(source, str | os.PathLike) else list(source)
        )

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table (default: all declared columns). Missing columns raise an error.

        The word lists and the lexicon fall back to built-in defaults when no folder contains them. The results
        still look plausible, so the fallback emits a :class:`BuiltInTableWarning`.
        """
        schema = declared(name, *columns)
        for folder in self.folders:
            base_path = f"{folder}/{name}"
            if storage.exists(self.spark, f"{base_path}.parquet"):
                return read_parquet(self.spark, f"{base_path}.parquet", schema)
            if storage.exists(self.spark, f"{base_path}.csv"):
                return csv_files.read_csv(self.spark, f"{base_path}.csv", schema)
            if shards := list_numbered_shards(self.spark, base_path):
                return csv_files.read_csv_many(self.spark, shards, schema)
        if (default_df := get_built_in_table(self.spark, name)) is not None:
            if name not in OPTIONAL_TABLES:
                warnings.warn(BuiltInTableWarning(name, self.folders), stacklevel=2)
            return default_df.select(*schema.names)
        raise FileNotFoundError(f"No table {name} in {self.folders}")


class Outputs:
    """Writes named datasets to a job's output folder, overwriting those of previous runs.

    Each write method returns a DataFrame backed by the written files, so downstream steps avoid recomputation.
    """

    def __init__(self, spark: SparkSession, output: str | None):
        self.spark = spark
        self.folder = (
            str(output) if output else storage.generate_unique_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.folder}/{name}"

    def parquet(
        self, df: DataFrame, name: str, folder_per: str | None = None
    ) -> DataFrame:
        """Write ``name.parquet``, optionally partitioned by the low-cardinality column ``folder_per``."""
        path = self.path(f"{name}.parquet")
        writer = df.write.options(
            **storage.SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(path, mode="overwrite", partitionBy=folder_per)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def csv(self, df: DataFrame, name: str, **options) -> DataFrame:
        """Write the dataset ``name.csv``, passing ``options`` to :func:`csv_files.write_csv`."""
        path = self.path(f"{name}.csv")
        csv_files.write_csv(df, path, **options)
        return csv_files.read_written_csv(self.spark, path, df.schema)

    def single_csv(self, df: DataFrame, name: str, bom: bool = False) -> DataFrame:
        """Write the dataset ``name.csv`` with a single part file."""
        return csv_files.export_csv(df, self.path(f"{name}.csv"), bom)

    def report(self, **metrics: object) -> None:
        """Log the run's metrics and write them to ``report.json``."""
        log.info("%s: %s", self.folder, metrics)
        storage.write_file(
            self.spark,
            self.path("report.json"),
            json.dumps(metrics, default=str) + "\n",
        )

    def add_to_report(self, **metrics: object) -> None:
        """Like :meth:`report`, but merge the metrics into the existing report."""
        path = self.path("report.json")
        existing_metrics = (
            json.loads(storage.read_text(self.spark, path))
            if storage.exists(self.spark, path)
            else {}
        )
        self.report(**existing_metrics | metrics)
