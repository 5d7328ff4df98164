"""Hadoop file system utilities and staging tables that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from coursegauge import settings

# Spark writes this marker last on success, so it distinguishes a complete dataset from a partial write.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_scoped_staging_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived_stages", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True for a file, and False for a directory, glob pattern or missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def write_once(rows: DataFrame, path: str) -> bool:
    """Write a Parquet dataset unless a complete one already exists. Return True if it was written."""
    if is_complete(rows.sparkSession, path):
        return False
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return True


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map paths to sizes in bytes, for a single file or the non-empty files that Spark reads in a directory.

    Return an empty dict if reading the files individually could differ from reading the directory: when it has
    subdirectories, whose names may encode partition values, or when a file path contains glob characters.
    """
    if is_file(spark, path):
        return {path: get_size_bytes(spark, path)}
    (fs, hadoop_path), sizes = _resolve_hadoop_path(spark, path), {}
    for status in fs.listStatus(hadoop_path):
        file_path = status.getPath().toString()
        if not re.search(r"/(\.[^/]*|_[^/=]*)$|\._COPYING_$", file_path):
            if status.isDirectory() or re.search(r"[\\*?\[\]{}]", file_path):
                return {}
            sizes[file_path] = status.getLen()
    return {file_path: size for file_path, size in sizes.items() if size}


def write_file(
    spark: SparkSession,
    path: str,
    content: str | bytes,
    followed_by: Sequence[str] = (),
) -> None:
    """Write a small payload (text is encoded as UTF-8), then append each file in ``followed_by`` by streaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as output_stream:
        output_stream.write(content.encode() if isinstance(content, str) else content)
        for part_path in followed_by:
            part_fs, part_hadoop_path = _resolve_hadoop_path(spark, part_path)
            with closing(part_fs.open(part_hadoop_path)) as input_stream:
                input_stream.transferTo(output_stream)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_line(spark: SparkSession, path: str) -> bytes | None:
    """Return the first line of a file, or None for a directory or if the first 64 KB contain no newline."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return None
    with closing(fs.open(hadoop_path)) as stream:
        line, newline, _ = bytes(stream.readNBytes(1 << 16)).partition(b"\n")
    return line if newline else None


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not settings.is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coursegauge-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/coursegauge-{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory under the shared root, deleted when the current staging scope or the application exits."""
    path = generate_unique_path(spark, "stage")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    _register_cleanup(spark, path)
    return path


def _register_cleanup(spark: SparkSession, scratch: str) -> None:
    if (staging_paths := _scoped_staging_paths.get()) is not None:
        staging_paths.append(scratch)
    else:
        fs, hadoop_path = _resolve_hadoop_path(spark, scratch)
        fs.deleteOnExit(hadoop_path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet staging table under the shared root and read it back.

    Unlike caching, staging survives executor loss, truncates the lineage and gives the planner accurate
    size statistics. The staging directory is created here and deleted on application exit at the latest.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_without(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops the given columns and then calls :func:`stage`."""
    return lambda rows: stage(rows.drop(*columns))


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Open a staging scope that deletes the tables created by :func:`stage` within it on exit.

    A long-running streaming query would otherwise accumulate staging tables from every micro-batch.
    """
    staging_paths: list[str] = []
    token = _scoped_staging_paths.set(staging_paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(token)
        for path in staging_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def leaves_no_stages[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job so that its staging tables are deleted when it exits.

    The job must take the SparkSession as its first argument and return a DataFrame backed by its output.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with short_lived_stages(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def run_staged_steps(
    rows: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    store: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Apply the steps in order, staging each result, and return the final DataFrame.

    Once a step's result is written, the previous result and the step's intermediate staging tables are deleted,
    so disk usage does not accumulate across steps. ``store`` must be :func:`stage` or end by calling it.
    """
    spark, latest_result_paths = rows.sparkSession, []
    for step in steps:
        with short_lived_stages(spark):
            staging_paths = _scoped_staging_paths.get()
            staging_paths.extend(latest_result_paths)
            rows = store(step(rows))
            latest_result_paths = [staging_paths.pop()]
    for scratch in latest_result_paths:
        _register_cleanup(spark, scratch)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a block and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
