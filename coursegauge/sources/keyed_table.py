"""A Parquet table that supports idempotent, batch-wise upserts by key."""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators.keyed import last_per_key, null_safe_join_condition
from coursegauge.sources import storage

NUM_BUCKETS = 1024

_VERSION, _BUCKET = "_version", "_bucket"
_SNAPSHOT = "snapshot"
_MERGED = "merged"
_CHANGES = "changes"

# The table is fully rewritten only once the deltas since the last snapshot reach this fraction of the snapshot's size.
_COMPACTION_THRESHOLD = 0.25


class _Version(NamedTuple):
    number: int
    kind: str
    batch: str
    path: str


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS)).cast("int")


def _get_active_paths(versions: list[_Version]) -> list[str]:
    """Return the directories that hold the current rows: the latest snapshot first, then its deltas."""
    snapshot = max(version for version in versions if version.kind == _SNAPSHOT)
    last_compaction = max(
        version.number for version in versions if version.kind != _CHANGES
    )
    return [
        version.path
        for version in versions
        if version == snapshot or version.number >= last_compaction
    ]


def _filter_by_key_buckets(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter a scan to the buckets of the lookup keys, using a predicate pushed down to Parquet row groups."""
    buckets = (
        lookup_df.select(_bucket(F.col(key).cast(df.schema[key].dataType)))
        .distinct()
        .collect()
    )
    in_list = ", ".join(str(bucket) for (bucket,) in buckets) or "NULL"
    return df.filter(f"{_BUCKET} IN ({in_list})")


class KeyedTable:
    """A merge-on-read table: each batch writes a delta directory, and reads return the latest row per key.

    A directory is visible only once Spark has written its success marker, so an interrupted write
    leaves the table unchanged. The directory name includes the batch ID, so applying a batch and
    recording it are one atomic step. Nothing is ever deleted, and concurrent writers are not supported.

    To keep reads fast, every ``snapshot_every``-th batch compacts the deltas since the last snapshot,
    or writes a new snapshot if they are large relative to it. Both are clustered by a hash bucket of
    the first key, so looking up a batch's keys skips the Parquet row groups of all other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._reader = spark.read

    def _versions(self) -> list[_Version]:
        """Return the committed versions, oldest first, using a single directory listing."""
        versions = []
        for version_dir in storage.glob(self.spark, f"{self.path}/[0-9]*"):
            number, kind, batch = version_dir.rpartition("/")[2].split("-", 2)
            versions.append(_Version(int(number), kind, unquote(batch), version_dir))
        # A failed write is either the latest directory or shares its version number with a retry.
        attempts = Counter(version.number for version in versions)
        unverified = {
            number
            for number, count in attempts.items()
            if count > 1 or number == versions[-1].number
        }
        return [
            v
            for v in versions
            if v.number not in unverified or storage.is_complete(self.spark, v.path)
        ]

    def batches(self) -> list[str]:
        """Return the IDs of the applied batches, oldest first."""
        return [version.batch for version in self._versions()]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on the key columns it contains."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"No batch has been written to {self.path}")
        active_paths = _get_active_paths(versions)
        df = self._reader.parquet(*active_paths)
        if matching is not None:
            join_keys = [key for key in self.keys if key in matching.columns]
            # A table written without the bucket column gains it with its next snapshot.
            if (
                self.keys[0] in join_keys
                and _BUCKET in self.spark.read.parquet(active_paths[0]).columns
            ):
                df = _filter_by_key_buckets(df, matching, self.keys[0])
            df = df.join(
                matching, null_safe_join_condition(df, matching, join_keys), "left_semi"
            )
        return (
            last_per_key(df, self.keys, _VERSION) if len(active_paths) > 1 else df
        ).drop(_VERSION, _BUCKET)

    def upsert(self, changes_df: DataFrame, batch: str) -> bool:
        """Insert or replace rows, one per key. Return False if the batch was already applied."""
        versions = self._versions()
        if any(version.batch == batch for version in versions):
            return False
        next_version = versions[-1].number + 1 if versions else 0
        kind, compact_paths = (
            (_CHANGES, [])
            if next_version % self.snapshot_every
            else self._compaction(versions)
        )
        df = changes_df.withColumn(_VERSION, F.lit(next_version))
        if compact_paths:
            df = last_per_key(
                df.unionByName(self._reader.parquet(*compact_paths).drop(_BUCKET)),
                self.keys,
                _VERSION,
            )
        df = df.withColumn(_BUCKET, _bucket(F.col(self.keys[0])))
        if kind != _CHANGES:
            df = df.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET)
        self._reader = self.spark.read.schema(df.schema)
        return storage.write_once(
            df, f"{self.path}/{next_version:010d}-{kind}-{quote(batch, safe='')}"
        )

    def _compaction(self, versions: list[_Version]) -> tuple[str, list[str]]:
        """Plan a compaction: return the kind of version to write and the directories to compact into it."""
        if not versions:
            return _SNAPSHOT, []
        paths = _get_active_paths(versions)
        snapshot_size, *delta_sizes = (
            storage.get_size_bytes(self.spark, path) for path in paths
        )
        return (
            (_SNAPSHOT, paths)
            if sum(delta_sizes) >= _COMPACTION_THRESHOLD * snapshot_size
            else (_MERGED, paths[1:])
        )

    def accumulate(
        self,
        partial_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: str,
    ) -> bool:
        """Merge a batch's partial aggregates into the stored ones, unless the batch was already applied.

        ``merge_fn`` receives the union of the partial aggregates and the stored rows with the same keys,
        and must return one row per key.
        """
        applied_batches = self.batches()
        if batch in applied_batches:
            return False
        if not applied_batches:
            return self.upsert(merge_fn(partial_df), batch)
        with storage.cached(partial_df):
            existing_df = self.read(matching=partial_df.select(*self.keys)).select(
                *partial_df.columns
            )
            return self.upsert(merge_fn(existing_df.unionByName(partial_df)), batch)
