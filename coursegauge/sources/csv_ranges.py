"""Split large multi-line CSV files into records in parallel.

Spark reads such a file in a single task, because a line break may be inside a quoted field and that depends on
the preceding text. This module reads the file once, as plain lines in byte ranges (based on Ge et al., 2019).
Each range's lines are joined, numbered and summarised for both possible start states (inside and outside quotes),
then staged. A prefix scan over the summaries resolves each range's start state and first record number. The two
states quickly converge on the same record boundaries, so only records near a range or batch boundary are
fragmented, and only those are shuffled. All files are processed in the same pass.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.sources import storage

RANGE_BYTES = 128 << 20

# A quote is only an opening quote at the start of a field, so one in unquoted text (5" disk) leaves the state as is.
_INSIDE = '(?:[^"]|"")*'
_PLAIN = '(?:[^",][^,]*)?'
_OPEN_QUOTE_PATTERN = f'(?:(?:"{_INSIDE}")?{_PLAIN},)*"{_INSIDE}'
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_OPEN_QUOTE_PATTERN}$",
    f'^{_INSIDE}(?:"{_PLAIN},{_OPEN_QUOTE_PATTERN})?$',
)

# A range is keyed by (file path hash, start byte offset).
_RangeKey = tuple[int, int]

# Each row is either a record fragment, described for both start states, or a range summary (non-null ``name``).
_FRAGMENT_SCHEMA = (
    "turn int, source bigint, range bigint, place bigint, number_outside bigint, number_inside bigint, "
    "cut_outside boolean, cut_inside boolean, record binary, name string, exits array<boolean>, counts array<bigint>"
)

# Headers, partial records and summaries are at the ends of a range. Small Parquet pages let scans skip the rest.
_PARQUET_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "2000",
}


def split_records(
    spark: SparkSession,
    paths: Sequence[str],
    min_ranges: int = 1,
    mark_headers: bool = False,
) -> DataFrame:
    """Return ``(file, number, record)`` with the raw text of each record, numbered from 0 within its file.

    Files are read in at least ``min_ranges`` byte ranges of at most 128 MB; the ranges do not affect the result.
    Records end with LF or CRLF, and empty lines between them are skipped. An unterminated quote ends at the end
    of its file. A non-splittable compressed file is read as one range. ``mark_headers`` adds a ``header`` column
    for filtering to the first record of each file without a full scan.
    """
    range_bytes = max(
        min(
            sum(storage.get_size_bytes(spark, path) for path in paths) // min_ranges,
            RANGE_BYTES,
        ),
        1,
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(range_bytes),
        "spark.sql.files.minPartitionNum": "1",
    }
    text_df = settings.clone_session(spark, split_conf).read.text(
        list(paths), lineSep="\n"
    )
    lines_df = text_df.selectExpr(
        "xxhash64(_metadata.file_path) AS source",
        "_metadata.file_block_start AS range",
        "binary(value) AS line",
    )
    joined_df = _pieces(lines_df)
    staging_path = f"{storage.create_scratch_dir(spark)}/pieces"
    joined_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(staging_path)
    resolved_df, quoted_starts = _resolve_range_start_states(
        spark.read.schema(joined_df.schema).parquet(staging_path)
    )
    numbered_df = resolved_df.withColumn(
        "number", F.expr("before + if(quoted, number_inside, number_outside)")
    )
    fragments_df = numbered_df.filter("number IS NOT NULL")
    is_partial = F.expr("if(quoted, cut_inside, cut_outside)")

    # The predicates on staged columns are logically redundant, but pushing them down skips nearly all pages.
    may_be_partial = F.col("cut_outside") | (
        F.col("cut_inside") & F.col("range").isin(quoted_starts)
    )
    complete_df = fragments_df.filter(~is_partial).selectExpr(
        "file", "number", "record", "number = 0 AND number_outside = 0 AS header"
    )

    record = F.col("record")
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("range", "place", "record"))
    )["record"]
    reassembled_df = (
        fragments_df.filter(is_partial & may_be_partial)
        .groupBy("file", "number")
        .agg(F.array_join(sorted_fragments, "\n").alias("record"))
    )
    without_trailing_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    records_df = complete_df.union(
        reassembled_df.withColumn("header", F.expr("number = 0"))
    ).withColumn("record", without_trailing_cr)
    return records_df if mark_headers else records_df.drop("header")


class _LineBatch:
    """A batch of consecutive lines from one range, with each line's quote-state transition."""

    def __init__(self, lines: pa.Array):
        lines = lines.cast(pa.large_binary())
        _, offsets, data = lines.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            lines.offset : lines.offset + len(lines) + 1
        ]
        quote_offsets = offsets[0] + np.flatnonzero(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]] == ord('"')
        )
        has_quote = np.diff(np.searchsorted(quote_offsets, offsets)) > 0
        # Lines without quotes cannot change the state, so skip the regex match for them.
        self._exits = [
            np.full(len(lines), start_state) for start_state in (False, True)
        ]
        lines_with_quotes = lines.filter(has_quote)
        for end_states, pattern in zip(
            self._exits, _ENDS_IN_QUOTES_PATTERNS, strict=True
        ):
            end_states[has_quote] = pc.match_substring_regex(
                lines_with_quotes, pattern
            ).to_numpy(False)
        self._filled = (np.diff(offsets) > 0) & pc.not_equal(
            lines, pa.scalar(b"\r", lines.type)
        ).to_numpy(False)

    def follow(self, starts_in_quotes: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the quote state before each line and after the last, and a mask of lines that start a record.

        A line preserves, flips or resets the state, so each state is the last reset value XOR the flips since then.
        """
        from_outside, from_inside = (
            np.append(starts_in_quotes, end_states) for end_states in self._exits
        )
        flip_counts = np.cumsum(from_outside & ~from_inside)
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(flip_counts)), 0)
        )
        states = from_outside[last_reset] ^ (
            (flip_counts - flip_counts[last_reset]) % 2 == 1
        )
        return states, ~states[:-1] & self._filled


def _split_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_RangeKey, pa.RecordBatch]]:
    for batch in batches:
        sources = batch["source"].to_numpy()
        range_starts = batch["range"].to_numpy()
        boundaries = np.flatnonzero(np.diff(sources) | np.diff(range_starts)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (int(sources[start]), int(range_starts[start])), batch[start:end]


def _resolve_range_start_states(staged_df: DataFrame) -> tuple[DataFrame, set[int]]:
    """Add each range's ``file``, start state (``quoted``) and count of records started earlier in the file (``before``).

    Also returns the byte offsets of the ranges that start inside quotes. Collects one small row per range, which
    is less than the driver already holds to schedule their tasks.
    """
    summaries_df = staged_df.filter("name IS NOT NULL").select(
        "source", "range", "task", "turn", "name", "exits", "counts"
    )
    files = []
    states_by_task = defaultdict(dict)
    quoted_starts = set()
    for (
        source,
        range_start,
        task,
        range_index,
        file_name,
        end_states,
        record_counts,
    ) in sorted(summaries_df.collect()):
        if range_start == 0:
            file_index = len(files)
            in_quotes = False
            record_offset = 0
            files.append(file_name)
        if in_quotes:
            quoted_starts.add(range_start)
        states_by_task[task][range_index] = {
            "file": file_index,
            "quoted": in_quotes,
            "before": record_offset,
        }
        in_quotes, record_offset = (
            end_states[in_quotes],
            record_offset + record_counts[in_quotes],
        )

    ordered_states = [
        [state for _, state in sorted(states_by_task[task].items())]
        for task in range(max(states_by_task, default=-1) + 1)
    ]
    state_lookup = F.from_json(
        F.lit(json.dumps(ordered_states)),
        "array<array<struct<file int, quoted boolean, before bigint>>>",
    )
    state = state_lookup[F.col("task")][F.col("turn")]
    file_names = F.from_json(F.lit(json.dumps(files)), "array<string>")
    state_cols = {
        "file": file_names[state["file"]],
        "quoted": state["quoted"],
        "before": state["before"],
    }
    return staged_df.withColumns(state_cols), quoted_starts


def _pieces(lines_df: DataFrame) -> DataFrame:
    """Join lines that share a record under both start states into fragments, and emit a summary after each range.

    Record numbers are relative to the first record that starts in the range, and are null for skipped lines.
    ``cut_*`` flags a partial record. A range is identified by its ``task`` and its index within that task (``turn``).
    """

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_index, ((source, range_start), range_batches) in enumerate(
            groupby(_split_batches_by_range(batches), itemgetter(0))
        ):
            end_states = np.array([False, True])
            record_counts = np.zeros(2, np.int64)
            line_offset = 0
            for _, batch in range_batches:
                lines = batch["line"]
                file_name = batch["name"][0].as_py()
                # These arrays have one row per start state: outside quotes, then inside.
                states, is_record_start = map(
                    np.array,
                    zip(*map(_LineBatch(lines).follow, end_states), strict=True),
                )
                offsets = np.flatnonzero(
                    np.r_[True, ~states[:, 1:-1].all(axis=0), True]
                )
                starts, ends = offsets[:-1], offsets[1:]
                record_numbers = (
                    record_counts[:, None]
                    - 1
                    + np.cumsum(is_record_start, axis=1)[:, starts]
                )
                is_skipped = ~is_record_start[:, starts] & ~states[:, starts]
                is_partial = states[:, starts] | states[:, ends]
                grouped_lines = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), lines
                )
                fragments = pa.record_batch(
                    {
                        "turn": np.full(len(starts), range_index, np.int32),
                        "source": np.full(len(starts), source),
                        "range": np.full(len(starts), range_start),
                        "place": line_offset + starts,
                        "number_outside": pa.array(
                            record_numbers[0], mask=is_skipped[0]
                        ),
                        "number_inside": pa.array(
                            record_numbers[1], mask=is_skipped[1]
                        ),
                        "cut_outside": is_partial[0],
                        "cut_inside": is_partial[1],
                        "record": pc.binary_join(
                            grouped_lines, pa.scalar(b"\n", lines.type)
                        ),
                        "name": pa.nulls(len(starts), pa.string()),
                        "exits": pa.nulls(len(starts), pa.list_(pa.bool_())),
                        "counts": pa.nulls(len(starts), pa.list_(pa.int64())),
                    }
                )
                yield fragments
                end_states = states[:, -1]
                record_counts = record_counts + is_record_start.sum(axis=1)
                line_offset = line_offset + len(lines)
            summary = dict(
                turn=range_index,
                source=source,
                range=range_start,
                name=file_name,
                exits=end_states.tolist(),
                counts=record_counts,
            )
            yield pa.RecordBatch.from_pylist([summary], fragments.schema)

    with_file_name_df = lines_df.withColumn(
        "name", F.expr("if(range = 0, input_file_name(), '')")
    )
    fragments_df = with_file_name_df.mapInArrow(build_fragments, _FRAGMENT_SCHEMA)
    return fragments_df.withColumns(
        {"record": F.col("record").cast("string"), "task": F.spark_partition_id()}
    )
