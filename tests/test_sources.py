"""Tests for CSV I/O, input directories, staging, the keyed table and the database sink."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursegauge.operators.concurrency import run_concurrently
from coursegauge.sources import csv_files, storage
from coursegauge.sources.database import SETTINGS_PREFIX, Database
from coursegauge.sources.folders import InputReader
from coursegauge.sources.keyed_table import KeyedTable
from coursegauge.sources.schemas import MissingColumnsError
from tests.awkward_rows import EDGE_CASE_TEXTS
from tests.comparison import list_staging_dirs, collect_sorted_tuples
from tests.session_settings import configured


def read_with_csv_module(directory: Path) -> list[list[list[str]]]:
    """Return the records of each CSV file, parsed with the standard library reader."""
    records_per_file = []
    for part_path in sorted(directory.glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as file:
            records_per_file.append(list(csv.reader(file)))
    return records_per_file


@given(st.lists(st.text(alphabet='",\\\r\n \t#a가\x00\ufeff') | st.text(), min_size=40))
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [
        (text, index, text) for index, text in enumerate([*EDGE_CASE_TEXTS, *texts])
    ]
    df = spark.createDataFrame(rows, "first string, place bigint, last string")
    output_dir = tmp_path_factory.mktemp("texts")
    csv_files.write_csv(df, str(output_dir))
    assert collect_sorted_tuples(
        csv_files.read_csv(spark, str(output_dir), df.schema)
    ) == collect_sorted_tuples(df)
    records = sorted(
        (record for file in read_with_csv_module(output_dir) for record in file[1:]),
        key=lambda record: int(record[1]),
    )
    assert records == [[text or "", str(index), text or ""] for text, index, _ in rows]


def test_reads_external_csv_by_trimmed_header_names(spark, tmp_path):
    content = '\ufeff comment ,unused,\tcourse_id , rate\r\n"say ""hi""",x,4715.0,4.5\r\nN/A,y,9007199254740993,N/A\r\n'
    (tmp_path / "market_reviews.csv").write_bytes(content.encode())
    reader = InputReader(spark, tmp_path)
    assert collect_sorted_tuples(
        reader.table("market_reviews", "course_id", "comment", "rate")
    ) == [
        (4715, 'say "hi"', 4.5),
        (9007199254740993, "N/A", None),
    ]
    with pytest.raises(MissingColumnsError, match="review_id"):
        reader.table("market_reviews")
    with pytest.raises(FileNotFoundError, match="enrolments"):
        reader.table("enrolments")
    inferred_df = csv_files.read_csv(spark, str(tmp_path / "market_reviews.csv"))
    assert inferred_df.columns == ["comment", "unused", "course_id", "rate"]


def test_shards_with_different_headers_are_read_once_each(spark, tmp_path):
    (tmp_path / "word_vectors_1.csv").write_text('word,vector\na,"[1, 0.5]"\n')
    (tmp_path / "word_vectors_2.csv").write_text("vector,note,word\n[2],x,b\n")
    vectors = InputReader(spark, tmp_path).table("word_vectors")
    assert collect_sorted_tuples(vectors) == [("a", [1, 0.5]), ("b", [2])]
    paths = [str(tmp_path / f"word_vectors_{shard}.csv") for shard in (1, 1, 7)]
    assert collect_sorted_tuples(
        csv_files.read_csv_many(spark, paths, vectors.schema)
    ) == [("a", [1, 0.5])]
    assert csv_files.read_csv_many(spark, paths[2:], vectors.schema).isEmpty()


def test_parquet_is_validated_and_upcast_to_declared_schema(spark, tmp_path):
    spark.range(1).selectExpr("int(id) AS course_id").write.parquet(
        str(tmp_path / "market_reviews.parquet")
    )
    assert InputReader(spark, tmp_path).table(
        "market_reviews", "course_id"
    ).toArrow() == pa.table({"course_id": [0]})
    with pytest.raises(MissingColumnsError, match="comment"):
        InputReader(spark, tmp_path).table("market_reviews", "course_id", "comment")


def test_reads_partitioned_parquet_from_path_with_special_characters(spark, tmp_path):
    input_dir = tmp_path / "odd %20 name"
    word_lists = spark.createDataFrame(
        [("the", "stop")], "term string, list_name string"
    )
    word_lists.write.parquet(
        str(input_dir / "word_lists.parquet"), partitionBy="list_name"
    )
    assert collect_sorted_tuples(
        InputReader(spark, input_dir).table("word_lists", "term", "list_name")
    ) == [("the", "stop")]


@pytest.mark.parametrize("rows", [0, 25, csv_files.ROWS_PER_FILE + 5])
def test_export_writes_single_ordered_file_with_bom_at_any_size(spark, tmp_path, rows):
    exported_df = csv_files.export_csv(
        spark.range(rows, numPartitions=12 if rows < 100 else 1),
        str(tmp_path),
        bom=True,
    )
    (records,) = read_with_csv_module(tmp_path)
    assert records == [["\ufeffid"], *([str(row_id)] for row_id in range(rows))]
    assert exported_df.count() == rows and storage.is_complete(spark, str(tmp_path))


def test_ignores_files_without_numeric_shard_suffix(spark, tmp_path):
    for suffix in ("1", "20", "5000rows", "1_old_2"):
        (tmp_path / f"market_reviews_{suffix}.csv").write_text(f"comment\n{suffix}\n")
    assert collect_sorted_tuples(
        InputReader(spark, tmp_path).table("market_reviews", "comment")
    ) == [("1",), ("20",)]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.get_shared_root(session) == "hdfs:///shared"


def test_stage_writes_under_shared_root(spark):
    files = storage.stage(spark.range(3)).inputFiles()
    assert files
    assert all(
        storage.get_shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_short_lived_stages_deletes_only_tables_staged_in_scope(spark):
    outer_df = storage.stage(spark.range(3))
    with storage.short_lived_stages(spark):
        scoped_df = storage.stage(outer_df)
        assert scoped_df.count() == 3
    assert [
        storage.exists(spark, df.inputFiles()[0]) for df in (outer_df, scoped_df)
    ] == [True, False]


def test_concurrently_staged_tables_inherit_caller_cleanup_scope(spark):
    with storage.short_lived_stages(spark):
        staged_dfs = run_concurrently(
            spark,
            lambda: storage.stage(spark.range(3)),
            lambda: storage.stage(spark.range(4)),
        )
        assert [df.count() for df in staged_dfs] == [3, 4]
    assert not any(storage.exists(spark, df.inputFiles()[0]) for df in staged_dfs)


def test_run_staged_steps_retains_only_input_and_latest_result(spark):
    input_df = storage.stage(spark.range(3))
    initial_dirs = list_staging_dirs(spark)
    new_dir_counts = []

    def double_ids(df):
        new_dir_counts.append(len(list_staging_dirs(spark) - initial_dirs))
        return storage.stage(df).selectExpr("2 * id AS id")

    assert collect_sorted_tuples(
        storage.run_staged_steps(input_df, [double_ids] * 3)
    ) == [(0,), (8,), (16,)]
    assert (
        new_dir_counts == [0, 1, 1]
        and len(list_staging_dirs(spark) - initial_dirs) == 1
    )
    assert collect_sorted_tuples(storage.run_staged_steps(input_df, [])) == [
        (0,),
        (1,),
        (2,),
    ]


def test_run_staged_steps_cleans_up_on_failure(spark):
    def stage_and_fail(df):
        storage.stage(df)
        raise RuntimeError("stopped")

    initial_dirs = list_staging_dirs(spark)
    with pytest.raises(RuntimeError, match="stopped"):
        storage.run_staged_steps(spark.range(3), [storage.stage, stage_and_fail])
    assert list_staging_dirs(spark) == initial_dirs


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for batch_index, keys in enumerate([[1, 2, None], [2, 3], [None], [], [1]]):
        changes = dict.fromkeys(keys, batch_index or None)
        assert table.upsert(
            spark.createDataFrame(list(changes.items()), "key int, value int"),
            f"day/{batch_index} *-",
        )
        expected |= changes
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert not table.upsert(
        spark.createDataFrame([(9, 9)], "key int, value int"), "day/1 *-"
    )
    assert table.batches() == [f"day/{batch_index} *-" for batch_index in range(5)]


def test_small_batches_are_compacted_without_rewriting_large_keyed_table(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    expected = {}
    for batch_index, batch_size in enumerate([20_000, 3, 2, 1, 0, 15_000, 1]):
        changes = spark.range(batch_size, numPartitions=1).selectExpr(
            "id", f"xxhash64(id, {batch_index}) AS value"
        )
        table.upsert(changes, f"day{batch_index}")
        expected |= dict(collect_sorted_tuples(changes))
        if batch_index in (4, 6):
            assert (
                dict(
                    collect_sorted_tuples(
                        KeyedTable(spark, str(tmp_path), ["id"]).read()
                    )
                )
                == expected
            )
    version_types = [
        version_dir.name.split("-")[1] for version_dir in sorted(tmp_path.iterdir())
    ]
    assert version_types == [
        "snapshot",
        "changes",
        "merged",
        "changes",
        "merged",
        "changes",
        "snapshot",
    ]


def test_key_lookup_prunes_row_groups_by_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "200"}):
        table.upsert(
            spark.range(10_000).selectExpr("nullif(id, 0) AS id", "id AS value"), "all"
        )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(
            matching=spark.range(12).selectExpr("int(nullif(id, 0)) AS id")
        )
        assert dict(matched_df.collect()) == {
            value or None: value for value in range(12)
        }
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 3000
    assert table.read(matching=spark.range(0)).isEmpty()


def test_unbucketed_keyed_table_accepts_upserts(spark, tmp_path):
    spark.range(3).selectExpr("id", "0 AS value", "0 AS _version").write.parquet(
        f"{tmp_path}/0000000000-snapshot-old"
    )
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(1).selectExpr("id", "7 AS value"), "new")
    assert collect_sorted_tuples(table.read(matching=spark.range(2))) == [
        (0, 7),
        (1, 0),
    ]


def test_failed_batch_leaves_keyed_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])

    def accumulate_totals(df, batch_id):
        return table.accumulate(
            df,
            lambda combined_df: combined_df.groupBy("id").agg(
                F.sum("total").alias("total")
            ),
            batch_id,
        )

    accumulate_totals(spark.range(2).selectExpr("id", "1L AS total"), "first")
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(3).selectExpr(
                "id", "if(id = 2, raise_error('lost'), 5L) AS total"
            ),
            "second",
        )
    (tmp_path / "0000000001-changes-abandoned").mkdir()
    assert collect_sorted_tuples(table.read()) == [(0, 1), (1, 1)]
    assert [
        accumulate_totals(spark.range(1, 3).selectExpr("id", "5L AS total"), "second")
        for _ in range(2)
    ] == [True, False]
    assert collect_sorted_tuples(table.read()) == [(0, 1), (1, 6), (2, 5)]
    accumulate_totals(spark.range(1).selectExpr("id", "1L AS total"), "third")
    assert table.batches() == ["first", "second", "third"]


def test_database_overwrite_replaces_rows_and_schema(spark):
    url = Database.in_memory(spark).url
    # Dummy credentials, used only in this test.
    with configured(
        spark, {f"{SETTINGS_PREFIX}url": url, f"{SETTINGS_PREFIX}password": "made-up"}
    ):
        database = Database.from_session(spark)
    assert (database.url, database.properties) == (url, {"password": "made-up"})
    assert "made-up" not in repr(database)
    database.overwrite(
        spark.range(50).selectExpr("id", "'old' AS note"), "details", "id"
    )
    stored_df = database.overwrite(
        spark.createDataFrame([(2**62, 0.1), (-4, None)], "id bigint, rating double"),
        "details",
        "id",
    )
    assert collect_sorted_tuples(stored_df) == [(-4, None), (2**62, 0.1)]
