"""Tests for reading CSV files in byte ranges against sequential reads. The malformed inputs are synthetic."""

import csv
import gzip
import io
import random
from itertools import chain

import pytest
from pyspark.sql.types import StructType

from coursegauge import cli, settings
from coursegauge.plans import imports
from coursegauge.sources import csv_files
from coursegauge.sources.csv_ranges import split_records
from coursegauge.sources.folders import InputReader
from coursegauge.sources.schemas import MissingColumnsError, declared
from tests.awkward_rows import EDGE_CASE_TEXTS
from tests.comparison import list_staging_dirs, collect_sorted_tuples
from tests.session_settings import configured

SCHEMA = StructType().add("first", "string").add("place", "long").add("last", "string")


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    alphabet = '"",,\\\r\n\n #a가😀\x00\ufeff\uffff'
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(150)
    ]
    return [
        *[text and text[:200] for text in EDGE_CASE_TEXTS],
        *random_texts,
        'a,7,b\r\n"c",8,"d"\n\n' * 60,
        "\uffff",
    ]


def field(text: str | None) -> str:
    skip_quoting = text is None or (text and not set(text) & set('",\r\n'))
    return text or "" if skip_quoting else '"' + text.replace('"', '""') + '"'


@pytest.mark.parametrize("ending, ranges, batch", [("\n", 1, 3), ("\r\n", 67, 10_000)])
def test_rows_are_independent_of_range_count_and_batch_size(
    spark, tmp_path, ending, ranges, batch
):
    rows = [
        (text, position, text)
        for position, text in enumerate(make_edge_case_texts(), 1)
    ]
    records = [
        f"{field(first)},x,{position}.0,{field(last)}" for first, position, last in rows
    ]
    file = tmp_path / "texts.csv"
    file.write_bytes(
        ending.join(
            ['\ufeff first ,"a,\nb",place, last', *records[:9], "", *records[9:]]
        ).encode()
    )
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}
    ):
        result_df = csv_files.read_csv_in_ranges(spark, str(file), SCHEMA, ranges)
    assert collect_sorted_tuples(result_df) == [(row[1], *row) for row in rows]
    assert len(result_df.inputFiles()) >= 0.8 * ranges


def test_splitting_at_every_byte_matches_python_csv_reader(spark, tmp_path):
    text = 'h\r\n5" disk,"a""\r\n가"\n\n"b"c,"\n,\n"""\r\n"cut\noff'
    (tmp_path / "odd.csv").write_bytes(text.encode())
    records = collect_sorted_tuples(
        split_records(spark, [str(tmp_path / "odd.csv")], min_ranges=1000).drop("file")
    )
    expected = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    assert [(index, *csv.reader([record])) for index, record in records] == list(
        enumerate(expected)
    )


def test_source_file_is_scanned_once(spark, tmp_path, monkeypatch):
    (file := tmp_path / "once.csv").write_text(
        "first,place,last\n" + '"a\nb",1,\n' * 40
    )
    dataframe_cls = type(spark.range(0))
    original = dataframe_cls.mapInArrow
    scanned_files = []

    def spy_map_in_arrow(lines_df, *args):
        scanned_files.extend(lines_df.inputFiles())
        return original(lines_df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    result_df = csv_files.read_csv_in_ranges(spark, str(file), SCHEMA, 8)
    assert collect_sorted_tuples(result_df) == [
        (row_number, "a\nb", 1, None) for row_number in range(1, 41)
    ]
    assert (
        scanned_files == [file.as_uri()] and file.as_uri() not in result_df.inputFiles()
    )


@pytest.mark.parametrize("ranges", [1, 23])
def test_finds_records_and_headers_when_quote_state_is_ambiguous(
    spark, tmp_path, ranges
):
    rng = random.Random(2)
    texts = [
        "h\n" + "a,b\n\n" * 60,
        '"\n\n"\n' * 70,
        "\n" * 300 + '"' + "h\n" * 200 + '"\nlast',
    ]
    texts += [
        "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "a"], k=400)) + "a"
        for _ in range(5)
    ]
    files = [tmp_path / f"{index}.csv" for index in range(len(texts))]
    for file, text in zip(files, texts, strict=True):
        file.write_bytes(text.encode())
    records = collect_sorted_tuples(
        split_records(spark, list(map(str, files)), ranges, mark_headers=True)
    )
    assert [
        (file, index, *csv.reader([record]), is_header)
        for file, index, record, is_header in records
    ] == [
        (file.as_uri(), index, row, index == 0)
        for file, text in zip(files, texts, strict=True)
        for index, row in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]


def test_input_reader_splits_large_files_and_matches_sequential_read(
    spark, awkward, tmp_path
):
    reviews_df = InputReader(spark, awkward).table("market_reviews")
    csv_files.export_csv(reviews_df, str(tmp_path / "export"))
    (part_file,) = (tmp_path / "export").glob("part-*")
    (tmp_path / "market_reviews_1.csv").write_bytes(part_file.read_bytes())
    (tmp_path / "market_reviews_2.csv").write_text(
        ",".join(reviews_df.columns) + "\n-7,,,,,short,\n"
    )
    sequential_df = InputReader(spark, tmp_path).table("market_reviews")
    with configured(spark, {settings.CSV_BYTES_PER_TASK: "1000"}):
        split_df = InputReader(spark, tmp_path).table("market_reviews")
    assert [file for file in split_df.inputFiles() if file.endswith(".csv")] == [
        f"file://{tmp_path}/market_reviews_2.csv"
    ]
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(sequential_df)
    assert collect_sorted_tuples(
        split_df.filter("review_id != -7")
    ) == collect_sorted_tuples(reviews_df)


def test_many_equally_sized_files_are_not_split(spark, tmp_path):
    files = [tmp_path / f"{index}.csv" for index in range(9)]
    for file in files:
        file.write_text("first,place,last\na,1,b\n")
    with configured(spark, {settings.CSV_BYTES_PER_TASK: "1"}):
        result_df = csv_files.read_csv(spark, list(map(str, files)), SCHEMA)
    assert sorted(result_df.inputFiles()) == [file.as_uri() for file in files]


def test_high_parallelism_splits_many_files_in_the_same_two_passes(spark, tmp_path):
    rows = [
        (text, position, text) for position, text in enumerate(make_edge_case_texts())
    ]
    for file_index in range(12):
        records = [
            f"{field(first)},{position},{field(last)}\n"
            for first, position, last in rows[file_index::12]
        ]
        (tmp_path / f"{file_index}.csv").write_bytes(
            "".join(["first,place,last\n", *records]).encode()
        )
    for name, text in {
        "_notes": "not,a,record",
        ".hidden": "nor,is,this",
        "empty.csv": "",
    }.items():
        (tmp_path / name).write_text(text)
    initial_staging_dirs = list_staging_dirs(spark)
    with configured(
        spark, {settings.CSV_BYTES_PER_TASK: "1", settings.SHUFFLE_PARTITIONS: "6000"}
    ):
        result_df = csv_files.read_csv(spark, str(tmp_path), SCHEMA)
    assert len(list_staging_dirs(spark) - initial_staging_dirs) == 1 and not any(
        file.endswith(".csv") for file in result_df.inputFiles()
    )
    assert sorted(collect_sorted_tuples(result_df), key=lambda row: row[1]) == rows


def test_split_files_use_their_own_headers_and_unclosed_quotes_end_at_eof(
    spark, tmp_path
):
    texts = [
        'first,place,last\na,1,"cut\noff',
        'last,extra,place,first\n"b\nc",x,2,"also\ncut',
        "first" + "\nd" * 20,
    ]
    paths = [str(tmp_path / f"{index}.csv") for index in range(3)]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_text(text)
    with configured(spark, {settings.CSV_BYTES_PER_TASK: "1"}):
        assert collect_sorted_tuples(csv_files.read_csv(spark, paths[:2], SCHEMA)) == [
            ("a", 1, "cut\noff"),
            ("also\ncut", 2, "b\nc"),
        ]
        with pytest.raises(MissingColumnsError):
            csv_files.read_csv(spark, paths, SCHEMA)


def test_partitioned_directory_preserves_partition_column(spark, tmp_path):
    (tmp_path / "last=z").mkdir()
    (tmp_path / "last=z/part.csv").write_text("first,place\na,1\n")
    with configured(spark, {settings.CSV_BYTES_PER_TASK: "1"}):
        assert collect_sorted_tuples(
            csv_files.read_csv(spark, str(tmp_path), SCHEMA)
        ) == [("a", 1, "z")]


def test_export_directory_rows_are_numbered_in_filename_order_regardless_of_splitting(
    spark, tmp_path
):
    titles = {
        "a 1": ["a"],
        "a 2": [f"b\n{n}" for n in range(30)],
        "a 3": ["c"],
        "a 4": [f"d\n{n}" for n in range(30)],
    }
    (export_dir := tmp_path / "market_courses.csv").mkdir()
    for name, file_titles in titles.items():
        (export_dir / f"{name}.csv").write_text(
            "title\n" + "".join(f'"{title}"\n' for title in file_titles)
        )
    with configured(spark, {settings.CSV_BYTES_PER_TASK: "100"}):
        imported_df = imports.import_exports(spark, str(tmp_path))
    assert collect_sorted_tuples(imported_df.select("seq", "title")) == list(
        enumerate(chain(*titles.values()), 1)
    )


def test_export_rows_are_numbered_consistently_across_split_and_unsplit_files(
    spark, tmp_path
):
    titles = {1: ["a"], 2: [f"line\n{index}" for index in range(30)], 10: ["z"]}
    for file_number, file_titles in titles.items():
        (tmp_path / f"market_courses_{file_number}.csv").write_text(
            "name\n" + "".join(f'"{title}"\n' for title in file_titles)
        )
    with configured(spark, {settings.CSV_BYTES_PER_TASK: "100"}):
        imported_df = imports.import_exports(spark, str(tmp_path), renames="name=title")
    assert collect_sorted_tuples(imported_df.select("seq", "title")) == list(
        enumerate([*titles[1], *titles[2], *titles[10]], 1)
    )


def test_reads_compressed_and_header_only_files_and_raises_on_missing_columns(
    spark, tmp_path
):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'last,place,first\n"a\nb",oops,c\nshort\n')
    )
    (tmp_path / "header.csv").write_text("first,place,last\n")
    (tmp_path / "nothing.csv").write_text("")
    gzip_df = csv_files.read_csv_in_ranges(
        spark, str(tmp_path / "packed.csv.gz"), SCHEMA, 8
    )
    assert collect_sorted_tuples(gzip_df) == [
        (1, "c", None, "a\nb"),
        (2, None, None, "short"),
    ]
    assert (
        collect_sorted_tuples(
            csv_files.read_csv_in_ranges(spark, str(tmp_path / "header.csv"), SCHEMA, 2)
        )
        == []
    )
    with pytest.raises(MissingColumnsError):
        csv_files.read_csv_in_ranges(spark, str(tmp_path / "nothing.csv"), SCHEMA)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_cli_splits_dump_into_shards_in_file_order(spark, tmp_path):
    comments = [
        [str(index % 7), f'says "{index}",\nin two lines']
        for index in range(250, 0, -1)
    ]
    with (tmp_path / "dump.csv").open("w", encoding="utf-8", newline="") as file:
        rows = (
            [1, course_id, 4.5, "2024-01-02T03:04:05Z", "", text, "en"]
            for course_id, text in comments
        )
        csv.writer(file).writerows([declared("market_reviews").names, *rows])
    output_dir = tmp_path / "out"
    cli.main(
        [
            "import_review_file",
            "--file",
            f"{tmp_path}/dump.csv",
            "--output",
            str(output_dir),
            "--shard-rows",
            "100",
        ]
    )
    for shard in (1, 2, 3):
        (part_file,) = output_dir.glob(f"review_shards.csv/shard={shard}/*.csv")
        with part_file.open(encoding="utf-8", newline="") as file:
            assert list(csv.reader(file)) == [
                ["course_id", "comment"],
                *comments[100 * (shard - 1) : 100 * shard],
            ]
    assert (
        InputReader(spark, output_dir)
        .table("market_reviews")
        .dropna(subset="created_at")
        .count()
        == 250
    )
