"""Tests for the jobs' side outputs and their recovery after a failure or restart."""

import inspect
import json
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from coursegauge import cli
from coursegauge.plans import (
    archive,
    catalogs,
    imports,
    ingestion,
    ingestion_sql,
    learners_sql,
    reviews,
    scorecards,
    scorecards_sql,
    skills_sql,
    tags,
    tags_sql,
    thumbnails,
)
from coursegauge.sources import csv_files, storage
from coursegauge.sources.folders import BuiltInTableWarning, InputReader
from coursegauge.sources.keyed_table import KeyedTable
from coursegauge.sources.schemas import declared
from coursegauge.streaming import jobs, jobs_sql
from coursegauge.streaming.runs import StreamRun
from tests.comparison import (
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
    list_staging_dirs,
    collect_sorted_tuples,
)


def report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def parquet(spark, output_dir: Path, name: str):
    return spark.read.parquet(str(output_dir / f"{name}.parquet"))


def test_cli_builds_scorecard_from_csv_inputs(spark, awkward, awkward_db, tmp_path):
    for name in ("market_reviews", "market_courses"):
        df = InputReader(spark, awkward).table(name)
        csv_files.write_csv(
            df.toDF(*[f" {column} " for column in df.columns]),
            str(tmp_path / f"{name}.csv"),
        )
    output_dir = tmp_path / "out"
    cli.main(
        [
            "market_scorecard_fixed_weights",
            "--input",
            str(tmp_path),
            "--input",
            awkward,
            "--output",
            str(output_dir),
        ]
    )
    actual = fetch_sql_rows(awkward_db, f"FROM '{output_dir}/scorecard.csv/*.csv'")
    assert_same_rows(
        actual, fetch_sql_rows(awkward_db, scorecards_sql.MARKET_SCORECARD)
    )


def test_cli_passes_options_and_writes_result_as_parquet(
    spark, awkward, awkward_db, tmp_path
):
    cli.main(
        [
            "skill_word_frequencies",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--count",
            "3",
        ]
    )
    expected = fetch_sql_rows(
        awkward_db, f"FROM ({skills_sql.SKILL_WORD_FREQUENCIES}) WHERE rank <= 3"
    )
    assert_same_rows(
        collect_dicts(parquet(spark, tmp_path, "skill_word_frequencies")), expected
    )


def test_keyword_lists_feed_the_tagging_stage(spark, awkward, awkward_db, tmp_path):
    tags.course_keywords_en(spark, awkward, tmp_path)
    tagged_df = tags.tags_from_keyword_lists(
        spark, [tmp_path, awkward], table="keyword_lists"
    )
    assert_same_rows(
        collect_dicts(tagged_df), fetch_sql_rows(awkward_db, tags_sql.ENGLISH_TAGS)
    )


def test_unparseable_pages_are_quarantined(spark, awkward, awkward_db, tmp_path):
    ingestion.ingest_review_pages(spark, awkward, tmp_path)
    sql = """FROM review_pages WHERE status = 200
             AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data.items') IS DISTINCT FROM 'ARRAY'"""
    assert_same_rows(
        collect_dicts(parquet(spark, tmp_path, "unreadable_pages")),
        fetch_sql_rows(awkward_db, sql),
    )


def test_each_review_is_written_to_exactly_one_validation_output(
    spark, awkward, tmp_path
):
    reviews.validate_market_reviews(spark, awkward, tmp_path)
    source_df = InputReader(spark, awkward).table("market_reviews")
    valid_df, quarantined_df = (
        parquet(spark, tmp_path, name)
        for name in ("valid_reviews", "quarantined_reviews")
    )
    assert collect_sorted_tuples(
        valid_df.union(quarantined_df.drop("verdict"))
    ) == collect_sorted_tuples(source_df.distinct())
    assert report(tmp_path) == {
        "rows_read": source_df.count(),
        "repeats_removed": source_df.count() - source_df.distinct().count(),
        "accepted": valid_df.count(),
        "quarantined": quarantined_df.count(),
    }


def test_invalid_catalog_rows_are_quarantined_with_raw_values(spark, awkward, tmp_path):
    invalid_df = catalogs.typed_academy_catalog(spark, awkward, tmp_path).filter(
        "lecture_id IS NULL OR size(bad_columns) > 0"
    )
    raw_df = (
        InputReader(spark, awkward)
        .table("academy_courses")
        .join(invalid_df, "seq", "left_semi")
    )
    assert collect_sorted_tuples(
        parquet(spark, tmp_path, "quarantined_courses").drop("bad_columns")
    ) == collect_sorted_tuples(raw_df)


def test_shards_respect_row_limit(spark, tiny, tmp_path):
    reviews.shard_and_merge_reviews(spark, tiny, tmp_path, shard_rows=100)
    shards_df = csv_files.read_written_csv(
        spark,
        str(tmp_path / "review_shards.csv"),
        declared("market_reviews", "course_id", "comment"),
    )
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            shards_df.selectExpr("input_file_name() AS file").groupBy("file").count()
        )
    ]
    assert max(sizes) == 100
    assert sum(sizes) == report(tmp_path)["source_rows"]


def test_rerun_overwrites_all_chunk_partitions(spark, tiny, tmp_path):
    chunks = {
        row["chunk"]
        for row in collect_dicts(
            reviews.chunk_reviews_by_course(spark, tiny, tmp_path, limit=100)
        )
    }
    assert len(list(tmp_path.glob("review_chunks.csv/chunk=*"))) == len(chunks) > 3
    reviews.chunk_reviews_by_course(spark, tiny, tmp_path)
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("review_chunks.csv/chunk=*")
    ] == ["chunk=1"]


def test_append_ignores_uncommitted_files_from_killed_run(spark, tiny, tmp_path):
    expected = collect_sorted_tuples(
        thumbnails.append_thumbnails(spark, tiny, tmp_path / "undisturbed")
    )
    # Simulate a run killed after task commit but before job commit moved the file into the output.
    uncommitted_dir = (
        tmp_path
        / "killed/courses_with_thumbnails.csv/_temporary/0/task_20240101000000_0001_m_000000"
    )
    shutil.copytree(
        tmp_path / "undisturbed/courses_with_thumbnails.csv", uncommitted_dir
    )
    assert (
        collect_sorted_tuples(
            thumbnails.append_thumbnails(spark, tiny, tmp_path / "killed")
        )
        == expected
    )


def test_repeated_merge_writes_no_rows(spark, awkward, tmp_path):
    first, second = (
        collect_sorted_tuples(archive.merge_reviews(spark, awkward, tmp_path))
        for _ in range(2)
    )
    assert first == second
    assert spark.read.parquet(str(max(tmp_path.glob("academy_archive/0*")))).isEmpty()


@pytest.mark.parametrize(("job", "left"), [(scorecards.market_scorecard_en, 0)])
def test_jobs_clean_up_staged_corpus_copies(spark, tiny, job, left):
    """The sentiment job retains its result and the IDs of duplicate reviews."""
    existing_dirs = list_staging_dirs(spark)
    assert collect_dicts(job(spark, tiny))
    assert len(list_staging_dirs(spark) - existing_dirs) == left


@pytest.mark.parametrize("stored_before_stop", [False, True])
def test_stream_processes_rows_exactly_once_after_mid_batch_failure(
    spark, tiny, tmp_path, monkeypatch, stored_before_stop
):
    def append_reviews(*id_day_pairs: tuple[int, int]):
        rows = [
            (
                review_id,
                None,
                4.0,
                datetime(2024, 1, day, 23, tzinfo=UTC),
                None,
                "",
                None,
            )
            for review_id, day in id_day_pairs
        ]
        df = spark.createDataFrame(rows, declared("market_reviews"))
        df.coalesce(1).write.parquet(
            str(tmp_path / "landing/market_reviews"), mode="append"
        )

    def run_stream():
        counts_df = jobs.follow_daily_review_counts(
            spark, tiny, str(tmp_path / "out"), str(tmp_path / "landing")
        )
        return collect_sorted_tuples(counts_df.select("day", "reviews"))

    original_upsert = KeyedTable.upsert

    def failing_upsert(table, changes, batch):
        if stored_before_stop:
            original_upsert(table, changes, batch)
        raise RuntimeError("stopped")

    append_reviews((1, 1), (2, 30))
    run_stream()
    append_reviews((1, 1), (3, 1))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        run_stream()
    append_reviews((3, 1), (4, 30))
    assert run_stream() == [(date(2024, 1, 1), 2), (date(2024, 1, 30), 2)]


STREAMING_JOBS = {
    jobs.follow_review_pages: (["review_pages"], jobs_sql.DISTINCT_CRAWLED_REVIEWS),
    jobs.follow_review_sentiment: (
        ["review_pages"],
        f"SELECT fetch_id, pos, comment FROM ({ingestion_sql.ALL_CRAWLED_REVIEWS}) WHERE comment NOT NULL",
    ),
    jobs.follow_course_scorecard: (
        ["academy_reviews"],
        scorecards_sql.ACADEMY_SCORECARD,
    ),
    jobs.follow_daily_review_counts: (["market_reviews"], jobs_sql.DAILY_REVIEW_COUNTS),
    jobs.follow_thumbnails: (["detail_responses"], jobs_sql.THUMBNAIL_STATES),
    jobs.follow_learner_profiles: (
        ["enrolments"],
        learners_sql.PROFILES_BY_EDITOR_TAGS,
    ),
    jobs.follow_crawl_health: (
        ["listing_pages", "review_pages", "detail_responses"],
        jobs_sql.HOURLY_CRAWL_HEALTH,
    ),
}


def test_batch_without_success_marker_is_not_read(spark, tmp_path):
    for batch_id in range(2):
        storage.write_once(
            spark.range(batch_id, batch_id + 1),
            str(tmp_path / f"rows.parquet/batch=batch{batch_id}"),
        )
    (tmp_path / "rows.parquet/batch=batch1/_SUCCESS").unlink()
    assert collect_sorted_tuples(
        StreamRun(spark, "unused", str(tmp_path)).appended("rows")
    ) == [(0,)]


def test_stream_ingests_files_of_any_age_and_checkpoints_state(spark, tiny, tmp_path):
    landing_dir = tmp_path / "landing/detail_responses"
    landing_dir.mkdir(parents=True)

    def ingest_and_count_attempts(filename: str, mtime: int) -> int:
        os.utime(
            shutil.copyfile(f"{tiny}/detail_responses.parquet", landing_dir / filename),
            (mtime, mtime),
        )
        states_df = jobs.follow_thumbnails(
            spark, tiny, str(tmp_path / "out"), str(landing_dir.parent)
        )
        return states_df.selectExpr("sum(attempts)").first()[0]

    initial_attempts = ingest_and_count_attempts("new.parquet", 1_700_000_000)
    assert (
        ingest_and_count_attempts("restored.parquet", 1_600_000_000)
        == 2 * initial_attempts
    )
    assert any(tmp_path.glob("out/checkpoints/**/*.changelog"))


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, awkward, awkward_db, tmp_path
):
    landing_dir = tmp_path / "landing/review_pages"
    landing_dir.mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.follow_review_pages,
            spark,
            str(tmp_path / "out"),
            str(landing_dir.parent),
            "1 second",
        )
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        try:
            for filename in ("first.parquet", "again.parquet"):
                shutil.copyfile(
                    f"{awkward}/review_pages.parquet", tmp_path / filename
                ).rename(landing_dir / filename)
                for query in spark.streams.active:
                    query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        collect_dicts(future.result()),
        fetch_sql_rows(awkward_db, jobs_sql.DISTINCT_CRAWLED_REVIEWS),
    )
    assert not parquet(spark, tmp_path / "out", "unreadable_pages").isEmpty()


def test_enrichment_reports_row_counts_before_and_after_join(
    spark, awkward, awkward_db, tmp_path
):
    catalogs.catalog_level_enrichment(spark, awkward, tmp_path)
    sql = f"""SELECT count(DISTINCT seq) AS rows_before_join, count(*) AS rows_after_join,
                     count(instructional_level) AS rows_with_level
              FROM market_courses LEFT JOIN ({ingestion_sql.ALL_LISTINGS}) l USING (id)"""
    assert [report(tmp_path)] == fetch_sql_rows(awkward_db, sql)


def test_listing_manifest_reports_missing_pages(spark, tmp_path):
    listing_body = '{"unit": {"items": []}}'
    responses = [
        ("discovery", "art", 1, 429, listing_body),
        ("discovery", "art", 1, 200, listing_body),
        ("discovery", "art", 3, 200, listing_body[:-1]),
        ("discovery", "art", 4, None, None),
        ("search", None, 2, 200, '{"data": {"items": [{}]}}'),
        ("catalog", None, 1, 200, listing_body),
        ("other", None, 0, 200, listing_body),
    ]
    pages_df = spark.createDataFrame(
        responses,
        declared("listing_pages", "kind", "category", "page", "status", "body"),
    )
    pages_df.write.parquet(str(tmp_path / "listing_pages.parquet"))
    manifest_df = ingestion.listing_page_manifest(spark, tmp_path, tmp_path)
    assert collect_sorted_tuples(manifest_df.filter("fetched")) == [
        ("discovery", "art", 1, True),
        ("search", None, 2, True),
    ]
    assert collect_sorted_tuples(
        csv_files.read_csv(spark, str(tmp_path / "pages_to_fetch.csv"))
    ) == [
        ("catalog", None, 1),
        *[("discovery", "art", page) for page in (2, 3, 4)],
        ("search", None, 1),
    ]


def test_apply_review_batch_is_idempotent_per_batch_name(spark, tiny, tmp_path):
    def apply_and_count_reviews(batch_name: str) -> int:
        return (
            scorecards.apply_review_batch(spark, tiny, tmp_path, batch_name)
            .selectExpr("sum(good + bad)")
            .first()[0]
        )

    first, replayed, second = map(
        apply_and_count_reviews, ["monday", "monday", "tuesday"]
    )
    assert (replayed, second) == (first, 2 * first)


def test_csv_exports_are_numbered_in_file_order_and_feed_the_scorecard(spark, tmp_path):
    files = {
        "market_courses_10": "stars,id\n1.0,7\n",
        "market_courses_2": " id , stars ,note\n"
        + '7.0,4.5,"two\nlines"\n9007199254740993.0,,\n'
        + "8,2.0,\n" * 4,
        "market_courses_5000rows": "id\n1\n",
        "academy_courses": "code,star_rate\n, 3.5 \n",
        "market_reviews": "course_id,comment\n7,easy\n7,\n",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    output_dir = tmp_path / "out"
    imported_df = imports.import_exports(
        spark, tmp_path, output_dir, renames="stars=avg_rating, code=lecture_id"
    )
    market_rows = [(7, 4.5), (9007199254740993, None), *[(8, 2.0)] * 4, (7, 1.0)]
    assert collect_sorted_tuples(
        imported_df.select("source", "seq", "course_id", "rating")
    ) == [
        ("academy_courses", 1, None, 3.5),
        *[("market_courses", seq, *row) for seq, row in enumerate(market_rows, 1)],
    ]
    stats = report(output_dir)["market_courses"]
    assert (stats["rows"], [row["seq"] for row in stats["last_rows"]]) == (
        7,
        [3, 4, 5, 6, 7],
    )
    assert collect_sorted_tuples(
        scorecards.market_scorecard_fixed_weights(spark, [output_dir, tmp_path])
    ) == [(7, 5, 3, 3, 3, 4.5, 2, 0)]


def test_missing_lexicon_warns_and_reports_built_in_fallback(
    spark, tiny, tmp_path, caplog
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for table in ("market_reviews", "market_courses"):
        shutil.copyfile(f"{tiny}/{table}.parquet", input_dir / f"{table}.parquet")
    with pytest.warns(BuiltInTableWarning, match="aspect_lexicon"):
        InputReader(spark, input_dir).table("aspect_lexicon")
    args = [
        "market_scorecard_fixed_weights",
        "--input",
        str(input_dir),
        "--output",
        str(output_dir),
    ]
    cli.main(args)
    assert (
        report(output_dir) == {"built_in_tables": ["aspect_lexicon"]}
        and "built-in" in caplog.text
    )
    cli.main([*args, "--input", tiny])
    assert report(output_dir) == {"built_in_tables": []}
