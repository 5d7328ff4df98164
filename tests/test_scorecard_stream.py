"""Tests for where the streaming scorecard stores totals, and that word list changes never double-count a review."""

import pyarrow.parquet as pq
import pytest

from coursegauge import settings
from coursegauge.plans.scorecards_sql import ACADEMY_SCORECARD
from coursegauge.sources.keyed_table import KeyedTable
from coursegauge.streaming import jobs
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    fetch_sql_rows,
)
from tests.session_settings import configured

FORCE_TERM_JOIN_CONFIG = {settings.INLINE_TERMS: "1"}


@pytest.fixture
def deliver(spark, tiny, tmp_path):
    """Return a function that lands one half of the reviews, if absent, and runs the stream with the given config."""
    reviews = pq.read_table(f"{tiny}/academy_reviews.parquet")
    landing_dir = tmp_path / "landing/academy_reviews"
    landing_dir.mkdir(parents=True)

    def run_stream(half_index: int, config: dict[str, str]) -> list[dict]:
        if not (file := landing_dir / f"{half_index}.parquet").exists():
            pq.write_table(reviews[half_index::2], file)
        with configured(spark, config):
            return collect_dicts(
                jobs.follow_course_scorecard(
                    spark, tiny, str(tmp_path / "out"), str(landing_dir.parent)
                )
            )

    return run_stream


def test_keeps_totals_in_state_store_without_reading_scorecard(
    deliver, tiny, monkeypatch
):
    monkeypatch.delattr(KeyedTable, "accumulate")
    deliver(0, {})
    with pytest.raises(ValueError, match=settings.INLINE_TERMS):
        deliver(1, FORCE_TERM_JOIN_CONFIG)
    assert_same_rows(
        deliver(1, {}), fetch_sql_rows(connect_duckdb(tiny), ACADEMY_SCORECARD)
    )


def test_stream_started_with_term_join_resumes_from_stored_totals(deliver, tiny):
    deliver(0, FORCE_TERM_JOIN_CONFIG)
    assert_same_rows(
        deliver(1, {}), fetch_sql_rows(connect_duckdb(tiny), ACADEMY_SCORECARD)
    )
