"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from recallhouse import plain_sql
from recallhouse.analytics import queries
from tests.comparing import run_duckdb, rows


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_folder):
    return f"{data_dir}/sf0.1" if request.param == "sample" else odd_folder


def query_exact_rows(folder, sql):
    return sorted(tuple(row.values()) for row in run_duckdb(folder, sql).to_pylist())


def assert_close_counts(approx_rows, exact_rows, num_exact_cols):
    assert len(approx_rows) == len(exact_rows)
    for actual, expected in zip(approx_rows, exact_rows):
        assert actual[:num_exact_cols] == expected[:num_exact_cols]
        assert actual[num_exact_cols:] == pytest.approx(
            expected[num_exact_cols:], rel=0.03
        )


def test_monthly_reach(spark, folder):
    exact_rows = query_exact_rows(
        folder,
        f"""SELECT language, coalesce(month, 'all') AS period, count(*) AS reviews,
                   count(DISTINCT (collection_id, note_id)) AS notes,
                   count(DISTINCT collection_id) AS learners
            FROM (SELECT *, strftime(review_date, '%Y-%m') AS month
                  FROM ({plain_sql.build_statement("staged_reviews")}) WHERE note_id IS NOT NULL)
            GROUP BY language, ROLLUP (month)""",
    )
    assert_close_counts(
        rows(queries.approx_monthly_reach(spark, folder)), exact_rows, 3
    )


def test_rolling_active_cards(spark, folder):
    exact_rows = query_exact_rows(
        folder,
        """SELECT day + age AS study_date, sum(n) FILTER (age = 0) AS reviews,
                  count(DISTINCT card) FILTER (age < 1) AS day_cards,
                  count(DISTINCT card) FILTER (age < 7) AS week_cards,
                  count(DISTINCT card) AS month_cards
           FROM (SELECT *, unnest(range(30))::INTEGER AS age
                 FROM (SELECT epoch_ms(id)::DATE AS day, count(*) AS n,
                              dense_rank() OVER (ORDER BY collection_id, cid) AS card
                       FROM revlog WHERE cid IS NOT NULL GROUP BY day, collection_id, cid))
           GROUP BY study_date HAVING reviews > 0""",
    )
    assert_close_counts(
        rows(queries.approx_rolling_active_cards(spark, folder)), exact_rows, 2
    )


def test_answer_time_quantiles(spark, folder):
    groups = query_exact_rows(
        folder,
        """SELECT type, ease, list(time ORDER BY time) FROM revlog
           WHERE type IS NOT NULL AND ease IS NOT NULL AND time >= 0 GROUP BY ALL""",
    )
    approx_rows = rows(queries.approx_answer_time_quantiles(spark, folder))
    for (*key, times), row in zip(groups, approx_rows, strict=True):
        assert row[:3] == (*key, len(times))
        rank_tolerance = 0.001 * len(times) + 1
        for quantile, seconds in zip((0.5, 0.9, 0.99), row[3:]):
            time_ms = seconds * 1000
            min_rank = bisect_left(times, time_ms) + 1
            max_rank = bisect_right(times, time_ms)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(times)
                <= max_rank + rank_tolerance
            )
