"""Tests for the rate limit audit of the download logs. The requests in this file are synthetic."""

import random
from datetime import timedelta

import pytest

from tests.brute_force.values import group_by
from tests.samples import make_download, page
from tests.support import assert_rows_equal, utc
from tests.test_plans import plan_of
from tradetrail.plans import request_limits
from tradetrail.sources.documents import THROTTLE_NOTICE
from tradetrail.sources.tables import read_table


def brute_force_request_audit(
    logs: dict[str, list[dict]], rate_limit: int, pause: int
) -> list[dict]:
    requests = {
        (source, row.get("fetch_id") or row["page_id"]): (
            row["fetched_at"],
            row.get("http_status") == 429 or THROTTLE_NOTICE in (row["body"] or ""),
        )
        for source, rows in logs.items()
        for row in rows
    }
    audit_rows = []
    for (source, request_id), (fetched_at, is_throttled) in requests.items():
        ages = [
            ((fetched_at - ts).total_seconds(), ts, throttled)
            for ts, throttled in requests.values()
        ]
        n_in_second = sum(0 <= age < 1 for age, _, _ in ages)
        throttled_at = max(
            (ts for age, ts, throttled in ages if throttled and 0 < age < pause),
            default=None,
        )
        audit_rows.append(
            {"source": source, "request_id": request_id, "fetched_at": fetched_at}
            | {"is_throttled": is_throttled, "n_in_second": n_in_second}
            | {
                "too_fast": n_in_second > rate_limit,
                "throttled_at": throttled_at,
                "in_pause": bool(throttled_at),
            }
        )
    return audit_rows


@pytest.mark.parametrize("pause", [1, 7])
def test_audit_matches_brute_force_at_window_boundaries(
    spark, tables, store_path, pause
):
    choice = random.Random(pause).choice

    def make_timestamp():
        micros = choice([0, 0, 1, 500_000, 999_999])
        return utc("1970-01-01") + timedelta(
            seconds=choice(range(-40, 40)), microseconds=micros
        )

    bodies = ["text", None, THROTTLE_NOTICE.lower()] * 15 + [
        f"<h1>{THROTTLE_NOTICE}</h1>"
    ]
    statuses = [200, 503, None] * 15 + [429]
    rows = {
        "filing_texts": [
            make_download("a", choice(bodies), choice(statuses), make_timestamp())
            for _ in range(300)
        ],
        "feed_pages": [
            page(page_id=n, body=choice(bodies), fetched_at=make_timestamp())
            for n in range(200)
        ],
    }
    rows["feed_pages"] *= 2
    folder = tables(**rows)
    logs = {
        table: read_table(spark, folder, table)
        for table in request_limits.REQUEST_LOG_TABLES
    }
    audit_df, report = request_limits.audit_requests(logs, store_path, 6, pause)

    expected = brute_force_request_audit(rows, 6, pause)
    assert len({(row["too_fast"], row["in_pause"]) for row in expected}) == 4
    assert_rows_equal(audit_df, expected)
    assert report == {
        source: {"n_requests": len(source_rows)}
        | {
            f"n_{rule}": sum(row[rule] for row in source_rows)
            for rule in ("too_fast", "in_pause")
        }
        for source, source_rows in group_by(expected, "source").items()
    }


def test_windows_avoid_single_partition_shuffle(spark, small_dir):
    logs = {
        table: read_table(spark, small_dir, table)
        for table in request_limits.REQUEST_LOG_TABLES
    }
    plan = plan_of(
        request_limits.flag_rate_limit_violations(
            request_limits.logged_requests(logs), 9, 660
        )
    )
    assert "Window" in plan and "SinglePartition" not in plan
