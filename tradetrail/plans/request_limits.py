"""Audit the downloaders' combined request logs against the archive's rate limits.

The archive limits requests per second and expects a backoff period after a throttled request.
Both rules are sliding windows over all requests. To avoid a global window, they are computed on
distinct timestamps partitioned by time, so a window partition covers at most two seconds at
microsecond granularity or two backoff periods at second granularity.
"""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.amounts import floor_div
from tradetrail.functions.times import MICROS_PER_SECOND
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.schemas import (
    AMENDMENTS,
    DIRECTORY_FILES,
    DOWNLOADS,
    FEED_PAGES,
    HISTORIES,
    SUBMISSION_FILES,
    Table,
)
from tradetrail.scratch import save, staged
from tradetrail.sources.documents import THROTTLE_NOTICE

log = logging.getLogger(__name__)

REQUEST_LOG_TABLES = (
    DIRECTORY_FILES,
    SUBMISSION_FILES,
    FEED_PAGES,
    DOWNLOADS,
    AMENDMENTS,
    HISTORIES,
)
MAX_PER_SECOND = 9
PAUSE_SECONDS = 660


def logged_requests(logs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one ``(source, request_id, fetched_at, is_throttled)`` row per request, failed or not."""

    def normalize_log(table: Table, df: DataFrame) -> DataFrame:
        status_expr = "http_status" if "http_status" in table.types else "null"
        return df.selectExpr(
            f"'{table.name}' as source",
            f"{table.columns[0]} as request_id",
            "fetched_at",
            f"({status_expr} = 429 or contains(body, '{THROTTLE_NOTICE}')) is true as is_throttled",
        )

    return reduce(DataFrame.union, map(normalize_log, logs, logs.values())).distinct()


def flag_rate_limit_violations(
    requests: DataFrame, max_per_second: int, pause_seconds: int
) -> DataFrame:
    """Add ``n_in_second``, ``too_fast``, ``throttled_at`` and ``in_pause``.

    For a request at time t, ``n_in_second`` counts the requests in (t - 1s, t]. ``in_pause`` is true
    if an earlier request was throttled less than ``pause_seconds`` before t. Later requests never
    affect the result.
    """
    if pause_seconds < 1:
        raise ValueError(f"A pause of {pause_seconds} seconds is none; the least is 1")
    with_micros = requests.withColumn("micros", F.unix_micros("fetched_at"))
    timestamp_counts = (
        with_micros.groupBy("micros")
        .agg(
            F.expr("count(*) as n"),
            F.expr("max(if(is_throttled, micros, null)) as throttled"),
        )
        .withColumn("second", floor_div(F.col("micros"), MICROS_PER_SECOND))
    )
    last_throttle_expr = "greatest(in_own_second, in_earlier_second)"
    in_pause_expr = (
        f"micros - {last_throttle_expr} < {pause_seconds * MICROS_PER_SECOND}"
    )
    window_stats = join_group_aggregates(
        _compute_sliding_window_counts(timestamp_counts),
        _find_prior_throttles(timestamp_counts, pause_seconds),
        ["second"],
    )
    return join_group_aggregates(with_micros, window_stats, ["micros"]).selectExpr(
        *requests.columns,
        "n_in_second",
        f"n_in_second > {max_per_second} as too_fast",
        f"if({in_pause_expr}, timestamp_micros({last_throttle_expr}), null) as throttled_at",
        f"({in_pause_expr}) is true as in_pause",
    )


def audit_requests(
    logs: Mapping[Table, DataFrame],
    folder: str,
    max_per_second: int = MAX_PER_SECOND,
    pause_seconds: int = PAUSE_SECONDS,
) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Write the audited requests to a new folder and return them along with per-source counts."""
    with staged(logged_requests(logs)) as requests:
        audited = save(
            flag_rate_limit_violations(requests, max_per_second, pause_seconds), folder
        )
    violation_counts = (
        F.count_if(rule).alias(f"n_{rule}") for rule in ("too_fast", "in_pause")
    )
    counts = audited.groupBy("source").agg(
        F.struct(F.count("*").alias("n_requests"), *violation_counts)
    )
    report = {source: row.asDict() for source, row in counts.collect()}
    log.info("Audited the requests: %s", report)
    return audited, report


def _compute_sliding_window_counts(timestamp_counts: DataFrame) -> DataFrame:
    """Compute ``n_in_second`` and ``in_own_second`` for each timestamp.

    ``in_own_second`` is the latest earlier throttle time within the same second. ``n_in_second`` is
    a running sum of deltas: requests are added at their own timestamp, carried over to the start of
    the next second's partition, and subtracted one second after they were made.
    """
    deltas = timestamp_counts.selectExpr(f"""stack(3,
            second, micros, n, throttled, true,
            second + 1, micros, n, null, false,
            second + 1, micros + {MICROS_PER_SECOND}, -n, null, false)
            as (second, micros, change, throttled, is_own)""")
    running_window = Window.partitionBy("second").orderBy("micros")
    preceding_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        deltas.withColumn("n_in_second", F.sum("change").over(running_window))
        .withColumn("in_own_second", F.max("throttled").over(preceding_window))
        .filter("is_own")
        .select("second", "micros", "n_in_second", "in_own_second")
    )


def _find_prior_throttles(timestamp_counts: DataFrame, pause_seconds: int) -> DataFrame:
    """Find the latest throttle time before each second, as ``in_earlier_second``.

    The lookback covers at least ``pause_seconds``.
    """
    time_bucket = floor_div(F.col("second"), pause_seconds)
    preceding_window = (
        Window.partitionBy("span")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timestamp_counts.groupBy("second")
        .agg(F.max("throttled").alias("throttled"))
        .withColumn("span", F.explode(F.array(time_bucket, time_bucket + 1)))
        .withColumn("in_earlier_second", F.max("throttled").over(preceding_window))
        .filter(F.col("span") == time_bucket)
        .select("second", "in_earlier_second")
    )
