"""Short-swing profit: match the highest-priced sales to the cheapest purchases within six months.

Matching is greedy, so each sale depends on all higher-priced sales. A holding that fits in one task
is matched in a single pass. A larger one is first split into sessions (the ``spell`` column) at
trading gaps of over six months, since no match spans such a gap. A session's sales and purchases
are ranked separately and split into blocks, then processed as a wavefront: wave ``w`` matches sale
block ``i`` against purchase block ``w - i``. This preserves priority order for both sales and
purchases, and no task holds more than two blocks.
"""

import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.analytics.codes import HOLDING_KEY
from tradetrail.analytics.gains import select_lots
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.operators.running import (
    ROWS_PER_TASK,
    apply_with_skew_handling,
    with_running_aggregates,
)
from tradetrail.scratch import materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DAYS_APART = 182

_SESSION_KEY = [*HOLDING_KEY, "spell"]
_RESULT_COLUMNS = ["open_qty", "matched_qty", "n_purchases", "profit_cents"]


def swing_profits(trades: DataFrame, block_size: int = ROWS_PER_TASK) -> DataFrame:
    """Compute matched shares, purchase count and profit for each sale matched to cheaper purchases."""
    offers = select_lots(trades).selectExpr(
        *HOLDING_KEY,
        "id",
        "is_sale",
        "unix_date(trade_date) as day",
        "bigint(price * 100) as cents",
        "if(is_sale, -price, price) as priority",
        "shares as open_qty",
        "0L as matched_qty",
        "0L as n_purchases",
        "cast(0 as decimal(36,0)) as profit_cents",
    )

    def compute_profits(df: DataFrame, num_slices: int) -> DataFrame:
        if num_slices == 1:
            matched = _match_offers(df, HOLDING_KEY)
        else:
            matched = _match_in_waves(
                _assign_blocks(_sessionize(df), num_slices, block_size)
            )
        profit_expr = "cast(profit_cents * 0.01 as decimal(38,2)) as profit"
        sales = matched.filter("matched_qty > 0")
        return sales.selectExpr("id", "matched_qty", "n_purchases", profit_expr)

    return apply_with_skew_handling(
        offers, HOLDING_KEY, compute_profits, 2 * block_size
    )


def _sessionize(offers: DataFrame) -> DataFrame:
    holding_window = Window.partitionBy(HOLDING_KEY).orderBy("day")
    is_new_session = F.col("day") - F.lag("day").over(holding_window) > MAX_DAYS_APART
    trade_days = (
        offers.select(*HOLDING_KEY, "day")
        .distinct()
        .withColumn("after_gap", is_new_session)
    )
    sessions = trade_days.select(
        *HOLDING_KEY, "day", F.count_if("after_gap").over(holding_window).alias("spell")
    )
    return join_group_aggregates(offers, sessions, [*HOLDING_KEY, "day"])


def _assign_blocks(offers: DataFrame, num_slices: int, block_size: int) -> DataFrame:
    """Add each offer's ``block`` and the ``last_wave`` that pairs it with an opposite-side block."""
    side_key = [*_SESSION_KEY, "is_sale"]
    ranked = with_running_aggregates(
        offers, side_key, ["priority", "id"], num_slices, sums={"rank": F.lit(1)}
    )
    opposite_last_blocks = offers.groupBy(
        *_SESSION_KEY, F.expr("not is_sale as is_sale")
    ).agg(F.expr(f"(count(*) - 1) div {block_size} as last_block"))
    return join_group_aggregates(ranked, opposite_last_blocks, side_key).selectExpr(
        *offers.columns,
        f"rank div {block_size} as block",
        f"rank div {block_size} + last_block as last_wave",
    )


def _match_in_waves(offers: DataFrame) -> DataFrame:
    completed = []
    while True:
        wave = len(completed)
        paired_offers = offers.withColumn(
            "sale_block", F.expr(f"if(is_sale, block, {wave} - block)")
        )
        is_pending = F.expr(f"open_qty > 0 and last_wave > {wave}")
        matched, pending_counts = materialize_with_metrics(
            _match_offers(paired_offers, [*HOLDING_KEY, "sale_block"]),
            sales=F.count_if(is_pending & F.col("is_sale")),
            purchases=F.count_if(is_pending & ~F.col("is_sale")),
        )
        if not all(pending_counts.values()):
            return reduce(DataFrame.union, completed, matched)
        completed.append(matched.filter(~is_pending))
        offers = matched.filter(is_pending)


def _match_offers(offers: DataFrame, meeting: list[str]) -> DataFrame:
    """Match offers within each group, using the ``meeting`` columns as the grouping key.

    Offers with no profitable counterpart in their group bypass the Python worker.
    """
    group_window = Window.partitionBy(meeting)
    max_sale_cents = F.expr("max(if(is_sale, cents, null))").over(group_window)
    min_purchase_cents = F.expr("min(if(is_sale, null, cents))").over(group_window)
    cents = F.col("cents")
    is_candidate = F.when(F.col("is_sale"), cents > min_purchase_cents).otherwise(
        cents < max_sale_cents
    )
    flagged = offers.repartition(*meeting).withColumn("promising", is_candidate)
    candidates = flagged.filter("promising").drop("promising")
    sorted_candidates = candidates.sortWithinPartitions(
        *meeting, "is_sale", "priority", "id"
    )
    non_candidates = flagged.filter("promising is not true").drop("promising")
    return sorted_candidates.mapInArrow(
        partial(_match_partition, meeting), offers.schema
    ).union(non_candidates)


def _match_partition(
    meeting: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each group in a stream of batches sorted by the ``meeting`` grouping key.

    Most groups are too small to justify the overhead of a separate UDF call.
    """
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        key_changes = (pc.not_equal(rows[key][1:], rows[key][:-1]) for key in meeting)
        group_starts = np.append(0, np.flatnonzero(reduce(pc.or_, key_changes)) + 1)
        yield _match_groups(rows[: group_starts[-1]], group_starts)
        buffered = [rows[group_starts[-1] :]]
    for rows in buffered:
        yield _match_groups(rows, np.array([0, len(rows)]))


def _match_groups(batch: pa.RecordBatch, group_offsets: np.ndarray) -> pa.RecordBatch:
    arrays = {
        name: np.array(batch[name])
        for name in ("is_sale", "day", "cents", *_RESULT_COLUMNS)
    }
    # Use Python integers, since profits can overflow int64 and exceed decimal arithmetic precision.
    arrays["profit_cents"] = np.frompyfunc(int, 1, 1)(arrays["profit_cents"])
    for start, stop in pairwise(group_offsets):
        _match_group(**{name: column[start:stop] for name, column in arrays.items()})
    columns = [
        arrays[name] if name in _RESULT_COLUMNS else batch[name]
        for name in batch.schema.names
    ]
    return pa.record_batch(columns, schema=batch.schema)


def _match_group(
    is_sale: np.ndarray,
    day: np.ndarray,
    cents: np.ndarray,
    open_qty: np.ndarray,
    matched_qty: np.ndarray,
    n_purchases: np.ndarray,
    profit_cents: np.ndarray,
) -> None:
    """Greedily match one group's sales to its purchases, updating the arrays in place.

    Rows must be sorted with purchases first by ascending price, then sales by descending price.
    Purchases are held in one queue per day, so a sale only compares the queue heads within its
    date range. Each head is a row index, and the lowest index is the cheapest purchase.
    """
    sentinel = len(is_sale) - np.count_nonzero(is_sale)
    day_order = np.argsort(day[:sentinel], kind="stable")
    purchase_days, day_starts = np.unique(day[day_order], return_index=True)
    heads = day_order[day_starts]
    next_in_queue = np.empty(sentinel, np.int64)
    next_in_queue[day_order] = np.roll(day_order, -1)
    next_in_queue[day_order[day_starts - 1]] = sentinel
    range_start = purchase_days.searchsorted(day - MAX_DAYS_APART)
    range_stop = purchase_days.searchsorted(day + MAX_DAYS_APART, side="right")

    for sale in np.flatnonzero(is_sale & (range_start < range_stop)):
        eligible_heads = heads[range_start[sale] : range_stop[sale]]
        while open_qty[sale]:
            queue_index = eligible_heads.argmin()
            purchase = eligible_heads[queue_index]
            if purchase == sentinel or cents[purchase] >= cents[sale]:
                break
            shares = min(open_qty[sale], open_qty[purchase])
            open_qty[purchase] -= shares
            open_qty[sale] -= shares
            matched_qty[sale] += shares
            n_purchases[sale] += 1
            profit_cents[sale] += int(shares) * int(cents[sale] - cents[purchase])
            if not open_qty[purchase]:
                eligible_heads[queue_index] = next_in_queue[purchase]
