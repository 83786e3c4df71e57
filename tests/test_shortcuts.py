"""Tests that the maximum trade id and the current directory are found without a full scan."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.samples import ACCEPTED_AT, directory, trade
from tests.support import by, measure_bytes_read
from tests.test_plans import plan_of
from tradetrail.filesystem import Folder
from tradetrail.plans import committing
from tradetrail.sources import directory as directories
from tradetrail.sources.queries import company_directory


def test_max_trade_id_is_read_from_parquet_footers(spark, tmp_path, monkeypatch):
    old_path, new_path, empty_path = (
        str(tmp_path / name) for name in ("old", "new", "empty")
    )
    spark.range(5).write.parquet(old_path)
    spark.range(5, 2_000_000, numPartitions=2).write.parquet(new_path)
    spark.range(0).write.parquet(empty_path)
    original_highest_id = committing._highest_id
    captured_queries = []
    results = []
    monkeypatch.setattr(
        committing,
        "_highest_id",
        lambda *args: captured_queries.append(original_highest_id(*args))
        or captured_queries[-1],
    )
    n_bytes = measure_bytes_read(
        spark,
        lambda: results.append(
            committing.get_max_trade_id(spark, [old_path, new_path, empty_path])
        ),
    )
    assert results == [1_999_999] and n_bytes < 0.01 * Folder(spark, new_path).size()
    assert [
        "PushedAggregation: [MAX(id)]" in plan_of(query) for query in captured_queries
    ] == [True, True]


def test_max_trade_id_falls_back_to_scan_without_statistics(spark, tables):
    path = f"{tables(filing_transactions=[trade(id=7), trade(id=3)])}/filing_transactions.parquet"
    pq.write_table(pq.read_table(path), path, write_statistics=False)
    assert committing.get_max_trade_id(spark, [path]) == 7


@pytest.mark.parametrize("n_broken", [0, 3, 8, 19])
@pytest.mark.parametrize("entries", [[(2, "NEW")], []], ids=["listed", "empty"])
def test_directories_older_than_latest_valid_download_are_not_parsed(
    spark, tables, monkeypatch, n_broken, entries
):
    older = [
        directory((1, "OLD"), at=ACCEPTED_AT - timedelta(days)) for days in (9, 1, 0)
    ]
    current = directory(*entries)
    # The newer downloads are deliberately truncated.
    newer = [
        directory(body="{", at=ACCEPTED_AT + timedelta(n // 2)) for n in range(n_broken)
    ]
    folder = tables(directory_files=[*newer, *older, current])
    expected = by("ticker", company_directory(spark, folder))
    assert list(expected) == [ticker for _, ticker in entries]

    original_parse = directories.parse_directories
    guarded_body = F.expr(
        "if(contains(body, 'OLD'), raise_error('parsed an older download'), body)"
    )
    monkeypatch.setattr(
        directories,
        "parse_directories",
        lambda files_df: original_parse(files_df.withColumn("body", guarded_body)),
    )
    assert by("ticker", directories.read_current_directory(spark, folder)) == expected


def test_directory_is_empty_without_valid_download(spark, tables):
    folder = tables(directory_files=[directory(body=None) for _ in range(8)])
    assert directories.read_current_directory(spark, folder).isEmpty()
