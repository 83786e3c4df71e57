"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, by
from tradetrail.analytics import flows, names, patterns, prices
from tradetrail.extraction.transactions import extract_combined_trades
from tradetrail.extraction.validation import validate_payloads
from tradetrail.filesystem import Folder
from tradetrail.operators.joins import join_group_aggregates, prefilter
from tradetrail.operators.running import apply_with_skew_handling
from tradetrail.plans import ingestion, publishing
from tradetrail.plans.discovery import find_filings
from tradetrail.schemas import (
    BACKLOG,
    DIRECTORY_FILES,
    DOWNLOADS,
    FEED_PAGES,
    LEDGER,
    PAYLOADS,
    SUBMISSION_FILES,
    TRADES,
)
from tradetrail.scratch import (
    materialize,
    materialize_and_clean_up,
    get_scratch_dir,
    staged,
)
from tradetrail.session import settings
from tradetrail.sources import directory, documents, feed, submissions
from tradetrail.sources.tables import read_table

# Lower the thresholds so that Spark plans a few hundred thousand rows like a very large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def plan_of(frame: DataFrame) -> str:
    with settings(frame.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return frame._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(frame: DataFrame) -> str:
    frame._jdf.queryExecution().toRdd().count()
    return plan_of(frame)


@pytest.fixture
def read(spark, small_dir):
    return lambda table: read_table(spark, small_dir, table)


@pytest.mark.parametrize(
    "table, job, n_shuffles",
    [
        (
            DOWNLOADS,
            lambda df: extract_combined_trades(documents.parsed_documents(df)),
            1,
        ),
        (DOWNLOADS, documents.document_inventory, 2),
        (FEED_PAGES, lambda df: feed.feed_listings(feed.parse_pages(df)), 0),
        (
            SUBMISSION_FILES,
            lambda df: submissions.listed_filings(submissions.parse_submissions(df)),
            0,
        ),
        (
            DIRECTORY_FILES,
            lambda df: directory.current_directory(directory.parse_directories(df)),
            0,
        ),
        (PAYLOADS, lambda df: validate_payloads(df).filter("reasons = ''"), 1),
    ],
    ids=["trades", "inventory", "feed", "submissions", "directory", "payloads"],
)
def test_raw_text_is_parsed_once_and_before_any_shuffle(read, table, job, n_shuffles):
    above_parse, below_parse = re.split(
        r"from_xml\(|from_json\(", plan_of(job(read(table)))
    )
    assert (above_parse.count("Exchange"), below_parse.count("Exchange")) == (
        n_shuffles,
        0,
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(read):
    scan = plan_of(patterns.find_sale_streaks(read(TRADES))).partition("FileScan")[2]
    assert "EqualTo(trade_type,S)" in scan and "title" not in scan


def test_publishing_year_filter_is_pushed_down(read):
    scan = plan_of(
        read(TRADES).filter(publishing.is_accepted_in_years([2023]))
    ).partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(acceptance_datetime,2023-01-01" in scan


def test_name_key_is_not_shuffled_after_explode(spark):
    nodes_df = materialize(
        spark.sql("select 1 as node, 'X' as symbol, repeat('A', 99) as name_key")
    )
    above_explode = plan_of(names.build_one_edit_edges(nodes_df)).partition(
        "Generate posexplode"
    )[0]
    assert "Exchange" in above_explode and "name_key" not in above_explode


def test_only_skewed_groups_are_split(spark):
    df = spark.range(100).selectExpr("least(id, 2) as key")
    result_df = apply_with_skew_handling(
        df, ["key"], lambda subset_df, n: subset_df.withColumn("n", F.lit(n)), 10
    )
    assert by("key", result_df.distinct(), "n") == {0: 1, 1: 1, 2: 8}


def test_top_trades_are_limited_before_shuffle(read):
    below_exchange = plan_of(flows.get_largest_trades(read(TRADES))).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in below_exchange


def test_saturated_prefilter_preserves_plan_and_results(read, monkeypatch):
    inputs = read(BACKLOG), read(DOWNLOADS), read(LEDGER)
    baseline_df = ingestion.decide_filings(*inputs)
    monkeypatch.setattr(
        ingestion, "prefilter", lambda keys, key: prefilter(keys, key, 1)
    )
    saturated_df = ingestion.decide_filings(*inputs)

    for decisions_df in (baseline_df, saturated_df):
        assert "LeftSemi" in plan_of(decisions_df).partition("from_xml")[2]
    assert_rows_equal(
        *(
            df.withColumn("trades", F.to_json("trades"))
            for df in (baseline_df, saturated_df)
        )
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 20)
    filtered_df = prefilter(keys_df, "id", n_words=1024)(spark.range(100_000))
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 5_000 + 0.03 * 95_000


@pytest.mark.parametrize(
    "job",
    [
        lambda df: join_group_aggregates(df, df.groupBy("cik").count(), ["cik"]),
        lambda df: find_filings(df.select("cik"), df, df.limit(0), df.limit(0)),
        prices.later_prices,
        prices.outlying_prices,
    ],
    ids=["group figures", "discovery", "as-of prices", "medians"],
)
def test_hot_key_triggers_skew_join(spark, job):
    key_expr = "string(if(id % 3 = 0, 0, id % 3000))"
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "xxhash64(id) as id",
        f"{key_expr} as cik",
        f"{key_expr} as ticker",
        "md5(string(id)) as accession_number",
        "'4' as form",
        "timestamp_seconds(id) as acceptance_datetime",
        "'P' as trade_type",
        "date'2024-01-03' as trade_date",
        "cast(id % 97 + 1 as decimal(14,2)) as price",
        "100L as qty",
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(job(materialize(df)))


def test_staged_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    with staged(spark.range(3)) as df:
        [folder] = {path.rpartition("/")[0] for path in df.inputFiles()}
        assert spark.conf.get("spark.checkpoint.dir") in folder
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(folder)


def test_nested_jobs_retain_only_final_result(spark):
    def count_temp_tables() -> int:
        return Folder(spark, get_scratch_dir(spark)).count("temporary-*/rows")

    def run_outer_job() -> DataFrame:
        inner_df = materialize_and_clean_up(lambda: materialize(spark.range(3)))
        assert count_temp_tables() == n_before + 1
        return materialize(inner_df).union(inner_df)

    n_before = count_temp_tables()
    assert (materialize_and_clean_up(run_outer_job).count(), count_temp_tables()) == (
        6,
        n_before + 1,
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
