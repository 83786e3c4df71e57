"""Interface to the downloader, which runs outside Spark and lands files for the other jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.times import utc_date
from tradetrail.sources.documents import THROTTLE_NOTICE, succeeded


def fetch_status(backlog: DataFrame, downloads: DataFrame, host: str) -> DataFrame:
    """Return each queued filing's archive URL, attempt count and ``needs_fetch`` flag."""
    attempts = downloads.groupBy("accession_number").agg(
        F.count_distinct("fetch_id").alias("n_attempts"),
        F.bool_or(succeeded()).alias("landed"),
    )
    path_sql = "concat_ws('/', cik, replace(accession_number, '-', ''), accession_number || '.txt')"
    return backlog.join(attempts, "accession_number", "left").select(
        "accession_number",
        F.concat(F.lit(f"{host}/Archives/edgar/data/"), F.expr(path_sql)).alias("url"),
        F.expr("coalesce(n_attempts, 0) as n_attempts"),
        F.expr("landed is not true as needs_fetch"),
    )


def write_manifest(status: DataFrame, folder: str) -> None:
    """Write the URLs still to be fetched to a new folder, one per line."""
    status.filter("needs_fetch").select("url").write.text(folder)


def daily_download_health(downloads: DataFrame) -> DataFrame:
    """Count download attempts by UTC day and outcome, for tuning the downloader's request rate."""
    outcome_sql = f"""case
        when http_status = 429 or contains(body, '{THROTTLE_NOTICE}') then 'throttled'
        when http_status is null then 'timed_out'
        when http_status >= 500 then 'server_errors'
        when http_status >= 400 then 'client_errors'
        when body is null then 'empty'
        else 'succeeded' end as ending"""
    outcomes = [
        "succeeded",
        "throttled",
        "timed_out",
        "server_errors",
        "client_errors",
        "empty",
    ]
    return (
        downloads.select(
            "fetch_id", utc_date("fetched_at").alias("fetch_date"), F.expr(outcome_sql)
        )
        .distinct()
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("n_attempts"),
            *(F.expr(f"count_if(ending = '{name}') as n_{name}") for name in outcomes),
        )
    )
