"""Submission files: each filer's list of recent filings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.functions.markup import get_json_content, evaluate_once, parse_json
from tradetrail.functions.times import parse_zoned_time
from tradetrail.schemas import SUBMISSION_FILES
from tradetrail.sources.tables import read_for_parsing

INSIDER_FORM = "4"

_JSON_SCHEMA = """struct<filings: struct<recent: struct<
    accessionNumber: array<string>, form: array<string>, acceptanceDateTime: array<string>>>>"""


def parse_submissions(files: DataFrame) -> DataFrame:
    """Parse each download into a row with its ``filings`` and any ``problem``.

    The three parallel arrays are truncated to the shortest. A Form 4 without an accession number
    or a parseable timestamp invalidates the whole file; other forms may lack both.
    """
    arrays = [F.col(name) for name in ("accessionNumber", "form", "acceptanceDateTime")]
    zipped = F.slice(F.arrays_zip(*arrays), 1, F.least(*map(F.array_size, arrays)))
    return (
        files.select(
            "file_id",
            "cik",
            evaluate_once(parse_json(F.col("body"), _JSON_SCHEMA)).alias("json"),
        )
        .withColumn("recent", get_json_content(F.col("json"))["filings"]["recent"])
        .selectExpr("file_id", "cik", "json is null as no_body", "recent.*")
        .select(
            "file_id",
            "cik",
            "no_body",
            evaluate_once(F.transform(zipped, _parse_filing)).alias("filings"),
        )
        .selectExpr(
            "file_id",
            "cik",
            f"""case
                  when no_body then 'no_body'
                  when filings is null then 'unreadable'
                  when exists(filings, f -> f.form = '{INSIDER_FORM}'
                    and (f.accession_number is null or f.acceptance_datetime is null))
                  then 'bad_entry'
                end as problem""",
            "filings",
        )
    )


def _parse_filing(listed: Column) -> Column:
    return F.struct(
        listed["accessionNumber"].alias("accession_number"),
        listed["form"].alias("form"),
        parse_zoned_time(listed["acceptanceDateTime"]).alias("acceptance_datetime"),
    )


def keep_insider_forms(submissions: DataFrame) -> DataFrame:
    """Filter each parsed download's ``filings`` array to Form 4 entries."""
    return submissions.withColumn(
        "filings", F.filter("filings", lambda f: f.form == INSIDER_FORM)
    )


def listed_filings(submissions: DataFrame) -> DataFrame:
    """Explode valid downloads into one row per filing with its position, for all form types."""
    return (
        submissions.filter("problem is null")
        .select("file_id", "cik", F.posexplode("filings").alias("pos", "filing"))
        .select("file_id", "pos", "cik", "filing.*")
    )


def read_listed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_filings(
        parse_submissions(read_for_parsing(spark, data_dir, SUBMISSION_FILES))
    )


def filter_insider_filings(listed: DataFrame) -> DataFrame:
    """Keep only Form 4 filings; amendments (``4/A``) are not loaded."""
    return listed.filter(F.col("form") == INSIDER_FORM)
