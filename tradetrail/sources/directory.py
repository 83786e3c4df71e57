"""The company directory, which maps CIKs to tickers."""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradetrail.functions.markup import get_json_content, evaluate_once, parse_json
from tradetrail.functions.text import pad_cik, normalized_ticker
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.schemas import DIRECTORY_FILES
from tradetrail.scratch import materialize
from tradetrail.sources.tables import read_table

# Maximum number of downloads that one task scans sequentially, which bounds its memory usage.
FILES_PER_SEARCH = 8

# The fields are variants because their JSON types matter, and a string field would accept any type.
_JSON_SCHEMA = "map<string, struct<cik_str: variant, ticker: variant>>"
_WHOLE_NUMBER_TYPES = ["BIGINT", *(f"DECIMAL({digits},0)" for digits in range(19, 39))]


def parse_directories(files: DataFrame) -> DataFrame:
    """Parse each download into a row with its ``entries`` in document order and any ``problem``.

    A single entry without a CIK or ticker invalidates the whole file.
    """
    entries = F.transform(F.map_values(get_json_content(F.col("json"))), _parse_entry)
    return (
        files.withColumn("json", evaluate_once(parse_json(F.col("body"), _JSON_SCHEMA)))
        .withColumn("entries", evaluate_once(entries))
        .selectExpr(
            "file_id",
            "fetched_at",
            """case
                 when json is null then 'no_body'
                 when entries is null then 'unreadable'
                 when exists(entries, e -> e.cik is null or e.ticker is null) then 'bad_entry'
               end as problem""",
            "entries",
        )
    )


def _parse_entry(raw: Column) -> Column:
    def to_string_if_type(field: Column, *allowed_types: str) -> Column:
        return F.when(
            F.schema_of_variant(field).isin(*allowed_types), field.cast("string")
        )

    return F.struct(
        to_string_if_type(raw["cik_str"], "STRING", *_WHOLE_NUMBER_TYPES).alias("cik"),
        to_string_if_type(raw["ticker"], "STRING").alias("ticker"),
    )


def directory_entries(directories: DataFrame, *keep: str) -> DataFrame:
    """Explode parsed downloads into one ``(pos, cik, ticker)`` row per entry."""
    return directories.select(
        *keep, F.posexplode("entries").alias("pos", "entry")
    ).select(*keep, "pos", pad_cik(F.col("entry.cik")).alias("cik"), "entry.ticker")


def current_directory(directories: DataFrame) -> DataFrame:
    """Return the entries of the latest valid download, so the size is bounded by one document."""
    valid = directories.filter("problem is null")
    return directory_entries(_sort_newest_first(valid).limit(1))


def materialize_current_directory(files: DataFrame) -> DataFrame:
    """Parse the current directory once and materialize it for use in joins.

    Downloads are scanned newest first, and parsing stops at the first valid one.
    Materializing gives Spark the actual size, so it broadcasts the directory only if small enough.
    """
    file_ids = _sort_newest_first(files.select("fetched_at", "file_id")).select(
        "file_id"
    )
    for offset in count(0, FILES_PER_SEARCH):
        batch_ids = [
            row.file_id
            for row in file_ids.offset(offset).limit(FILES_PER_SEARCH).collect()
        ]
        batch = _sort_newest_first(
            files.filter(F.col("file_id").isin(batch_ids))
        ).limit(FILES_PER_SEARCH)
        valid = parse_directories(batch).filter("problem is null")
        observation = Observation()
        observed = valid.limit(1).observe(observation, F.count("*").alias("n"))
        entries = materialize(directory_entries(observed))
        if len(batch_ids) < FILES_PER_SEARCH or observation.get["n"]:
            return entries


def read_current_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_current_directory(read_table(spark, data_dir, DIRECTORY_FILES))


def _sort_newest_first(files: DataFrame) -> DataFrame:
    return files.orderBy(F.desc("fetched_at"), F.desc("file_id"))


def listed_companies(directory: DataFrame) -> DataFrame:
    """Return the distinct CIKs, which are the companies that discovery covers."""
    return directory.select("cik").distinct()


def cik_by_symbol(directory: DataFrame, *group_cols: str) -> DataFrame:
    """Return the CIK of the last entry for each upper-cased ticker."""
    return directory.groupBy(*group_cols, normalized_ticker()).agg(
        F.expr("max_by(cik, pos) as cik")
    )


def ticker_by_cik(directory: DataFrame) -> DataFrame:
    """Return the ticker of the last entry for each CIK, preserving its case."""
    return directory.groupBy("cik").agg(F.expr("max_by(ticker, pos) as ticker"))


def build_combined_lookups(directory: DataFrame) -> DataFrame:
    """Build one table with both lookup directions and the distinct value count for each key."""
    candidates = directory.selectExpr(
        "pos",
        """stack(2, 'ticker_to_cik', upper(ticker), cik, 'cik_to_ticker', cik, ticker)
           as (direction, lookup_key, offer)""",
    )
    return candidates.groupBy("direction", "lookup_key").agg(
        F.max_by("offer", "pos").alias("lookup_value"),
        F.count_distinct("offer").alias("n_values"),
    )


def with_cik(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``cik`` by a case-insensitive lookup of each row's ``ticker``; null if not listed."""
    keyed = df.select("*", normalized_ticker())
    return join_group_aggregates(
        keyed, cik_by_symbol(directory), ["symbol"], "left"
    ).drop("symbol")


def with_ticker(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Pad each row's ``cik`` and add its ``ticker``; null if not listed."""
    padded = df.withColumn("cik", pad_cik(F.col("cik")))
    return join_group_aggregates(padded, ticker_by_cik(directory), ["cik"], "left")
