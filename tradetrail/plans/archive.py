"""Archive each filing's form and exhibits, which extraction discards, with checksums.

Forms and exhibits are stored in separate tables so they can be read independently. A run appends
only filings that are new or have a better download attempt, and marks superseded attempts as
replaced. Runs are therefore idempotent and accept either full or incremental input.
"""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradetrail.functions.elements import let
from tradetrail.plans.amendments import AMENDMENT_FORM
from tradetrail.schemas import Table
from tradetrail.scratch import staged
from tradetrail.session import settings
from tradetrail.sources.documents import parse_attempts, succeeded
from tradetrail.sources.submissions import INSIDER_FORM
from tradetrail.store import Store

log = logging.getLogger(__name__)

_FILING_SCHEMA = {"source": "string", "accession_number": "string"}
_PART_SCHEMA = _FILING_SCHEMA | {
    "pos": "int",
    "fetch_id": "bigint",
    "part_type": "string",
    "is_complete": "boolean",
    "content": "string",
    "sha256": "string",
}
_REPLACED_ATTEMPTS = Table(
    "replaced_attempts", {"source": "string", "fetch_id": "bigint"}
)
FORMS = Table("archived_forms", _PART_SCHEMA, removals=_REPLACED_ATTEMPTS)
EXHIBITS = Table("archived_exhibits", _PART_SCHEMA, removals=_REPLACED_ATTEMPTS)
ARCHIVED_FILINGS = Table(
    "archived_filings",
    _FILING_SCHEMA
    | {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        "state": "string",
        "n_chars": "int",
    }
    | {"n_parts": "int", "finding": "string"},
    removals=_REPLACED_ATTEMPTS,
)

# Prefer the earliest parsed attempt, then the longest malformed one. Lower ranks are better.
_ATTEMPT_RANK = """array(
    array_position(array('parsed', 'malformed', 'failed'), state),
    case state when 'parsed' then unix_micros(fetched_at) when 'malformed' then -n_chars else 0 end,
    fetch_id)"""

_FINDINGS = ("failed", "no_part", "incomplete", "whole")

# Each task writes forms and exhibits concurrently, each with half the default buffer. This avoids
# sorting the texts by partition column, which Spark falls back to once the writer limit is reached.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "parquet.block.size": str(64 * 2**20),
}


def select_best_texts(downloads: Mapping[str, DataFrame]) -> DataFrame:
    """Return the best attempt's ``text`` per source and filing, or null if all attempts failed."""
    source_dfs = (
        df.select("fetch_id", "accession_number", "fetched_at", "http_status", "body")
        .withColumns(
            {"source": F.lit(source), "text": F.when(succeeded(), F.col("body"))}
        )
        .withColumn("n_chars", F.length("text"))
        for source, df in downloads.items()
    )
    attempts = parse_attempts(reduce(DataFrame.union, source_dfs), parts={})
    best = F.expr(
        f"min_by((fetch_id, fetched_at, state, n_chars, text), {_ATTEMPT_RANK}) as best"
    )
    return attempts.groupBy(*_FILING_SCHEMA).agg(best).select(*_FILING_SCHEMA, "best.*")


def with_parts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its parsed ``parts``, the part count and a ``finding``.

    A part spans ``<DOCUMENT>`` to ``</DOCUMENT>`` and is incomplete if the next part or the end of
    the text comes first. Content is preserved verbatim. The finding is ``failed``, ``no_part``,
    ``incomplete`` or ``whole``.
    """
    struct_sql = r"""named_struct(
        'part_type', nullif(btrim(regexp_extract(part, '<TYPE>([^\n]*)'), ' \t\r'), ''),
        'is_complete', part != piece,
        'content', substring_index(get(split(part, '<TEXT>', 2), 1), '</TEXT>', 1))"""
    split_sql = "filter(split(coalesce(text, ''), '<DOCUMENT>'), (piece, i) -> i > 0)"
    part_sql = let("part", "substring_index(piece, '</DOCUMENT>', 1)", struct_sql)
    finding_sql = """case when state = 'failed' then state
                      when size(parts) = 0 then 'no_part'
                      when array_contains(parts.is_complete, false) then 'incomplete'
                      else 'whole' end"""
    parsed = texts.withColumn(
        "parts", F.expr(f"transform({split_sql}, piece -> {part_sql})")
    ).drop("text")
    return parsed.withColumns(
        {"n_parts": F.size("parts"), "finding": F.expr(finding_sql)}
    )


def archive_downloads(
    downloads: Mapping[str, DataFrame], store_path: str
) -> dict[str, int]:
    """Archive download tables, keyed by source name, and return added filing counts by finding.

    Forms and exhibits are staged in separate partitions and metrics are collected during the
    write, so each text is read back only once.
    """
    texts = select_best_texts(downloads)
    store = Store(texts.sparkSession, store_path)
    existing = store.read(ARCHIVED_FILINGS).selectExpr(
        *_FILING_SCHEMA, f"{_ATTEMPT_RANK} as known"
    )
    upserts = texts.join(existing, list(_FILING_SCHEMA), "left").filter(
        f"known is null or {_ATTEMPT_RANK} < known"
    )
    metrics = Observation()
    observed = with_parts(upserts).observe(
        metrics,
        F.count("known").alias("n_replaced"),
        *(F.count_if(F.col("finding") == name).alias(name) for name in _FINDINGS),
    )
    with settings(store.spark, _CONCURRENT_WRITER_CONF), staged(
        _explode_parts(observed), "is_exhibit"
    ) as exploded:
        report = {name: n for name, n in metrics.get.items() if n and name in _FINDINGS}
        filings = exploded.filter("pos is null or pos = 0")
        parts = exploded.filter("pos is not null").withColumn(
            "sha256", F.sha2("content", 256)
        )
        appends = {
            FORMS: parts.filter("not is_exhibit"),
            EXHIBITS: parts.filter("is_exhibit"),
        }
        if metrics.get["n_replaced"]:
            appends[_REPLACED_ATTEMPTS] = filings.selectExpr(
                "source", "known[2] as fetch_id"
            ).dropna()
        if report:
            store.commit(appends | {ARCHIVED_FILINGS: filings})
    log.info("Archived filings: %s", report)
    return report


def read_archived_parts(store: Store) -> DataFrame:
    """Return the union of archived forms and exhibits."""
    return store.read(FORMS).unionByName(store.read(EXHIBITS)).select(*_PART_SCHEMA)


def _explode_parts(filings: DataFrame) -> DataFrame:
    """Explode filings to one row per part. A filing without parts has a null ``pos``."""
    form_types = f"'{INSIDER_FORM}', '{AMENDMENT_FORM}'"
    return filings.selectExpr("*", "posexplode_outer(parts) as (pos, part)").selectExpr(
        "* except (parts, part)",
        "part.*",
        f"coalesce(part.part_type not in ({form_types}), pos > 0, false) as is_exhibit",
    )
