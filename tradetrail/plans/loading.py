"""Bulk load externally extracted trades from JSON payloads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.extraction.validation import validate_payloads
from tradetrail.operators.joins import join_group_aggregates, flag_members, prefilter
from tradetrail.plans.committing import LoadReport, commit_decisions
from tradetrail.schemas import LEDGER
from tradetrail.scratch import staged
from tradetrail.store import Store


def decide_payloads(validated: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return a decision (see ``plans.committing``) per validated payload, with its ``payload_id``.

    A filing's first valid payload is committed, and later ones are ``already_processed``. A
    rejected payload does not block a later, corrected one. ``validated`` is read twice.
    """
    first_valid = (
        validated.filter("reasons = ''")
        .groupBy("accession_number")
        .agg(F.expr("min((received_at, payload_id)) as first_valid"))
    )
    payloads = join_group_aggregates(
        validated, first_valid, ["accession_number"], "left"
    )
    outcome_sql = """case
        when is_processed or (received_at, payload_id) > first_valid then 'already_processed'
        when reasons != '' then 'rejected'
        when size(trades) = 0 then 'empty'
        else 'loaded' end"""
    return (
        flag_members(payloads, ledger, "accession_number", "is_processed")
        .withColumn("outcome", F.expr(outcome_sql))
        .selectExpr(
            "payload_id",
            "accession_number",
            "acceptance_datetime",
            "outcome",
            "if(outcome = 'rejected', reasons, '') as reasons",
            "outcome in ('loaded', 'empty') as committed",
            "if(outcome = 'loaded', trades, array()) as trades",
        )
    )


def load_payloads(payloads: DataFrame, store_path: str, now: datetime) -> LoadReport:
    """Load each unprocessed filing's first valid payload. Reruns do not load duplicates."""
    store = Store(payloads.sparkSession, store_path)
    with staged(validate_payloads(payloads)) as validated:
        key_filter = prefilter(validated, "accession_number")
        with staged(
            decide_payloads(validated, key_filter(store.read(LEDGER)))
        ) as decisions:
            return commit_decisions(store, decisions, now)
