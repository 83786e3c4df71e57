import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.brute_force import trading as brute_force
from tests.brute_force.filings import build_filings
from tests.samples import directory, make_document, downloads, owner, trade
from tests.support import assert_rows_equal, by, run_sql_definition, load
from tradetrail.analytics import queries
from tradetrail.operators.components import connected_groups
from tradetrail.schemas import DOWNLOADS


def check_ranks(spark, folder: str) -> None:
    pairs = run_sql_definition(folder, "company_interlocks")
    weights = {(pair["cik_a"], pair["cik_b"]): pair["n_shared"] for pair in pairs}
    ranks = by("cik", queries.company_network_rank(spark, folder))
    scores = {cik: row["score"] for cik, row in ranks.items()}
    assert scores == pytest.approx(brute_force.pagerank(weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
    assert {cik: row["n_links"] for cik, row in ranks.items()} == Counter(
        cik for edge in weights for cik in edge
    )


def test_pagerank_converges_within_tolerance(spark, data_dir):
    check_ranks(spark, data_dir)


def test_pagerank_and_interlocks_on_star_chain_and_large_clique(spark, tables):
    directorships = [
        *((0, spoke) for spoke in range(1, 80)),
        *pairwise(range(79, 120)),
        range(119, 270),
        *[(300, 301)] * 40,
        (301, 302),
        (303,),
    ]
    folder = tables(
        directory_files=[directory(*((n, f"T{n}") for n in range(304)))],
        filing_transactions=[
            trade(insider_name=f"Director {i}", ticker=f"t{company}")
            for i, companies in enumerate(directorships)
            for company in companies
        ],
    )
    assert_rows_equal(
        queries.company_interlocks(spark, folder),
        run_sql_definition(folder, "company_interlocks"),
    )
    check_ranks(spark, folder)


def test_connected_components_on_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(600), 600)
    edges = [
        *pairwise(chain),
        *((n, 700) for n in range(600, 700)),
        (701, 701),
        (702, 703),
        (703, 702),
    ]
    components_df = connected_groups(
        spark.range(705).toDF("node"), spark.createDataFrame(edges, "a long, b long")
    )
    assert_rows_equal(
        components_df,
        [
            {"node": node, "group_node": min(members), "group_size": len(members)}
            for node, members in brute_force.components(range(705), edges).items()
        ],
    )


def check_joint_filer_groups(spark, folder: str) -> None:
    owners_per_filing = [
        {row["owner_cik"] for row in filing.owners()} - {None}
        for filing in build_filings(load(folder, DOWNLOADS)).values()
    ]
    filing_counts = Counter(cik for owners in owners_per_filing for cik in owners)
    edges = [pair for owners in owners_per_filing for pair in combinations(owners, 2)]
    assert_rows_equal(
        queries.joint_filer_groups(spark, folder),
        [
            {
                "owner_cik": cik,
                "group_cik": min(group),
                "group_size": len(group),
                "n_filings": filing_counts[cik],
            }
            for cik, group in brute_force.components(filing_counts, edges).items()
        ],
    )


def test_joint_filers_match_brute_force(spark, data_dir):
    check_joint_filer_groups(spark, data_dir)


def test_owners_without_cik_create_no_edges(spark, tables):
    def make_filing(*ciks) -> str:
        return make_document(owners=[owner(cik=cik) for cik in ciks])

    texts = downloads(
        a=make_filing("3", "2", "2"),
        b=make_filing("1", "3", ""),
        c=make_filing("4", "", None),
        d=make_filing(),
    )
    check_joint_filer_groups(spark, tables(filing_texts=texts * 2))
