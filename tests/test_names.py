"""Tests for fuzzy name matching and entity resolution. The names in this file are fictional."""

import random
import re
from itertools import combinations

from tests.brute_force import trading as brute_force
from tests.brute_force.filings import build_filings
from tests.brute_force.values import group_by
from tests.samples import make_document, downloads, owner, trade
from tests.support import assert_rows_equal, by, load, collect_rows, utc
from tradetrail.analytics import queries
from tradetrail.schemas import DOWNLOADS, TRADES


def test_name_groups_match_brute_force(spark, data_dir):
    expected = brute_force.group_similar_names(load(data_dir, TRADES))
    assert_rows_equal(queries.insider_name_groups(spark, data_dir), expected)


def test_edge_case_names_and_long_edit_chains_match_brute_force(spark, tables):
    rng = random.Random(3)
    names = [
        "",
        " ",
        "--",
        "Li Wu",
        "LI, WU",
        "Li Wo",
        "Müller Jörg",
        "Müller Jorg",
        "ＭＵＬＬＥＲ ＪＯＲＧ",
    ]
    names += [
        "Straße Eins",
        "STRASSE EINS",
        "Fund Ⅱ ²",
        "FUND II 2",
        "山田太郎株式会社",
        "山田次郎株式会社",
        "𠀀bcdefgh",
        "abcdefgh",
    ]
    names += [
        "".join(rng.choices("ab", k=rng.choice([7, 8, 9, 10]))) for _ in range(170)
    ]
    trades = [
        trade(insider_name=name, ticker=rng.choice(["ACME", "acme"])) for name in names
    ]
    trades += [
        trade(insider_name=name, ticker=t)
        for t in ("ACME", "BOLT")
        for name in names[::5]
    ]
    groups_df = queries.insider_name_groups(spark, tables(filing_transactions=trades))
    assert_rows_equal(groups_df, brute_force.group_similar_names(trades))


def test_identities_resolve_by_strongest_match(spark, tables):
    def make_officer_trades(
        name: str, ticker: str, title: str, *years: int
    ) -> list[dict]:
        return [
            trade(insider_name=name, ticker=ticker, title=title, is_officer=True)
            | {"acceptance_datetime": utc(f"{year}-06-01")}
            for year in years
        ]

    texts = downloads(
        a=make_document(
            ticker="ACME",
            owners=[owner("Marlowe Robin", "1"), owner("Quillon Fund LP", "3")],
        ),
        b=make_document(ticker="BOLT", owners=[owner("Marlowe Robin", "2")]),
    )
    trades = [
        trade(insider_name="MARLOW, ROBIN", ticker="acme-b "),
        trade(insider_name="Marlowe Robin", ticker="BOLT"),
        trade(insider_name="Marlowe Robin", ticker="CRAG"),
        trade(insider_name="Quillon Fund, L.P.", ticker="DUNE"),
        trade(insider_name="Li Wu", ticker="ECHO"),
        *make_officer_trades("Fenwick Sasha", "FERN", "CEO", 2021, 2024),
        *make_officer_trades("Fenwick Sasha", "GALE", "CFO", 2022, 2023),
        *make_officer_trades("Thorne Jamie", "HALO", "CFO", 2021, 2022),
        *make_officer_trades("Thorne Jamie", "IRIS", "CEO", 2023, 2024),
    ]
    folder = tables(filing_texts=texts, filing_transactions=trades)
    resolved = by(
        "symbol",
        queries.resolve_insider_identities(spark, folder).filter("source = 'trades'"),
    )
    assert {
        symbol: (row["identity"], row["basis"]) for symbol, row in resolved.items()
    } == {
        "ACME-B ": ("cik:1", "same_company"),
        "BOLT": ("cik:2", "same_company"),
        "CRAG": ("name:MARLOWEROBIN@CRAG", "kept_apart"),
        "DUNE": ("cik:3", "same_name"),
        "ECHO": ("name:LIWU@ECHO", "kept_apart"),
        "FERN": ("name:FENWICKSASHA@FERN", "kept_apart"),
        "GALE": ("name:FENWICKSASHA@GALE", "kept_apart"),
        "HALO": ("name:THORNEJAMIE", "same_name"),
        "IRIS": ("name:THORNEJAMIE", "same_name"),
    }


def test_similar_names_and_placeholder_tickers_cause_no_false_matches(spark, tables):
    funds = [owner("Quillon Fund II LP", "2"), owner("Quillon Fund III LP", "3")]
    people = [
        owner("Smith John A", "4"),
        owner("Hartley Joan", "6"),
        owner("Hartley John", "7"),
    ]
    texts = downloads(
        a=make_document(owners=funds + people),
        b=make_document(ticker="NONE", owners=[owner("Li Wu", "5")]),
    )
    expected = {
        ("Quillon Fund II, L.P.", "ACME"): "cik:2",
        ("Quillon Fund III LP", "ACME"): "cik:3",
        ("Quilon Fund III LP", "ACME"): "cik:3",
        ("Smith John B", "ACME"): "name:SMITHJOHNB",
        ("HARTLEY JOAN", "ACME"): "cik:6",
        ("Hartley John", "ACME"): "cik:7",
        ("Li Wu", "NONE"): "name:LIWU@NONE",
        ("Li Wu", "N/A"): "name:LIWU@N/A",
    }
    trades = [trade(insider_name=name, ticker=ticker) for name, ticker in expected]
    folder = tables(filing_texts=texts, filing_transactions=trades)
    resolved = collect_rows(
        queries.resolve_insider_identities(spark, folder).filter("source = 'trades'")
    )
    assert {
        (row["insider_name"], row["symbol"]): row["identity"] for row in resolved
    } == expected


def test_very_long_names_are_compared_without_truncation(spark, tables):
    name = "".join(random.Random(1).choices("ABCDEFGÄ", k=100_000))
    trades = [
        trade(insider_name=variant)
        for variant in (name, name[:-9] + name[-8:], f"{name}XY")
    ]
    groups_df = queries.insider_name_groups(spark, tables(filing_transactions=trades))
    assert sorted(by("insider_name", groups_df, "n_names").values()) == [1, 2, 2]


def test_identity_precision_and_recall_on_held_out_owner_ids(spark, data_dir, tables):
    filings = [
        f for f in build_filings(load(data_dir, DOWNLOADS)).values() if f.header()
    ]
    ground_truth = {
        (filing.header()[0]["ticker"].upper(), row["owner_name"]): row["owner_cik"]
        for filing in filings[::2]
        for row in filing.owners()
        if row["owner_cik"] and row["owner_name"]
    }
    masked_texts = [
        f.attempt
        | {"body": re.sub(r"<rptOwnerCik>\d+", "<rptOwnerCik>", f.attempt["body"])}
        for f in filings[::2]
    ]
    texts = masked_texts + [filing.attempt for filing in filings[1::2]]
    folder = tables(filing_texts=texts, filing_transactions=load(data_dir, TRADES))
    resolved_df = queries.resolve_insider_identities(spark, folder)
    predicted = {
        (row["symbol"], row["insider_name"]): row["identity"]
        for row in collect_rows(
            resolved_df.filter("source = 'documents' and owner_cik is null")
        )
    }

    def get_matched_pairs(labels: dict) -> set:
        return {
            pair
            for group in group_by(ground_truth, labels.get).values()
            for pair in combinations(group, 2)
        }

    n_true_positives = len(
        get_matched_pairs(ground_truth) & get_matched_pairs(predicted)
    )
    assert n_true_positives >= 0.98 * len(get_matched_pairs(predicted))
    assert n_true_positives >= 0.85 * len(get_matched_pairs(ground_truth)) > 0


def test_minimum_length_names_match_with_one_edit_at_any_position(spark, tables):
    name = "ABCDEFGH"
    variants = [
        name[:pos] + "X" + name[pos + n_replaced :]
        for pos in range(9)
        for n_replaced in (0, 1)
    ]
    trades = [
        trade(ticker=f"T{i}", insider_name=spelling)
        for i, variant in enumerate(variants)
        for spelling in (name, variant, "STUVWXYZ")
    ]
    groups_df = queries.insider_name_groups(spark, tables(filing_transactions=trades))
    assert_rows_equal(groups_df, brute_force.group_similar_names(trades))
    assert groups_df.filter("n_names = 2").count() == 2 * len(variants)
