"""Tests for self-nested and deeply nested XML. All documents, valid or malformed, are synthetic."""

import random
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tests.brute_force.filings import Filing, build_filings
from tests.odd_filings import make_edge_case_documents, make_self_nested_documents
from tests.samples import (
    make_document,
    make_download,
    downloads,
    owner,
    queued,
    tag,
    transaction,
)
from tests.support import assert_rows_equal, by
from tradetrail.extraction import queries
from tradetrail.functions.elements import is_simple, has_self_nested_element
from tradetrail.plans.queries import ingest_backlog
from tradetrail.sources import documents
from tradetrail.sources.queries import filing_documents

REFERENCE_BY_QUERY = {
    filing_documents: Filing.inventory,
    queries.all_transactions: Filing.written,
    queries.filing_headers: Filing.header,
    queries.insider_roles: Filing.roles,
    queries.reporting_owners: Filing.owners,
}
ELEMENT_NAMES = """value value transactionShares transactionDate nonDerivativeTransaction reportingOwner
    derivativeTransaction rptOwnerName reportingOwnerRelationship isOfficer officerTitle remarks
    issuerTradingSymbol values""".split()
LEAVES = [
    "1",
    "1",
    " ",
    "See Remarks",
    "#2>",
    "<!-- </value> -->",
    "<![CDATA[</remarks>]]>",
]
MALFORMED_XML = [
    *(
        "<a><b></a></b>",
        "<a>",
        "</a>",
        "</a><a>",
        "<a></A>",
        "<a></a b='c'>",
        "<a></ a>",
    ),
    *(
        "<a b></a>",
        "<a b='1' b='2'></a>",
        "<1></1>",
        "<a/ >",
        "<a b='<'></a>",
        "<a>]]></a>",
    ),
    *(
        "<a>\x01</a>",
        "<!-- a -- b -->",
        "<!DOCTYPE a>",
        "<![CDATA[",
        "<",
        "</all></root>",
    ),
]
PADDING = "<pad></pad>" * 900


def random_content(rng: random.Random, names: list[str], depth: int) -> str:
    def make_fragment() -> str:
        name, attribute = rng.choice(names), rng.choice(
            ["", "", " a='/>'", ' b="#1"\n']
        )
        if depth and rng.random() < 0.7:
            content = random_content(rng, [*names, name, name], depth - 1)
            return f"<{name}{attribute}>{content}</{name}{rng.choice(['', ' '])}>"
        return rng.choice([*LEAVES, f"<{name}{attribute}/>"])

    return "".join(make_fragment() for _ in range(rng.randint(1, 3)))


def assert_matches_tree_parser(spark, tables, bodies: list[str], query) -> None:
    rows = [make_download(str(i), body) for i, body in enumerate(bodies)]
    expected = [
        row
        for filing in build_filings(rows).values()
        for row in REFERENCE_BY_QUERY[query](filing)
    ]
    assert_rows_equal(query(spark, tables(filing_texts=rows)), expected)


def evaluate_xml_expression(spark, expression: str, texts: list[str | None]) -> dict:
    df = spark.createDataFrame([(text,) for text in set(texts)], "xml string")
    return by("xml", df.selectExpr("xml", f"{expression} as found"), "found")


def test_is_simple_accepts_only_plain_well_formed_documents(spark):
    form = tag("ownershipDocument", owner(), tag("table", transaction(), transaction()))
    simple = [form, "<a/>", "<a>\r\n<ab c='/>'>é😀</ab ><b/><b></b></a>"]
    not_simple = [
        "",
        "<a>",
        "<a></b>",
        "<a/><a/>",
        "<a><b><c><b/></c></b></a>",
        "<a><!-- b --></a>",
    ]
    not_simple += [
        "<a></a\f>",
        "".join(f"<a{level}>" + "<b>text</b>" * 500 for level in range(20)),
    ]
    expected = (
        dict.fromkeys(simple, True) | dict.fromkeys(not_simple, False) | {None: None}
    )
    assert evaluate_xml_expression(spark, is_simple("xml"), list(expected)) == expected


def test_detects_self_nested_elements_at_any_depth(spark):
    def has_self_nesting(text: str) -> bool:
        descendants = list(ElementTree.fromstring(text).iter())[1:]
        return any(len(list(element.iter(element.tag))) > 1 for element in descendants)

    texts = [
        "".join([*(f"<n{i}>" for i in range(depth)), f"<{inner}/>"])
        + "".join(f"</n{i}>" for i in reversed(range(depth)))
        for depth in range(1, 13)
        for inner in ["n", "n1-x", *(f"n{i}" for i in range(depth + 1))]
    ]
    texts += [
        "<r><é><é></é></é></r>",
        "<r><a.b><a/></a.b></r>",
        "<r><a><b/></a><b><a/></b></r>",
    ]
    assert evaluate_xml_expression(spark, has_self_nested_element("xml"), texts) == {
        text: has_self_nesting(text) for text in texts
    }


def test_element_text_extends_to_matching_end_tag(spark, tables):
    bodies = {
        key: make_self_nested_documents()[key] for key in ("value", "name", "remarks")
    }
    folder = tables(
        filing_texts=downloads(**bodies), to_process=list(map(queued, bodies))
    )
    stored = by("accession_number", ingest_backlog(spark, folder))
    assert stored["value"]["qty"] == -123
    assert stored["name"]["insider_name"] == "Doe Alex"
    assert stored["remarks"]["title"] == "Chief Widget Officer"


@pytest.mark.parametrize("query", REFERENCE_BY_QUERY)
def test_random_trees_match_brute_force(spark, tables, query):
    rng = random.Random(1)
    bodies = [
        tag("ownershipDocument", random_content(rng, ELEMENT_NAMES, 7))
        for _ in range(300)
    ]
    assert_matches_tree_parser(spark, tables, bodies, query)


@pytest.mark.parametrize("query", [filing_documents, queries.all_transactions])
def test_validation_and_parsing_are_independent_of_document_size(spark, tables, query):
    small = [
        *make_edge_case_documents(),
        *(make_document(transaction(), extra=fragment) for fragment in MALFORMED_XML),
    ]
    large = [body.replace("<issuer>", f"{PADDING}<issuer>") for body in small]
    large += [
        body.replace("<issuer>", f"{PADDING}<!-- not simple --><issuer>")
        for body in small
    ]
    two_roots = make_document(
        extra=f"{PADDING}</ownershipDocument ><ownershipDocument>"
    )
    assert_matches_tree_parser(spark, tables, [*small, *large, two_roots], query)


def test_large_simple_document_is_not_rewritten(spark, tables, monkeypatch):
    error_expr = "string(raise_error('rewritten'))"
    monkeypatch.setattr(
        documents, "_checking_steps", documents._checking_steps.__wrapped__
    )
    monkeypatch.setattr(documents, "with_depths", lambda xml: error_expr)
    monkeypatch.setattr(documents, "without_nesting", lambda xml: F.expr(error_expr))
    body = make_document(*[transaction("2")] * 200, owners=[owner("Doe\r\nAlex")])
    texts = [*downloads(long=body, absent=None), make_download(None, body)] * 2
    trades = by(
        "accession_number",
        queries.combine_transactions(spark, tables(filing_texts=texts)),
    )
    actual = {
        key: (row["insider_name"], row["n_merged"], row["qty"])
        for key, row in trades.items()
    }
    assert actual == dict.fromkeys(["long", None], ("Doe\nAlex", 200, -400))


def test_deep_nesting_is_not_treated_as_malformed(spark, tables):
    def make_nested_document(depth: int, end_tag: str = "</x>") -> str:
        return make_document(
            extra="<x>" * depth
            + transaction(str(depth))
            + end_tag
            + "</x>" * (depth - 1)
        )

    depths = (890, 990, 1010, 50_000)
    bodies = {f"{depth} deep": make_nested_document(depth) for depth in depths}
    folder = tables(
        filing_texts=downloads(
            **bodies, broken=make_nested_document(1010, end_tag="</y>")
        )
    )
    states = by("accession_number", filing_documents(spark, folder), "state")
    assert states == dict.fromkeys(bodies, "parsed") | {"broken": "malformed"}
    shares = by(
        "accession_number", queries.all_transactions(spark, folder), "shares_text"
    )
    assert shares == {f"{depth} deep": str(depth) for depth in depths}
