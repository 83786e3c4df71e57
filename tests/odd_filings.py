"""Synthetic filings, one per document edge case. Malformed content is intentional."""

import re

from tests.samples import make_document, make_download, owner, tag, transaction
from tests.support import utc

SHARES = [
    *("+74", "-5", " 136\n", "007", "0", "100.0", "1,000", "1e3", "", " ", None, "٣"),
    *(
        "2147483647",
        "2147483648",
        "2147483649",
        "9223372036854775808",
        "9223372036854775809",
    ),
    "9" * 50,
]
PRICES = [
    *(
        "0.415",
        ".5",
        "5.",
        "-8.73",
        "1.5E1",
        " 122.125 ",
        "0.0000005",
        "1.0049996",
        "0e50",
    ),
    *(
        "1e-400",
        "$9.50",
        "1,5",
        "1d",
        "0x1p3",
        "",
        None,
        "NaN",
        "-inf",
        "Infinity",
        "1e400",
    ),
    *("999999999999.994", "999999999999.995", "999999999999.9999995"),
    *("1e2147483647", "12e2147483646"),
]
DATES = [
    *(
        "2024-01-03-05:00",
        "2024-01-03T10:00",
        "\t2024-01-03 ",
        "01/03/2024",
        "20240103",
    ),
    *(
        "2024-02-30",
        "0000-01-03",
        "0001-01-03",
        "9999-12-31",
        "1/3/2024",
        "2024-1-3",
        "2024",
    ),
    *("13/01/2024", "202401031", "01/03/2024 x", "see note", "", " ", None),
]
SIDES = ["A", "d", "Disposed", " D", "Z", "", None]
CODES = ["s", "SALE", " S", "", None]
TICKERS = [
    "",
    None,
    " acme ",
    "A" * 16,
    "A" * 17,
    "A&B",
    "A&amp;B",
    "&#196;&#xD6;",
    "&nbsp;",
    "&#0;",
]
TIMES = [
    None,
    "",
    " \n20240105163000",
    "20249999999999",
    "2024010516300",
    "202401051630001",
    "x1",
]
OWNERS = [
    [],
    [owner()],
    [owner(name="")],
    [
        owner(name=None, cik=None),
        owner("Roe Sam", "", isOfficer="TRUE", officerTitle="CFO"),
    ],
    [
        owner(
            isOfficer="1",
            isDirector="true",
            isTenPercentOwner="True",
            officerTitle="CEO",
        ),
        owner(),
    ],
    [owner(isOfficer="yes", isDirector=" 1 ", officerTitle="CEO")],
    [owner(isOfficer="1", isDirector="1", officerTitle="")],
    [owner(isOfficer="1", officerTitle="")],
    [owner(isOfficer="1")],
    [owner(isOfficer="1", officerTitle="EVP (See Remarks)")],
    [owner(isOfficer="1", officerTitle="see remarks")],
    [tag("reportingOwner", "<reportingOwnerRelationship/>"), owner(isDirector="1")],
]
REMARKS = [
    None,
    "",
    " ",
    "R&D <![CDATA[& <New> &amp;]]> & <!-- & -->more",
    "two\r\nlines",
]
REMARKS += ["&#x1F600;&#65279;&#00065;&amp;lt;&#13;;"]
REMARKS += ["<![CDATA[<!--]]>a<b c='>'>b</b><![CDATA[-->]]>"]


def make_structural_variants() -> dict[str, str]:
    """Build variants of one officer sale with missing or extra wrappers, or inline markup."""
    officer = owner(isOfficer="1", officerTitle="See Remarks")
    base_doc = make_document(
        transaction(), owners=[officer], extra=tag("remarks", "Chief Widget Officer")
    )
    tags_to_remove = (
        "issuer",
        "reportingOwner",
        "reportingOwnerId",
        "nonDerivativeTable",
    )
    tags_to_remove += ("transactionAmounts", "transactionCoding")
    tags_to_wrap = (
        "reportingOwner",
        "isOfficer",
        "nonDerivativeTransaction",
        "value",
        "remarks",
    )
    return {
        **{
            f"no {name}": re.sub(f"</?{name}>", "", base_doc) for name in tags_to_remove
        },
        **{
            f"deep {name}": re.sub(f"<{name}>.*?</{name}>", r"<x>\g<0></x>", base_doc)
            for name in tags_to_wrap
        },
        "marked name": base_doc.replace("Doe Alex", 'Doe Alex<footnoteId id="F1"/>'),
        "bold remarks": base_doc.replace("Widget", "<b>Widget</b>"),
    }


def make_self_nested_documents() -> dict[str, str]:
    """Build documents in which an element contains another with the same tag name."""
    remarks = tag("remarks", "Chief ", tag("remarks", "Widget"), " Officer")
    nested_shares = tag("transactionShares", "1")
    return {
        "value": make_document(transaction(shares="1<value>2</value>3")),
        "name": make_document(
            transaction(), owners=[owner(f"Doe {tag('rptOwnerName', 'Al')}ex")]
        ),
        "remarks": make_document(
            transaction(), owners=[owner(isOfficer="1")], extra=remarks
        ),
        "late value": make_document(
            transaction(shares=nested_shares + tag("value", "2"), bare=True)
        ),
        "empty child": make_document(
            transaction(shares="4<value/>5<value a='#1>'></value >6")
        ),
        "transaction": make_document(
            transaction("7").replace(">", f">{transaction(None, '2')}", 1)
        ),
        "owner": make_document(
            transaction(), owners=[owner().replace(">", f">{owner(None)}", 1)]
        ),
    }


def make_edge_case_documents() -> list[str]:
    base_doc = make_document(transaction())
    values_by_field = {
        "shares": SHARES,
        "price": PRICES,
        "day": DATES,
        "side": SIDES,
        "code": CODES,
    }
    return [
        *(
            make_document(transaction(**{field: value}, bare=bare), *extra_transactions)
            for field, values in values_by_field.items()
            for value in values
            for bare, extra_transactions in [
                (False, []),
                (True, [transaction("3", derivative=True)]),
            ]
        ),
        *(make_document(transaction(), ticker=ticker) for ticker in TICKERS),
        *(
            make_document(
                transaction(), time=time, extra=tag("filingDate", filing_date)
            )
            for time in TIMES
            for filing_date in (None, "2024-01-04", " 2024-01-04", "")
        ),
        *(
            make_document(transaction(), owners=owners, extra=tag("remarks", remarks))
            for owners in OWNERS
            for remarks in REMARKS
        ),
        *make_structural_variants().values(),
        *make_self_nested_documents().values(),
        make_document(
            "<nonDerivativeTransaction/>", transaction(shares="<value/>5", bare=True)
        ),
        make_document(),
        make_document(transaction("5", "10"), transaction("-5", "21.01")),
        make_document(
            transaction("1000000000", "900000000000"), transaction("-999999999", "0")
        ),
        make_document(*[transaction("9223372036854775807", "999999999999")] * 20),
        make_document(transaction(price='<footnoteId id="F1"/>', bare=True)),
        make_document(transaction(shares="1<!-- note -->2", bare=True)),
        make_document(
            transaction(), extra=tag("issuer", tag("issuerTradingSymbol", "LATER"))
        ),
        base_doc.replace(
            "<issuer>", "<issuer><!-- <issuerTradingSymbol>X</issuerTradingSymbol> -->"
        ),
        base_doc.replace("issuerTradingSymbol", "IssuerTradingSymbol"),
        base_doc.replace("value>", "Value>"),
        base_doc.replace("<value>", '<value unit="1 > 0">').replace(
            "</value>", "</value >"
        ),
        base_doc.replace("Doe Alex", "Doe Al<?page 2?>ex"),
        base_doc.replace("<issuer>", "<issuer><br>"),
        base_doc.replace("</issuer>", "</isuer>"),
        base_doc.replace("ownershipDocument", "OwnershipDocument"),
        base_doc + make_document(transaction("7"), ticker="NEXT"),
        base_doc[:400],
        "",
    ]


def make_edge_case_downloads() -> list[dict]:
    early, late = utc("2024-01-06"), utc("2024-01-07")
    duplicate = make_download("retried", make_document(transaction("2")), at=late)
    return [
        *(
            make_download(f"odd-{index}", body)
            for index, body in enumerate(make_edge_case_documents())
        ),
        make_download("retried", make_document(transaction("1"))[:300], at=early),
        duplicate,
        duplicate,
        make_download("retried", make_document(transaction("3")), at=late),
        make_download(
            "throttled",
            make_document(transaction(), extra="Request Rate Threshold Exceeded"),
        ),
        make_download("refused", make_document(transaction()), status=404),
        make_download("timed-out", make_document(transaction()), status=None),
        make_download("no-body", None),
        make_download("failed-then-cut", None, status=503, at=early),
        make_download("failed-then-cut", "<ownershipDocument>", at=late),
    ]
