"""Strict JSON and XML parsing on top of ``from_json`` and ``from_xml``."""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# An XML layout maps element names to nested layouts or to one of these two leaf types.
# Attribute names are prefixed with "_".
TEXT_TYPE = "array<string>"
ATTRIBUTE_TYPE = "string"
Layout = dict[str, "Layout | str"]

_CORRUPT_RECORD_COLUMN = "_fault"
# A random key, so that input data cannot forge it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

CDATA = r"<!\[CDATA\[.*?\]\]>"
COMMENT = r"<!--.*?-->"
_BARE_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos|#\d+|#x\p{XDigit}+);)"


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Predicate pushdown inlines a projected expression into the filter, which would parse each value
    several times. Wrapping the expression in a generator prevents this.
    """
    return F.explode(F.array(expression))


def parse_json(text: Column, content_type: str) -> Column:
    """Parse JSON of a declared type into a struct for ``get_json_content``.

    On its own, ``from_json`` ignores trailing data and accepts a single object as an array. So the
    text is parsed as the first member of a wrapper object, whose second must be the sentinel key.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"content":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    schema = f"{_SENTINEL} map<string, {content_type}>, {_CORRUPT_RECORD_COLUMN} string"
    return F.from_json(wrapped, schema, _JSON_OPTIONS)


def get_json_content(parsed: Column) -> Column:
    """Unwrap a ``parse_json`` result. Null unless the text was exactly one value of that type."""
    has_expected_keys = F.map_keys(parsed[_SENTINEL]) == F.lit(["content", _SENTINEL])
    return F.when(
        has_expected_keys & parsed[_CORRUPT_RECORD_COLUMN].isNull(),
        parsed[_SENTINEL]["content"],
    )


def parse_xml(text: Column, layout: Layout) -> Column:
    """Parse the children of an XML root element, leaving their text untrimmed.

    Every element becomes an array, because a scalar field would keep only the last occurrence.
    ``from_xml`` matches names case-insensitively, so elements that differ from a declared
    name only in case are renamed first to keep them from matching.
    """
    names = "|".join(
        sorted(set(_element_names(layout)), key=lambda name: (len(name), name))
    )
    wrong_case = rf"(?=(?i:{names})[\s/>])(?!(?:{names})[\s/>])"
    renamed = F.when(
        text.rlike("<(?!/)" + wrong_case),
        _insert_after(text, "</?" + wrong_case, "other."),
    )
    schema = f"struct<{_layout_to_ddl(layout)}, {_CORRUPT_RECORD_COLUMN}: string>"
    return F.from_xml(renamed.otherwise(text), schema, _XML_OPTIONS)


def is_well_formed_xml(text: Column) -> Column:
    """Check whether text is a well-formed XML element by parsing it and discarding the content.

    The parser also rejects an element with over 1,000 attributes, and elements nested over 1,000
    deep. For the latter, see ``without_nesting``.
    """
    schema = f"struct<_id: {ATTRIBUTE_TYPE}, {_CORRUPT_RECORD_COLUMN}: string>"
    return F.exists(F.array(F.from_xml(text, schema, _XML_OPTIONS)), is_well_formed)


def without_nesting(xml: Column) -> Column:
    """Flatten a document by turning every start and end tag into a self-closing element.

    The original is well-formed, at any depth, if the result is and the original tags are balanced.
    """
    skip_pattern = rf"(?:[^<]++|{CDATA}|{COMMENT}|<\?.*?\?>)*+"
    end_tag = r"/([^\s<>/]++)\s*+"
    start_tag = r"""(?![!?])((?:[^<>/"']++|"[^"]*+"|'[^']*+')++)/?"""
    flattened = F.regexp_replace(
        xml, rf"(?s)\G({skip_pattern})<(?:{end_tag}|{start_tag})>", "$1<$2$3/>"
    )
    return F.concat(F.lit("<root><all>"), flattened, F.lit("</all></root>"))


def is_well_formed(parsed: Column) -> Column:
    """Check whether ``parse_xml`` had input and parsed it to the end of its root element."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def escape_bare_ampersands(xml: Column) -> Column:
    """Escape each ``&`` that does not start a predefined entity or character reference."""
    escaped = _insert_after(xml, _BARE_AMPERSAND, "amp;")
    return F.when(xml.contains("&") & xml.rlike(_BARE_AMPERSAND), escaped).otherwise(
        xml
    )


def get_first_child(element: Column, *path: str) -> Column:
    """Follow a path of names from a parsed element, taking the first match at each level."""
    for name in path:
        element = F.get(element[name], 0)
    return element


def _insert_after(xml: Column, pattern: str, suffix: str) -> Column:
    """Insert ``suffix`` after each match outside CDATA and comments, in one linear pass."""
    skip_pattern = rf"(?:[^<&]++|{CDATA}|{COMMENT}|(?!{pattern})[<&])*+"
    return F.regexp_replace(xml, rf"(?s)\G{skip_pattern}{pattern}", "$0" + suffix)


def _layout_to_ddl(layout: Layout) -> str:
    return ", ".join(
        f"{name}: {spec if isinstance(spec, str) else f'array<struct<{_layout_to_ddl(spec)}>>'}"
        for name, spec in layout.items()
    )


def _element_names(layout: Layout) -> Iterator[str]:
    for name, spec in layout.items():
        if not name.startswith("_"):
            yield name
        if isinstance(spec, dict):
            yield from _element_names(spec)
