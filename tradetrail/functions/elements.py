"""SQL expressions that extract elements at any depth from XML that is known to be well-formed.

``from_xml`` follows fixed paths, but filers omit wrapper elements and add their own, and ``xpath``
would reparse a document for every field. Once ``plain`` has removed comments, processing
instructions and CDATA, every ``<`` starts a tag, so a linear scan finds an element at any depth.

An *element* here is the text from inside its start tag up to its end tag, or '' if it is missing.
Its end tag is the next one with the same name, unless ``has_self_nested_element`` is true. Such a
document must first go through ``with_depths``; the patterns then match on depth as well.

A character run that ends a branch of a possessive group is never backtracked into, so it is written
with a greedy ``+``. Java scans that in a tight loop, which it does not do for ``++``.
"""

from collections.abc import Mapping, Sequence

# The predefined XML entities.
_ENTITIES = (
    """map('&amp;', '&', '&lt;', '<', '&gt;', '>', '&quot;', '"', '&apos;', "'")"""
)
_QUOTED = r"(?:\x22[^\x22]*+\x22|\x27[^\x27]*+\x27)"
_INSIDE_TAG = rf"(?:[^>\x22\x27]+|{_QUOTED})*+"
_REST_OF_TAG = f"{_INSIDE_TAG}>"
_NAME_BOUNDARY = r"(?=[\s/>])"
_SPECIAL_MARKUP = r"(?s)<!\[CDATA\[(.*?)\]\]>|<!--.*?-->|<\?.*?\?>"

# Maximum nesting depth for the single-pass check. A Form 4 has six levels, including its root.
_USUAL_DEPTH = 8


def normalize_line_endings(xml: str) -> str:
    """Normalize line endings to LF. For a simple document, this is equivalent to ``plain``."""
    return rf"if(contains({xml}, '\r'), regexp_replace({xml}, '\r\n?', '\n'), {xml})"


def plain(xml: str) -> str:
    """Normalize a document to only tags and escaped text, with LF line endings."""
    normalized = normalize_line_endings(xml)
    # U+0001 is illegal in XML, so it is a safe delimiter for the start and end of CDATA.
    parts = f"split(regexp_replace({normalized}, r'{_SPECIAL_MARKUP}', char(1) || '$1' || char(1)), char(1))"
    escape_fn = "(part, i) -> if(i % 2 = 0, part, replace(replace(part, '&', '&amp;'), '<', '&lt;'))"
    has_special_markup = f"contains({xml}, '<!') or contains({xml}, '<?')"
    return f"if({has_special_markup}, array_join(transform({parts}, {escape_fn}), ''), {normalized})"


def is_simple(xml: str) -> str:
    """Check for only text and balanced tags, within ``_USUAL_DEPTH`` and with no self-nesting.

    This takes a single pass for any input. Names must be ASCII letters, digits or ``_``.
    """
    return rf"{xml} rlike r'\A{_simple_element_pattern()}\z'"


def has_self_nested_element(xml: str) -> str:
    """Check whether a non-root element of a ``plain`` document has a descendant of the same name.

    Searching the content of every element scans a document once per level, so simple documents are
    ruled out first.
    """
    start_tag = rf"<(?<!\A<)(?>([^\s/>]+)){_REST_OF_TAG}(?<!/>)"
    is_self_nested = (
        rf"{xml} rlike r'{start_tag}(?:[^<]+|<(?!/?\1{_NAME_BOUNDARY}))*+<(?!/)'"
    )
    return f"if({is_simple(xml)}, false, {is_self_nested})"


def with_depths(xml: str) -> str:
    """Annotate each start and end tag of a ``plain`` document with its depth: ``<a #0>..</a #0>``.

    Returns null unless the tags are balanced by name under a single root. A tag's depth is the
    number of preceding start tags minus end tags, which follows from its index among all tags and
    its index among tags of its type. This needs no running sum and supports any depth.
    """
    delimited = f"regexp_replace({xml}, r'(<{_INSIDE_TAG})(?<!/)>', '$1' || char(1))"
    tokens = f"transform(split({delimited}, char(1)), (text, place) -> (place as place, text as text))"

    def select_tags(is_end: bool, depth: str) -> str:
        filtered = (
            f"filter(pieces, p -> p.text != '' and contains(p.text, '</') = {is_end})"
        )
        return f"transform({filtered}, (p, n) -> (p.place as at, {depth} as depth, p.text as text))"

    start_tags = select_tags(False, "2 * n - p.place")
    end_tags = select_tags(True, "p.place - 2 * n - 1")
    tag_name = r"regexp_extract(t.text, r'<([^\s<]++)[^<]*+\z')"
    tags_by_depth = f"sort_array(transform(tags, t -> (t.depth as depth, t.at as at, {tag_name} as name)))"
    is_balanced = """size(level) > 1 and level[0].depth = 0 and level[1].at = size(level) - 1
        and size(split(tags[0].text, '<')) = 2 and size(level) % 2 = 0
        and size(filter(level, (t, i) -> i % 2 = 1 and t.name != '/' || level[i - 1].name)) = 0"""
    annotated = "array_join(transform(tags, t -> t.text || ' #' || t.depth || '>'), '')"
    validated = f"if({let('level', tags_by_depth, is_balanced)}, {annotated}, null)"
    return let(
        "pieces",
        tokens,
        let("tags", f"sort_array({start_tags} || {end_tags})", validated),
    )


def first(parent: str, name: str) -> str:
    return f"regexp_extract({parent}, r'<{name}{_NAME_BOUNDARY}({_element_remainder_pattern(name)})')"


def first_value(parent: str, name: str) -> str:
    """Extract the first ``value`` inside the first ``name`` element, falling back to that element."""
    other_tag = f"<(?!{_end_tag_pattern(name, 'outer')}|value{_NAME_BOUNDARY})"
    before_value = (
        f"{_start_tag_remainder_pattern('outer')}(?<!/>)(?:[^<]+|{other_tag})*+"
    )
    prefix = f"<{name}{_NAME_BOUNDARY}(?:{before_value}<value)?"
    return f"regexp_extract({parent}, r'{prefix}({_element_remainder_pattern(f'(?:{name}|value)')})', 2)"


def every(parent: str, name: str) -> str:
    """Extract all elements with the given name, in document order."""
    return f"regexp_extract_all({parent}, r'<{name}{_NAME_BOUNDARY}(?=({_element_remainder_pattern(name)}))')"


def find_all_by_names(parent: str, names: Sequence[str]) -> str:
    """Like ``every``, but for several names, and slower. Each result starts with its tag name."""
    pattern = (
        f"<(?=(({'|'.join(names)}){_NAME_BOUNDARY}{_element_remainder_pattern(r'\2')}))"
    )
    return f"regexp_extract_all({parent}, r'{pattern}')"


def texts(elements: Mapping[str, str]) -> str:
    """Build a struct of each element's untrimmed text, including descendants (null if missing)."""
    strip_tags_fn = (
        rf"e -> if(e = '', null, regexp_replace(e, r'(?:\A|<){_REST_OF_TAG}', ''))"
    )
    values = _unescape_entities(
        f"transform(array({', '.join(elements.values())}), {strip_tags_fn})"
    )
    fields = ", ".join(
        f"'{field}', found[{index}]" for index, field in enumerate(elements)
    )
    return let("found", values, f"named_struct({fields})")


def get_attribute(element: str, name: str) -> str:
    """Extract an attribute value from an element returned by ``every``, or null if missing."""
    other_attributes = rf"\A(?:\s++(?!{name}\s*=)[^\s=>]++\s*=\s*{_QUOTED})*+"
    quoted = rf"regexp_extract_all({element}, r'{other_attributes}\s++{name}\s*=\s*({_QUOTED})')"
    unquote_fn = r"q -> translate(substring(q, 2, length(q) - 2), '\t\n', '  ')"
    return f"get({_unescape_entities(f'transform({quoted}, {unquote_fn})')}, 0)"


def split_on_references(text: str) -> str:
    """Split text so that each entity or character reference is a separate token."""
    return f"split({text}, '(?=&)|(?<=;)')"


def parse_code_point(token: str) -> str:
    """Parse the code point of a character reference, returning null for any other token."""
    decimal = rf"regexp_substr({token}, r'(?<=\A&#)\d++(?=;\z)')"
    hexadecimal = rf"regexp_substr({token}, r'(?<=\A&#x)\p{{XDigit}}++(?=;\z)')"
    hex_digits = f"left(trim(leading '0' from {hexadecimal}), 8)"
    return f"try_cast(coalesce({decimal}, conv('0' || {hex_digits}, 16, 10)) as double)"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _simple_element_pattern(level: int = 1) -> str:
    """Build a regex for an element and its content. Group n captures the open tag name at level n."""
    ancestors = "|".join(rf"\{ancestor_level}" for ancestor_level in range(1, level))
    not_ancestor = f"(?!(?:{ancestors}){_NAME_BOUNDARY})" if ancestors else ""
    start_tag = rf"<{not_ancestor}(?>(\w+))(?:>|(?=[\s/]){_REST_OF_TAG})"
    children = (
        f"(?:{_simple_element_pattern(level + 1)}[^<]*)*+"
        if level < _USUAL_DEPTH
        else ""
    )
    return rf"{start_tag}(?:(?<=/>)|(?<!/>)[^<]*{children}</\{level}[ \t\r\n]*>)"


def _element_remainder_pattern(name: str) -> str:
    content = f"(?:[^<]+|<(?!{_end_tag_pattern(name, 'depth')}))*+"
    return f"{_start_tag_remainder_pattern('depth')}(?:(?<=/>)|{content})"


def _start_tag_remainder_pattern(group: str) -> str:
    """Build a regex for the rest of a start tag. ``group`` captures its depth annotation, if any."""
    return rf"(?:[^>#\x22\x27]+|{_QUOTED})*+(?<{group}>[#\d]*+)>"


def _end_tag_pattern(name: str, group: str) -> str:
    return rf"/{name}\s*+\k<{group}>>"


def _unescape_entities(strings: str) -> str:
    """Decode the entity and character references in an array of strings."""
    hex_digits = f"lpad(hex(bigint({parse_code_point('p')})), 8, '0')"
    character = f"decode(unhex('0000FEFF' || {hex_digits}), 'UTF-32')"
    decode_fn = f"p -> if(startswith(p, '&#'), {character}, nvl(try_element_at({_ENTITIES}, p), p))"
    decoded = f"concat_ws('', transform({split_on_references('t')}, {decode_fn}))"
    return f"transform({strings}, t -> if(contains(t, '&'), {decoded}, t))"
