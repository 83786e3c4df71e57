"""Detect secrets in a corpus, using owner counts to distinguish leaks from copied examples.

An example key from documentation appears under many unrelated owners, while a leaked key appears
under a single owner, however often it is repeated. Candidates are therefore hashed, and distinct
owners and repositories are counted per hash across the corpus. Findings never contain raw values.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tradetrail.functions.markup import evaluate_once
from tradetrail.llm.spans import mask_spans
from tradetrail.llm.tasks import share_library
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.scratch import materialize

EXAMPLE_OWNER_THRESHOLD = 5
PLACEHOLDER = "<SECRET>"
# Entropy threshold, low enough that a random 12-digit hex value almost always meets it.
MIN_BITS_PER_CHARACTER = 2.0

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
            "value_start": pa.int32(),
            "fingerprint": pa.string(),
            "looks_random": pa.bool_(),
            "is_bare": pa.bool_(),
        }
    )
)
_DUMMY_VALUE_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|your[_-]|x{6}|0{8}", re.I
)
# Keywords that indicate a credential, and how far to search on either side of a match.
_CREDENTIAL_KEYWORD_PATTERN = re.compile(
    r"(?:(?<![a-z])(?:api)?key|token|secret|passw(?:or)?d|credential|auth(?:orization)?|bearer)s?"
    r"(?![a-z])|(?-i:Key)",
    re.I,
)
_CONTEXT_CHARS = 40
# Line breaks (literal or escaped) and indentation within a value.
_SEPARATOR_PATTERN = r"(?:\s|\\{1,2}[nr])"


@dataclass(frozen=True)
class Detector:
    """Regex-based detector for one kind of secret.

    ``pattern`` ends in the group ``value``, which captures a secret of at least ``min_length``
    characters. ``hint`` is a prefilter regex without lookarounds that must match every text
    containing a candidate. Arrow runs it over a whole batch, so only the few matching texts reach
    Python. With ``needs_word``, a value only counts if a credential keyword appears nearby.
    """

    kind: str
    hint: str
    pattern: str
    min_length: int = 0
    is_base: bool = False
    needs_word: bool = False

    def propose(self, text: str) -> Iterator[dict]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = re.sub(_SEPARATOR_PATTERN, "", match["value"])
            if len(value) >= self.min_length:
                context_span = (
                    max(0, match.start() - _CONTEXT_CHARS),
                    match.end() + _CONTEXT_CHARS,
                )
                yield {
                    "kind": self.kind,
                    "start": match.start(),
                    "end": match.end(),
                    "is_base": self.is_base,
                    "value_start": match.start("value"),
                    "fingerprint": hashlib.sha256(value.encode()).hexdigest()[:32],
                    "looks_random": looks_random(value),
                    "is_bare": self.needs_word
                    and not _CREDENTIAL_KEYWORD_PATTERN.search(text, *context_span),
                }


# Token prefixes used by well-known services.
_SERVICE_PREFIX_PATTERN = (
    r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_|npm_)"
)
# Match a private key up to its END marker, however indented or quoted. Truncated keys lack one.
_KEY_LINE_PATTERN = "[A-Za-z0-9+/=]{40}"
_COMPLETE_KEY_PATTERN = (
    rf"(?=(?:(?!-----)[\s\S])*?{_KEY_LINE_PATTERN})(?:[^-]++|-(?!----))*+(?=-----END )"
)
_TRUNCATED_KEY_PATTERN = (
    rf"(?:{_SEPARATOR_PATTERN}*+{_KEY_LINE_PATTERN}[A-Za-z0-9+/=]*+)++"
)

DETECTORS = (
    Detector(
        kind="assign",
        hint=r"""[:=] *["']?[A-Za-z0-9+/_.=-]{12}""",
        pattern=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=12,
        is_base=True,
    ),
    Detector(
        "access", "AKIA", r"(?P<value>AKIA[A-Z0-9]+)", min_length=18, is_base=True
    ),
    Detector(
        "hex",
        r"[0-9a-f]{16}",
        r"(?P<value>[0-9a-f]{16,})",
        is_base=True,
        needs_word=True,
    ),
    Detector(
        "service",
        _SERVICE_PREFIX_PATTERN,
        rf"\b(?P<value>{_SERVICE_PREFIX_PATTERN}[\w-]{{20,}})",
    ),
    Detector(
        "jwt", r"\.eyJ", r"(?<![\w-])(?P<value>eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,})"
    ),
    Detector("bearer", "Bearer ", r"\bBearer (?P<value>[\w+/.=-]{20,})"),
    Detector("url_password", "://", r"(?<=://)[\w.%-]++:(?P<value>[^\s/@:]{8,}+)(?=@)"),
    Detector(
        kind="private_key",
        hint="PRIVATE KEY-----",
        pattern=f"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?P<value>{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_base)


def find_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, findings)`` for every row; see ``spans`` for the finding schema.

    Each finding also has the value's ``value_start`` and ``fingerprint``, its distinct counts
    ``n_owners`` and ``n_repositories``, and a ``verdict``:

    - ``example``: appears under at least ``example_owner_threshold`` owners;
    - ``placeholder``: has low entropy or matches a known dummy value;
    - ``bare``: a hex string with no credential keyword nearby, such as a commit hash;
    - ``live``: looks real and appears under one owner;
    - ``shared``: looks real and appears under a few owners.

    Base findings are always reported, others only if live or shared. They are sorted by start,
    then by ``DETECTORS`` order. Null or empty texts have no findings. Null counts as one owner, and
    as one repository per owner. Duplicate rows are all returned and do not inflate the counts. Long
    texts are scanned in full.
    """
    scanned_df = _with_row_ids(
        _scan_documents(docs, F.struct("doc_id"), owner_col, repository_col)
    )
    return _classify_candidates(scanned_df, example_owner_threshold).select(
        "row.doc_id", "findings"
    )


def redact_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Replace live and shared secret values with a placeholder, keeping all rows and columns.

    Examples, placeholders, bare hex strings and null texts are unchanged. Only documents with a
    candidate are staged and shuffled; the rest are read a second time and passed through.
    """

    @F.arrow_udf("string")
    def mask_secrets(texts: pa.Array, findings: pa.Array) -> pa.Array:
        spans = (
            [(f["value_start"], f["end"], PLACEHOLDER) for f in fs.as_py()]
            for fs in findings
        )
        return pa.array(map(mask_spans, texts.to_pylist(), spans), pa.string())

    scanned_df = _scan_documents(docs, F.struct("*"), owner_col, repository_col)
    classified_df = _classify_candidates(
        _with_row_ids(scanned_df.where("size(candidates) > 0")), example_owner_threshold
    )
    redacted_text = mask_secrets("row.text", F.filter("findings", _is_real_secret))
    redacted_df = classified_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    )
    return (
        scanned_df.where("size(candidates) = 0")
        .select("row")
        .union(redacted_df)
        .select("row.*")
    )


def looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_BITS_PER_CHARACTER and not _DUMMY_VALUE_PATTERN.search(value)


def _find_candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    any_hint = "|".join(detector.hint for detector in DETECTORS)
    matched_rows = pc.indices_nonzero(pc.match_substring_regex(texts, any_hint))
    matched_texts = texts.take(matched_rows)
    for detector in DETECTORS:
        for i in pc.indices_nonzero(
            pc.match_substring_regex(matched_texts, detector.hint)
        ).tolist():
            candidates[matched_rows[i].as_py()] += detector.propose(
                matched_texts[i].as_py()
            )
    return pa.array(
        [sorted(spans, key=lambda span: span["start"]) for spans in candidates],
        _CANDIDATES_TYPE,
    )


def _scan_documents(
    docs: DataFrame, row_struct: Column, owner_col: str, repository_col: str
) -> DataFrame:
    share_library(docs.sparkSession)
    candidates_udf = F.arrow_udf(_find_candidates, from_arrow_type(_CANDIDATES_TYPE))
    scanned_df = docs.select(
        row_struct.alias("row"),
        F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
        candidates_udf("text").alias("candidates"),
    )
    return scanned_df.withColumn("candidates", evaluate_once(F.col("candidates")))


def _with_row_ids(scanned_df: DataFrame) -> DataFrame:
    """Add ``row_id`` and materialize immediately, so the ids stay stable across retries."""
    return materialize(scanned_df.withColumn("row_id", F.monotonically_increasing_id()))


def _is_real_secret(finding: Column) -> Column:
    return finding["verdict"].isin("live", "shared")


def _classify_candidates(
    scanned_df: DataFrame, example_owner_threshold: int
) -> DataFrame:
    """Assign each candidate a verdict and collect the reportable findings per row."""
    candidates_df = scanned_df.select(
        "row_id",
        "owner",
        "repository",
        F.posexplode("candidates").alias("place", "candidate"),
    ).withColumn("fingerprint", F.col("candidate.fingerprint"))
    # Aggregate in two stages, so a hot fingerprint never needs all its documents in one set.
    owner_counts_df = (
        candidates_df.groupBy("fingerprint", "owner")
        .agg(F.count_distinct(F.struct("repository")).alias("n_repositories"))
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
        )
    )
    verdict = (
        F.when(F.col("n_owners") >= example_owner_threshold, "example")
        .when(~F.col("candidate.looks_random"), "placeholder")
        .when(F.col("candidate.is_bare"), "bare")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    finding = F.struct(
        "candidate.*", "n_owners", "n_repositories", verdict.alias("verdict")
    )
    findings_df = (
        join_group_aggregates(candidates_df, owner_counts_df, ["fingerprint"])
        .select(
            "row_id",
            "place",
            finding.dropFields("looks_random", "is_bare").alias("finding"),
        )
        .where(F.col("finding.is_base") | _is_real_secret(F.col("finding")))
        .groupBy("row_id")
        .agg(F.expr("sort_array(collect_list((place, finding))).finding as findings"))
    )
    return join_group_aggregates(
        scanned_df.select("row_id", "row"), findings_df, ["row_id"], "left"
    ).select("row", F.coalesce("findings", F.array()).alias("findings"))
