"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Texts are split into lines and hashed once. Exact duplicates are found from digests and positions
alone. Distinct lines are looked up in a ``segment_index``, and the few that share a segment become
candidates for the ``edit_join``. Text is shuffled only at the end, and only for documents with
lines to remove.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.markup import evaluate_once
from tradetrail.llm import arrays
from tradetrail.llm.edit_distance import WORD_DTYPE
from tradetrail.llm.edit_join import WORDS_PER_TILE, find_near_duplicate_lines
from tradetrail.llm.segment_index import find_shared_entries
from tradetrail.llm.tables import IDENTITY_TYPE, wrap_in_struct, identity, select_texts
from tradetrail.llm.tasks import Batches, map_batches, text_slices
from tradetrail.operators.joins import (
    join_group_aggregates,
    prefilter,
    split_by_prefilter,
)
from tradetrail.scratch import (
    materialize,
    materialize_and_clean_up,
    materialize_with_metrics,
)

WORDS_PER_EDIT = 10
MIN_KEPT_PERCENT = 20

_NON_WHITESPACE_PATTERN = r"[^ \t-\r]"
_WORD_BYTE_MASK = np.array(
    [byte not in b" \t\n\v\f\r" for byte in range(256)], np.uint8
)


def deduplicate_lines(
    docs: DataFrame,
    words_per_edit: int = WORDS_PER_EDIT,
    words_per_tile: int = WORDS_PER_TILE,
) -> DataFrame:
    """Remove duplicate lines and return ``(doc_id, text, n_lines, n_exact, n_near)`` for every row.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line is removed if
    an earlier one, removed or not, equals it (``n_exact``), or else differs from it by at most one
    word insertion, deletion or substitution per ``words_per_edit`` words of the later line
    (``n_near``). The same rule applies at every line length. Words are delimited by ASCII
    whitespace, and blank lines are always kept.

    Texts and lines are compared without truncation. A null text stays null and has no lines. Null
    ids sort last, and different texts with the same id are ordered by hash. Rows with the same id
    and text count as one document and all get the same result. Empty input gives empty output.
    """
    cleaned = _apply_line_removals(
        docs.select("doc_id", "text"), words_per_edit, words_per_tile
    )
    return cleaned.select("row.*", "n_lines", "n_exact", "n_near")


def drop_duplicate_lines(
    docs: DataFrame,
    words_per_edit: int = WORDS_PER_EDIT,
    min_kept_percent: int = MIN_KEPT_PERCENT,
) -> DataFrame:
    """Remove duplicate lines as in ``deduplicate_lines``, preserving all input columns.

    A row is dropped if removing lines leaves it blank or with at most ``min_kept_percent`` of its
    characters. Such a remainder is just the edited part of a near-duplicate document, which later
    deduplication would no longer detect.
    """
    cleaned = _apply_line_removals(docs, words_per_edit, WORDS_PER_TILE)
    above_threshold = F.expr(f"100L * length(row.text) > {min_kept_percent}L * n_chars")
    should_keep = F.expr("n_exact + n_near = 0") | above_threshold & F.col(
        "row.text"
    ).rlike(_NON_WHITESPACE_PATTERN)
    # Block further predicate pushdown, which would re-split a text for each of its lines.
    return (
        cleaned.withColumn("row", evaluate_once(F.col("row")))
        .filter(should_keep)
        .select("row.*")
    )


def _apply_line_removals(
    docs: DataFrame, words_per_edit: int, words_per_tile: int
) -> DataFrame:
    if words_per_edit < 2:
        raise ValueError(
            "With fewer than two words per edit, unrelated lines would be near"
        )
    removals = materialize_and_clean_up(
        lambda: _find_line_removals(docs, words_per_edit, words_per_tile)
    )
    rows = wrap_in_struct(docs).select(
        "row", evaluate_once(identity("row.doc_id", "row.text")).alias("identity")
    )
    candidates, unaffected = split_by_prefilter(rows, removals, "identity")
    kept_lines = "transform(array_except(sequence(0, size(lines) - 1), exact || near), i -> lines[i])"
    text = F.when(F.isnull("exact"), F.col("row.text")).otherwise(
        F.array_join(F.expr(kept_lines), "\n")
    )
    n_newlines = r"octet_length(row.text) - octet_length(replace(row.text, '\n'))"
    return (
        candidates.join(removals, "identity", "left")
        .withColumn("lines", evaluate_once(F.split("row.text", "\n")))
        .unionByName(unaffected, allowMissingColumns=True)
        .select(
            F.col("row").withField("text", text).alias("row"),
            F.length("row.text").alias("n_chars"),
            F.expr(f"coalesce({n_newlines} + 1L, 0) as n_lines"),
            F.expr("coalesce(array_size(exact), 0L) as n_exact"),
            F.expr("coalesce(array_size(near), 0L) as n_near"),
        )
    )


def _find_line_removals(
    docs: DataFrame, words_per_edit: int, words_per_tile: int
) -> DataFrame:
    """Return the ``exact`` and ``near`` duplicate line numbers for each affected ``identity``."""
    numbered = _lines(docs).withColumn("row", F.monotonically_increasing_id())
    lines, metrics = materialize_with_metrics(numbered, n_words=F.sum("n_words"))
    duplicates = materialize(_find_exact_duplicates(lines))
    possible_duplicates, non_duplicates = split_by_prefilter(lines, duplicates, "row")
    distinct_lines = non_duplicates.unionByName(
        possible_duplicates.join(duplicates, "row", "left_anti")
    )
    shared_entries = materialize(
        find_shared_entries(distinct_lines, metrics["n_words"] or 0, words_per_edit)
    )

    sorted_lines = (
        prefilter(shared_entries, "row")(lines)
        .drop("digest")
        .orderBy("identity", "number")
    )
    candidates = materialize(
        sorted_lines.withColumn("line", F.monotonically_increasing_id())
    )
    entries = materialize(
        shared_entries.join(candidates.select("row", "line", "n_words"), "row").drop(
            "row"
        )
    )
    near_duplicates = find_near_duplicate_lines(
        candidates.select("line", "words"), entries, words_per_edit, words_per_tile
    )
    return (
        duplicates.filter("is_later")
        .selectExpr("identity", "number as exact", "null as near")
        .union(
            candidates.join(near_duplicates, "line", "left_semi").selectExpr(
                "identity", "null", "number"
            )
        )
        .groupBy("identity")
        .agg(F.collect_set("exact").alias("exact"), F.collect_set("near").alias("near"))
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return every occurrence of each line except the first.

    ``is_later`` is false only for copies of the first occurrence from a duplicated document row.
    """
    first_occurrences = (
        lines.groupBy("digest")
        .agg(
            F.expr("min((identity, number, row)) as first"),
            F.expr("count(*) as n_rows"),
        )
        .filter("n_rows > 1")
    )
    is_later = "identity != first.identity or number != first.number as is_later"
    duplicates = join_group_aggregates(lines, first_occurrences, ["digest"]).filter(
        "row != first.row"
    )
    return duplicates.selectExpr("row", "identity", "number", is_later)


def _lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its 128-bit ``digest`` and packed ``words``."""

    def hash_lines(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            terminated = pc.binary_join_element_wise(
                batch["text"].cast(pa.string()), "", "\n"
            )
            data, text_bounds = arrays.to_byte_array(terminated)
            line_bounds = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
            words, word_bounds = arrays.hash_words(data, line_bounds, _WORD_BYTE_MASK)
            first_lines = line_bounds.searchsorted(text_bounds)
            n_words = np.diff(word_bounds)
            non_blank, view = np.flatnonzero(n_words), memoryview(data)
            doc_indices = arrays.row_indices(first_lines)[non_blank]
            spans = map(
                slice,
                line_bounds[non_blank].tolist(),
                line_bounds[non_blank + 1].tolist(),
            )
            digests = [xxhash.xxh3_128_digest(view[span]) for span in spans]
            packed = arrays.to_binary_array(
                words.astype(WORD_DTYPE), arrays.lengths_to_bounds(n_words[non_blank])
            )
            yield pa.record_batch(
                {
                    "identity": batch["identity"].take(doc_indices),
                    "number": (non_blank - first_lines[doc_indices]).astype(np.int32),
                    "digest": pa.array(digests, pa.binary()),
                    "n_words": n_words[non_blank],
                    "words": packed,
                }
            )

    schema = f"identity {IDENTITY_TYPE}, number int, digest binary, n_words long, words binary"
    return map_batches(select_texts(docs, identity()), hash_lines, schema)
