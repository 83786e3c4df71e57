"""Find segments shared between lines, using an index of about one substring per corpus word.

The index is sharded by key (see ``exchange``), and only the few entries that match a segment become
Spark rows. Entries are matched map-side and again as each shard receives them. Matched entries are
replaced by one placeholder per key, so a hot key does not inflate any shard's state.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradetrail.llm.arrays import from_binary_array
from tradetrail.llm.edit_distance import WORD_DTYPE, segment_keys
from tradetrail.llm.exchange import (
    BLOCK_SCHEMA,
    Columns,
    Exchange,
    map_shards,
    choose_shard_count,
)
from tradetrail.llm.tasks import Batches, map_batches, text_slices

# mark = 2 * row + is_segment. A nonzero salt means the entry has already been matched.
_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("mark", "<i8"), ("salt", "<u2")])
_PLACEHOLDER = -1
# A hot key (over 1 / _HOT_SHARE of the current entries) counts as matched even without a segment.
_HOT_SHARE = 500


def find_shared_entries(lines: DataFrame, n_words: int, per_edit: int) -> DataFrame:
    """Return ``(key, row, is_segment)`` for all entries whose key repeats and belongs to a segment.

    The result may include a few false positives. ``lines`` must have a unique ``row`` from 0 to
    2**62 and packed ``words``, about ``n_words`` in total. Keys are truncated while keeping the
    collision rate at or below 1 in 4,096.
    """
    exchange = Exchange(_ENTRY_DTYPE, choose_shard_count(lines, n_words))
    dropped_bits = max(1, 64 - 12 - max(28, n_words.bit_length()))

    def emit_entries(batches: Batches) -> Batches:
        for batch in text_slices(batches, "words", 2**20):
            line_indices, keys, is_segment = segment_keys(
                *from_binary_array(batch["words"], WORD_DTYPE), per_edit
            )
            marks = 2 * batch["row"].to_numpy()[line_indices] + is_segment
            matched, pending = _split_matched_and_pending(
                (keys >> dropped_bits).view(np.int64), marks
            )
            salts = np.zeros(len(matched[0]) + len(pending[0]), np.uint16)
            salts[: len(matched[0])] = 1 + matched[1] % (2**16 - 1)
            yield from exchange.pack(*map(np.append, matched, pending), salts)

    def match_entries(batches: Batches) -> Batches:
        pending = np.empty((2, 0), np.int64)
        for *columns, salts in exchange.unpack(batches):
            prematched, unmatched = (
                [c[mask] for c in columns] for mask in (salts > 0, salts == 0)
            )
            matched, pending = _split_matched_and_pending(
                *map(np.append, pending, unmatched)
            )
            keys, marks = map(np.append, prematched, matched)
            yield pa.record_batch(
                {"key": keys, "row": marks >> 1, "is_segment": marks & 1 == 1}
            )

    blocks = exchange.route(
        map_batches(lines.select("row", "words"), emit_entries, BLOCK_SCHEMA)
    )
    return map_shards(blocks, match_entries, "key long, row long, is_segment boolean")


def _split_matched_and_pending(
    keys: np.ndarray, marks: np.ndarray
) -> tuple[Columns, Columns]:
    """Split entries into matched and pending, prefiltering on low key bits to minimize sorting."""
    is_segment = (marks & 1).astype(bool)
    hot_threshold = 16 + len(keys) // _HOT_SHARE
    candidates = np.flatnonzero(
        _is_matched(keys & 2 ** len(keys).bit_length() - 1, is_segment, hot_threshold)
    )
    _, group_ids = np.unique_inverse(keys[candidates])
    matched = candidates[_is_matched(group_ids, is_segment[candidates], hot_threshold)]
    placeholder_keys = np.unique_counts(keys[matched]).values
    to_emit = matched[marks[matched] != _PLACEHOLDER]
    return (keys[to_emit], marks[to_emit]), (
        np.append(np.delete(keys, matched), placeholder_keys),
        np.append(
            np.delete(marks, matched), np.full(len(placeholder_keys), _PLACEHOLDER)
        ),
    )


def _is_matched(
    group_ids: np.ndarray, is_segment: np.ndarray, hot_threshold: int
) -> np.ndarray:
    group_sizes = np.bincount(group_ids)
    is_matched = group_sizes > hot_threshold
    segment_groups = group_ids[is_segment]
    is_matched[segment_groups] = group_sizes[segment_groups] > 1
    return is_matched[group_ids]
