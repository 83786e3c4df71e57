"""Packing of documents into fixed-length training sequences, splitting only those that do not fit.

Pieces are hash-partitioned into shards of bounded size, and each shard is bin-packed independently
(see ``bins``). A shard is a representative sample of the lengths, so sharding costs about one extra
sequence per shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.llm.arrays import to_binary_array, lengths_to_bounds, row_indices
from tradetrail.llm.bins import best_fit_decreasing, improve_packing
from tradetrail.llm.tables import wrap_in_struct, select_texts
from tradetrail.llm.tasks import Batches, map_batches, map_groups, text_slices
from tradetrail.llm.tokenizer import broadcast_tokenizer, word_encoder
from tradetrail.scratch import materialize_with_metrics

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 32_768


def split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces.

    Returns ``(doc_id, piece, start, length, ids)``. Only a document longer than ``capacity`` has
    multiple pieces, and all but the last are full. ``ids`` are little-endian unsigned 32-bit
    integers. A null or empty text yields only ``end_id``. Rows are processed independently, so
    null and duplicate document ids pass through.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            ids, bounds = word_encoder(tokenizer_bc.value).encode(batch["text"], end_id)
            first_pieces = lengths_to_bounds(-(-np.diff(bounds) // capacity))
            doc_indices = row_indices(first_pieces)
            piece_numbers = np.arange(len(doc_indices)) - first_pieces[doc_indices]
            piece_bounds = np.append(
                bounds[doc_indices] + piece_numbers * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_numbers.astype(np.int32),
                    "start": piece_numbers * capacity,
                    "length": np.diff(piece_bounds),
                    "ids": to_binary_array(ids, piece_bounds),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(docs), tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in it, aiming for the fewest sequences.

    Each ``length`` must be between 1 and ``capacity``. Only lengths are sent to the packing tasks;
    other columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Duplicate rows are separate pieces. Ties in length are broken by input order.
    """
    numbered = wrap_in_struct(pieces).select(
        "row", F.monotonically_increasing_id().alias("row_id")
    )
    has_valid_length = F.col("row.length").between(1, capacity)
    numbered, counts = materialize_with_metrics(
        numbered, all=F.count("*"), fit=F.count_if(has_valid_length)
    )
    if counts["fit"] < counts["all"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    n_shards = max(1, math.ceil(counts["all"] / pieces_per_shard))

    def pack_shard(batches: Batches) -> Batches:
        shard = pa.concat_batches(batches)
        sizes = shard["length"].to_numpy()
        bins = improve_packing(sizes, best_fit_decreasing(sizes, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        starts = lengths_to_bounds(sizes[order])[:-1]
        yield pa.record_batch(
            {
                "row_id": shard["row_id"].take(order),
                "sequence_id": bins * n_shards + shard["shard"].to_numpy(),
                "offset": starts - starts[np.searchsorted(bins, bins)],
            }
        )

    lengths = numbered.selectExpr(
        f"pmod(xxhash64(row_id), {n_shards}) as shard",
        "row_id",
        "bigint(row.length) as length",
    )
    schema = "row_id long, sequence_id long, offset long"
    assignments = map_groups(
        lengths, ["shard"], pack_shard, schema, ["row_id"], number=F.col("shard")
    )
    assigned_row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    assigned_row = assigned_row.withField("offset", F.col("offset")).alias("row")
    return numbered.join(assignments, "row_id").select(assigned_row).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.expr("sort_array(collect_list((offset, doc_id, length, ids))) as pieces")
        )
        .selectExpr(
            "sequence_id",
            "pieces.doc_id as doc_ids",
            "pieces.length as lengths",
            "aggregate(pieces.ids, binary(''), (so_far, ids) -> so_far || ids) as ids",
        )
    )
