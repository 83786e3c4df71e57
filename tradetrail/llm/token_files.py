"""Store a tokenized corpus as compressed random-access files (see ``seekable``) with a manifest.

Each task attempt writes uniquely named files, and a file is committed only once it is listed in
the manifest, which is written last. Retried or lost tasks can leave orphan files but never change
the corpus. Tasks write through PyArrow, so the output URI must use one of the ``_SCHEMES``.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain, count, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.filesystem import Folder
from tradetrail.llm import seekable
from tradetrail.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    from_binary_array,
    split_by_size,
    run_bounds,
)
from tradetrail.llm.id_ranges import compute_id_ranges
from tradetrail.llm.piece_cache import TOKEN_ID_DTYPE
from tradetrail.llm.tables import IDENTITY_TYPE, identity, select_texts
from tradetrail.llm.tasks import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    text_slices,
)
from tradetrail.llm.tokenizer import broadcast_tokenizer, vocabulary_size, word_encoder
from tradetrail.operators.running import choose_slice_count, with_running_aggregates
from tradetrail.scratch import materialize

FRAME_TOKENS = 2**15
FILE_TOKENS = 2**27

_FILES_SCHEMA = (
    "task int, number int, name string, n_tokens long, min_doc_id long, max_doc_id long"
)
_TOKENS_PER_BATCH = 2**20
# Maps Hadoop URI schemes to their PyArrow equivalents, for the file systems PyArrow supports.
_SCHEMES = {"s3a": "s3", "s3n": "s3"} | {
    name: name for name in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    frame_tokens: int = FRAME_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new corpus in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Every row is written: null doc ids sort last, and
    duplicate doc ids are ordered by text hash. Token ids are stored as uint16 if they all fit. A
    task rolls over to a new file after reaching ``file_tokens``, but never splits a document.

    Texts are read once and tokenized map-side, so only the packed token ids are shuffled.
    """
    folder = Folder(docs.sparkSession, path)
    uri = to_arrow_uri(folder.uri)
    if folder.count("manifest"):
        raise FileExistsError(f"{folder.uri} holds a corpus already")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    id_dtype = np.dtype(
        "<u2" if max(vocabulary_size(tokenizer_path) - 1, end_id) < 2**16 else "<u4"
    )

    def write_file(batches: Batches) -> dict:
        fs, root = FileSystem.from_uri(uri)
        name = f"tokens-{uuid.uuid4().hex}.zst"
        doc_id_bounds = []
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
            writer = seekable.Writer(stream, id_dtype.itemsize, frame_tokens)
            while writer.n_tokens < file_tokens and (batch := next(batches, None)):
                writer.append(
                    batch["doc_id"], *from_binary_array(batch["ids"], id_dtype)
                )
                doc_id_bounds += pc.min_max(batch["doc_id"]).as_py().values()
            writer.finish()
        min_id, max_id = pc.min_max(pa.array(doc_id_bounds, pa.int64())).values()
        return {
            "name": name,
            "n_tokens": writer.n_tokens,
            "min_doc_id": min_id,
            "max_doc_id": max_id,
        }

    def write_partition(batches: Batches) -> Batches:
        partition_id = np.int32(TaskContext.get().partitionId())
        slices = text_slices(batches, "ids")
        for file_index, first_slice in zip(count(), slices):
            entry = {"task": partition_id, "number": np.int32(file_index)} | write_file(
                chain([first_slice], slices)
            )
            yield pa.RecordBatch.from_pylist([entry])

    tokenized = _tokenize_sorted(docs, tokenizer_bc, end_id, id_dtype)
    file_stats = materialize(
        map_batches(tokenized, write_partition, _FILES_SCHEMA)
    ).selectExpr("*", "0 as all")
    n_slices = choose_slice_count(file_stats, ["all"])
    sums = {"start": F.col("n_tokens")}
    manifest = with_running_aggregates(
        file_stats, ["all"], ["task", "number"], n_slices, sums
    ).drop("all")
    manifest.write.parquet(f"{folder.uri}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all documents, or a short list of ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian uint32
    values. Only files and frames containing a requested document are read, and unknown doc ids are
    ignored. A corrupt frame fails the job.
    """
    uri = to_arrow_uri(Folder(spark, path).uri)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain(entry, requested_ids):
                with fs.open_input_file(f"{root}/{entry['name']}") as file:
                    yield from _documents(
                        seekable.Reader(file), entry["start"], requested_ids
                    )

    manifest = spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )
    partitioned = manifest.repartitionByRange(get_shuffle_partitions(manifest), "start")
    return map_batches(
        partitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI. Raises ValueError for an unsupported scheme."""
    scheme, _, rest = uri.partition(":")
    if scheme not in _SCHEMES:
        raise ValueError(
            f"Token files cannot be kept at {uri}; use one of {', '.join(_SCHEMES)}"
        )
    return f"{_SCHEMES[scheme]}:{quote(rest, safe=':/@')}"


def _tokenize_sorted(
    docs: DataFrame, tokenizer_bc: Broadcast, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Return ``doc_id`` and packed token ``ids``, globally sorted by ``doc_id``."""
    texts = select_texts(docs, identity())
    ranges = compute_id_ranges(texts, get_shuffle_partitions(docs))

    def encode(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            ids, bounds = word_encoder(tokenizer_bc.value).encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "range": ranges.numbers(batch["identity"]),
                    "ids": to_binary_array(ids.astype(id_dtype), bounds),
                }
            )

    schema = f"identity {IDENTITY_TYPE}, range int, ids binary"
    return (
        map_batches(texts.drop("doc_id"), encode, schema)
        .repartitionById(len(ranges), "range")
        .sortWithinPartitions(
            "identity.lacks_id", "identity.doc_id", "identity.text_hash"
        )
        .select("identity.doc_id", "ids")
    )


def _documents(
    reader: seekable.Reader, start: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    rows = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        rows = rows[np.asarray(pc.is_in(reader.doc_ids, pa.array(requested_ids)))]
    lengths = np.diff(reader.bounds)
    for batch_start, batch_stop in split_by_size(lengths[rows], _TOKENS_PER_BATCH):
        indices = rows[batch_start:batch_stop]
        runs = pairwise(run_bounds(indices - np.arange(len(indices))))
        ids = np.concatenate(
            [reader.read(indices[a], indices[b - 1] + 1) for a, b in runs]
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(indices),
                "start": start + reader.bounds[indices],
                "n_tokens": lengths[indices],
                "ids": to_binary_array(
                    ids.astype(TOKEN_ID_DTYPE), lengths_to_bounds(lengths[indices])
                ),
            }
        )


def _may_contain(entry: dict, sorted_ids: np.ndarray) -> bool:
    min_id = entry["min_doc_id"]
    max_id = entry["max_doc_id"]
    return min_id is not None and sorted_ids.searchsorted(
        min_id
    ) < sorted_ids.searchsorted(max_id, side="right")
