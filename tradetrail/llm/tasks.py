"""Helpers for running vectorized code in Spark tasks on size-limited chunks of a partition."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tradetrail.llm.arrays import split_by_size, run_bounds
from tradetrail.scratch import temporary_folder

Batches = Iterator[pa.RecordBatch]

# Vectorized code uses tens of bytes per byte of text, so this keeps worker memory near 100 MB.
SLICE_BYTES = 2 * 2**20


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, making this package importable on the executors."""

    def process_partition(batches: Batches) -> Batches:
        _reuse_freed_memory()
        return function(batches)

    share_library(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


@lru_cache(maxsize=1)
def share_library(spark: SparkSession) -> None:
    """Ship this package as a zip file so that executors can import it without installing it."""
    package = __package__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(resources.files(package), package):
            archive.writestr(path, source.read_bytes())
    temp_dir = temporary_folder(spark)
    zip_name = f"{package}-{temp_dir.uri.rpartition('-')[2]}.zip"
    temp_dir.create_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{temp_dir.uri}/{zip_name}")


def text_slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Batches:
    """Yield batch slices with about ``max_bytes`` of text each. A single text is never split."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[Batches]:
    """Yield an iterator of batches for each group of consecutive rows with equal keys.

    For many small groups this is far cheaper than ``applyInArrow``, which opens a new stream per
    group. The keys must be numeric and non-null, and the partition must be sorted by them.
    """

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [np.asarray(batch[key]) for key in keys]
            for start, stop in pairwise(run_bounds(*columns)):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, stop - start
                )

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), group)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Batches], Batches],
    schema: str,
    order: Sequence[Column | str] = (),
    number: Column | None = None,
) -> DataFrame:
    """Group rows by ``keys``, sort each group by ``order``, and apply ``function`` to it.

    The partition count is explicit because adaptive query execution would coalesce partitions by
    byte size, ignoring their compute cost. For large groups, pass a consecutive group index as
    ``number`` to assign them round-robin; hash partitioning would heavily skew the tasks.
    """

    def process_groups(batches: Batches) -> Batches:
        for group in groups(batches, keys):
            yield from function(group)

    n_partitions = get_shuffle_partitions(rows)
    if number is None:
        partitioned = rows.repartition(n_partitions, *keys)
    else:
        partitioned = rows.repartitionById(
            n_partitions, (number % n_partitions).cast("int")
        )
    return map_batches(
        partitioned.sortWithinPartitions(*keys, *order), process_groups, schema
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _reuse_freed_memory() -> None:
    """Raise glibc's dynamic mmap threshold so that memory for large temporary arrays is reused.

    glibc returns a block to the OS if it exceeds the largest one freed so far, a threshold capped
    at 32 MB. Vectorized code would otherwise spend half of its time on repeated page faults.
    """
    np.empty(31 * 2**20, np.uint8)


def _iter_source_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
