"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tradetrail.filesystem import TemporaryFolder
from tradetrail.session import settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Tracks the intermediate tables that the enclosing ``materialize_and_clean_up`` call will delete.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("on_the_way", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tradetrail-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory, for output with no permanent location."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_scratch_dir(spark))


def save(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write rows to a new Parquet folder and read them back.

    The write's shuffle files are not needed afterwards, so Spark is configured to delete them
    immediately instead of waiting for garbage collection.
    """
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the scratch directory and read them back.

    This truncates the lineage, freezes non-deterministic values and gives the planner accurate size
    statistics. The files are kept until the application or an enclosing
    ``materialize_and_clean_up`` call ends.
    """
    if stack := _cleanup_stack.get():
        return stack.enter_context(staged(rows))
    return save(rows, temporary_folder(rows.sparkSession).uri + "/rows")


def materialize_and_clean_up(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result, then delete the intermediate tables that the job materialized."""
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            result = job()
        finally:
            _cleanup_stack.reset(token)
        return materialize(result)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and collect aggregate metrics during the write, avoiding an extra job."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows within a ``with`` block.

    The rows must be deterministic, because lost partitions are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize rows within a ``with`` block and delete the files on exit."""
    folder = temporary_folder(rows.sparkSession)
    try:
        yield save(rows, folder.uri + "/rows", *partition_by)
    finally:
        folder.remove()
