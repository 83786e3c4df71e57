"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All but the
last return the ``documents`` schema, with ``n_chars`` recomputed whenever the text changes; other
input columns are dropped. Texts are processed without truncation, and empty input produces empty
output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.llm import credentials, jaccard, line_dedup, packing, quality_rules
from tradetrail.llm.tables import DOCUMENTS, LABELS
from tradetrail.llm.tokenizer import vocabulary_path
from tradetrail.scratch import materialize_and_clean_up
from tradetrail.sources.tables import read_for_parsing, read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from ``labels``.

    Null and empty texts are dropped. Duplicate rows are evaluated independently, with equal results.
    """
    rules = quality_rules.learn_quality_rules(docs, read_table(spark, data_dir, LABELS))
    return quality_rules.keep_good_documents(docs.select(DOCUMENTS.columns), rules)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines that differ in at most 10% of their words, keeping the first occurrence.

    Documents reduced to 20% or less are dropped as near duplicates. Null and empty texts are
    unchanged. Rows with the same id and text count as one document and all get the same result.
    """
    return _update_char_counts(
        line_dedup.drop_duplicate_lines(docs.select(DOCUMENTS.columns))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Texts that are null or have no words are not grouped. Rows are also deduplicated by id and text.
    """
    return jaccard.drop_near_duplicates(docs.select(DOCUMENTS.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact likely credentials, ignoring widely copied examples and bare hashes.

    All rows are kept, including duplicates. Null texts stay null; null sources count as one owner.
    """
    return _update_char_counts(
        credentials.redact_secrets(docs.select(DOCUMENTS.columns))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, checksum and sequence position.

    A null or empty text yields one chunk with only the end token. Duplicates are packed separately.
    """
    chunks = packing.split_documents(
        docs, vocabulary_path("word_bpe_49k.json"), end_id=0
    )
    return packing.pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_for_parsing(spark, sf_dir, DOCUMENTS)
        *upstream, (_, last_stage) = stages
        return materialize_and_clean_up(
            lambda: last_stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
