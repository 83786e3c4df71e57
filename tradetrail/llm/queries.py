"""Named queries that run each corpus operator on a directory of tables and summarize the output."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.llm import (
    bpe,
    clustering,
    credentials,
    jaccard,
    language_id,
    line_dedup,
    packing,
    perplexity,
    personal_data,
    quality_rules,
    token_files,
    top_k,
    whitening,
)
from tradetrail.llm.spans import summarize_spans
from tradetrail.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from tradetrail.llm.tokenizer import vocabulary_path
from tradetrail.llm.vectors import quantize
from tradetrail.scratch import temporary_folder
from tradetrail.sources.tables import read_for_parsing, read_table


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets and count likely live ones, treating sources as owners."""
    findings = credentials.find_secrets(_documents(spark, data_dir))
    return findings.select(
        "doc_id",
        *summarize_spans(F.col("findings"), credentials.BASE_KINDS),
        F.expr("bigint(size(filter(findings, f -> f.verdict = 'live'))) as n_live"),
        F.expr("array_join(findings.verdict, ',') as verdicts"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's personal data findings, including the score of each span."""
    findings = personal_data.find_personal_data(_documents(spark, data_dir))
    return findings.select(
        "doc_id",
        *summarize_spans(F.col("findings"), personal_data.BASE_KINDS),
        F.expr("array_join(cast(findings.score as array<string>), ',') as scores"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return checksums of each document's byte-level BPE token ids and decoded bytes."""
    ranks_path = vocabulary_path("byte_bpe_multi_50k.tiktoken", folder)
    return bpe.encode_documents(
        _documents(spark, data_dir), ranks_path, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ','), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each id divisible by ``every``."""
    vectors = top_k.quantize(read_table(spark, data_dir, EMBEDDINGS))
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % every == 0), vectors, k
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    tokenizer_path = vocabulary_path("word_bpe_49k.json", folder)
    pieces = packing.split_documents(
        _documents(spark, data_dir), tokenizer_path, end_id=0
    )
    return packing.pack_pieces(_replace_ids_with_checksum(pieces))


def token_file_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's location and checksum."""
    path = temporary_folder(spark).uri
    tokenizer_path = vocabulary_path("byte_bpe_50k.json", folder)
    token_files.write_token_files(
        read_table(spark, data_dir, DOCUMENTS), path, tokenizer_path, end_id=2
    )
    return _replace_ids_with_checksum(token_files.read_token_files(spark, path))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate document lines, removing any within edit distance 2 of an earlier line."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, DOCUMENTS))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.8."""
    return jaccard.near_duplicate_classes(_documents(spark, data_dir))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity under a model trained on high-quality, non-toxic ones."""
    trusted = read_table(spark, data_dir, LABELS).filter("quality = 1 and toxic = 0")
    return perplexity.classify_by_perplexity(_documents(spark, data_dir), trusted)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and classification under the base and learned rules."""
    docs = _documents(spark, data_dir)
    labels = read_table(spark, data_dir, LABELS)
    return quality_rules.classify_documents(
        docs, quality_rules.learn_quality_rules(docs, labels)
    )


def vector_clusters(
    spark: SparkSession, data_dir: str, k: int = 16, n_rounds: int = 3
) -> DataFrame:
    """Return each vector's k-means cluster and distance, with inertias and a centroid checksum."""
    vectors = quantize(read_table(spark, data_dir, EMBEDDINGS), scale=64)
    result = clustering.k_means(vectors, width=64, k=k, n_rounds=n_rounds)
    inertias = result.inertias()
    cluster = F.col("cluster")
    serialized_centroids = (
        ",".join(map(str, centroid)) for centroid in result.centroids
    )
    checksums = [
        hashlib.sha256(text.encode()).hexdigest() for text in serialized_centroids
    ]
    return result.assignments.withColumns(
        {
            "cluster_inertia": F.lit(inertias).cast("array<bigint>")[cluster],
            "inertia": F.lit(sum(inertias)).cast("bigint"),
            "centroid_sha256": F.lit(checksums).cast("array<string>")[cluster],
        }
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = _documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 0")
    predictions = language_id.predict(docs, language_id.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def whitened_vectors(
    spark: SparkSession, data_dir: str, n_components: int = 32, offset: int = 1_000_000
) -> DataFrame:
    """Return each vector's whitened components and their explained variance."""
    vectors = quantize(read_table(spark, data_dir, EMBEDDINGS), scale=64, offset=offset)
    result = whitening.whiten(vectors, n_components, padding=offset)
    explained_variance = F.lit(result.whitener.explained.tolist()).cast("array<double>")
    return result.rows.selectExpr("*", "posexplode(whitened) as (place, value)").select(
        "vec_id",
        F.expr("place + 1 as component"),
        F.lit(result.whitener.mean.n).cast("bigint").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        explained_variance[F.col("place")].alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, DOCUMENTS)


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
