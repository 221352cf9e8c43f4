"""Job entry points for the corpus operators. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, size, when

from faultsieve.llm import mixing, packing, quality, sharding, simhash, token_files
from faultsieve.llm.domains import fit_domain_classifier
from faultsieve.llm.embedding_dedup import find_embedding_duplicates
from faultsieve.llm.language_id import fit_language_identifier
from faultsieve.llm.line_quality import fit_line_classifier
from faultsieve.llm.merkle import build_manifest, extend_manifest
from faultsieve.llm.prefix_trie import collect_turns, build_prefix_trie
from faultsieve.llm.pseudo_likelihood import fit_masked_model
from faultsieve.llm.pseudonyms import pseudonymize_text
from faultsieve.llm.tokens import vocabulary_path
from faultsieve.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)

# Include a small share of low-quality and toxic text so the model learns to recognize what to avoid.
DOMAIN_WEIGHTS = {"clean": 0.92, "low_quality": 0.05, "toxic": 0.03}
LANGUAGE_FOLDS = 5
QUALITY_FOLDS, HELD_OUT_QUALITY_FOLD = 4, 2
# Minimum expected fraction of good text for a document to be classified as good.
GOOD_SCORE = 0.7
NUM_SHARDS = 24
# End-of-document token IDs for packed sequences and token files.
PACKED_END_ID = 0
FILE_END_ID = 2

SECRET_CONFIG_KEY = "spark.faultsieve.pseudonymSecret"
_INSECURE_DEFAULT_SECRET = "not a secret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table as ``doc_id`` and ``domain``. The domain is null if the flags are inconclusive."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("toxic") == 0) & (col("quality") == 1), "clean")
    )
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and fall back to a public default meant for testing."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone who has this library can reverse the pseudonyms",
            SECRET_CONFIG_KEY,
        )
    return secret or _INSECURE_DEFAULT_SECRET


def soft_domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count for the target mixture."""
    docs = read_corpus_table(spark, data_dir)
    classifier = fit_domain_classifier(docs, read_domain_labels(spark, data_dir))
    return mixing.plan_mixture(docs, classifier, DOMAIN_WEIGHTS).drop("key")


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents, selected by ID checksum, is held out of training.

    Documents with a null ID belong to no fold: they are excluded from training and their ``held_out`` is null.
    """
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == 0
    )
    predictions = fit_language_identifier(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "byte_shares"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's placement and token ID checksum."""
    pieces = packing.split_into_pieces(
        read_corpus_table(spark, data_dir), vocabulary_path(), PACKED_END_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shuffle documents into 24 shards of equal row count and list their contents. Null text counts as zero bytes."""
    sharded_df = sharding.write_shards(
        read_corpus_table(spark, data_dir),
        resolve_output_dir(spark, output, "shards"),
        NUM_SHARDS,
    )
    return sharded_df.select(
        "record.doc_id",
        sharding.record_size(col("record.text")).alias("size"),
        crc32(coalesce("record.text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simple8b_token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token IDs to binary files, read them back, and return each document's position and checksum."""
    output = resolve_output_dir(spark, output, "token-files")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), output, vocabulary_path(), FILE_END_ID
    )
    documents = token_files.read_token_files(spark, output)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality.evaluate_quality(read_corpus_table(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "outlying"
    )


def feistel_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and return the new text with the replacement spans."""
    result = pseudonymize_text(col("text"), get_pseudonym_secret(spark)).alias("result")
    pseudonymized_df = (
        read_corpus_table(spark, data_dir)
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )
    return pseudonymized_df.withColumn("n_replaced", size("spans"))


def masked_pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir)
    return fit_masked_model(docs).score(docs)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label neighbor count at cosine similarity >= 0.93 and its component's minimum ID."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its connected component at Hamming distance <= 4."""
    components = simhash.find_simhash_duplicates(read_corpus_table(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document from its line-level quality. A quarter of the labels, selected by ID checksum, is held out.

    The score threshold is inclusive. Documents with a null ID belong to no fold and their ``held_out`` is null.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % QUALITY_FOLDS
        == HELD_OUT_QUALITY_FOLD
    )
    scores = fit_line_classifier(docs, labels.filter(~is_held_out)).score(docs)
    predicted = (col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "line_scores"
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its member conversations and the savings from prefix sharing."""
    return build_prefix_trie(
        collect_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


def corpus_manifest(
    spark: SparkSession,
    data_dir: str,
    earlier: str | None = None,
    earlier_root: str | None = None,
) -> DataFrame:
    """Return each document's Merkle leaf and inclusion proof for the corpus ``root``, to be stored for later audits.

    Given the directory and root of an ``earlier`` manifest, append the documents to that corpus incrementally.
    """
    docs = read_corpus_table(spark, data_dir)
    manifest = (
        extend_manifest(spark.read.parquet(earlier), earlier_root, docs)
        if earlier
        else build_manifest(docs)
    )
    return manifest.entries.drop("presented").withColumn(
        "root", lit(manifest.root).cast("string")
    )
