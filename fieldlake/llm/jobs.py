"""Jobs that run each corpus operator with production settings on a directory of ``<table>.parquet``.

The tables are ``documents`` (``doc_id, text, lang``), ``benchmark`` (``item_id, text``),
``embeddings`` (``vec_id, embedding, label``) and ``pages`` (``page_id, url``). When an operator's
output is as large as the corpus, most jobs return checksums instead so that runs can be compared.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.decontamination import mark_contamination
from fieldlake.llm.fingerprints import (
    fingerprint_to_hex,
    count_near_duplicates,
    fingerprint_documents,
)
from fieldlake.llm.hard_negatives import mine_hard_negatives
from fieldlake.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from fieldlake.llm.neighbours import build_index, read_index, search_index, write_index
from fieldlake.llm.packing import split_into_chunks, assign_chunks_to_sequences
from fieldlake.llm.periodic_runs import collapse_runs
from fieldlake.llm.pii import pseudonymize
from fieldlake.llm.sharding import shuffle_into_shards
from fieldlake.llm.simhash import group_near_duplicates
from fieldlake.llm.substrings import remove_repeated_spans
from fieldlake.llm.token_store import read_documents, write_token_store
from fieldlake.llm.tokens import tokenize
from fieldlake.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from fieldlake.sources.readers import table_path
from fieldlake.sources.scratch import materialize, scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 8
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50
ANCHOR_ID_STEP = 100
SURROGATE_KEY_CONF = "spark.fieldlake.surrogateSecret"
SURROGATE_KEY_ENV_VAR = "FIELDLAKE_SURROGATE_SECRET"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(table_path(input_dir, table_name))


def resolve_tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's path in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the pseudonymization secret from the Spark config, falling back to the environment.

    If neither is set, generate a random key for this session. This is equally secure, but
    surrogates will not be consistent across sessions.
    """
    secret = spark.conf.get(SURROGATE_KEY_CONF, "") or os.environ.get(
        SURROGATE_KEY_ENV_VAR
    )
    if not secret:
        spark.conf.set(SURROGATE_KEY_CONF, secret := secrets.token_hex())
    return secret.encode()


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_language_model_on_train_split(documents: DataFrame) -> LanguageModel:
    """Train on all labelled documents that are not held out."""
    return train_language_model(documents.filter(~is_held_out()))


def build_checksummed_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks, each with its token ids and their CRC-32."""
    chunks = split_into_chunks(
        tokenize(documents, resolve_tokenizer_path(), END_OF_DOCUMENT_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each chunk's position, without its token ids."""
    return assign_chunks_to_sequences(build_checksummed_chunks(documents).drop("ids"))


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position of each document chunk in the 4,096-token training sequences."""
    return build_packing_manifest(read_corpus_table(spark, input_dir, "documents"))


def pseudonymized_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    documents = read_corpus_table(spark, input_dir, "documents").select(
        "doc_id", "text"
    )
    return pseudonymize(documents, get_surrogate_key(spark))


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's main language and spans, flagging held-out rows for evaluation."""
    documents = read_corpus_table(spark, input_dir, "documents")
    texts = documents.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts, fit_language_model_on_train_split(documents)).drop(
        "text"
    )


def token_store_checksums(
    spark: SparkSession, input_dir: str, path: str | None = None
) -> DataFrame:
    """Write the documents to a token store, read it back and return per-document checksums."""
    path = path or scratch_dir(spark, "tokens")
    documents = read_corpus_table(spark, input_dir, "documents")
    write_token_store(documents, path, resolve_tokenizer_path(), END_OF_DOCUMENT_ID)
    return (
        read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each ``vec_id`` divisible by 50."""
    index_path = scratch_dir(spark, "index")
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    write_index(build_index(vectors), index_path)
    return search_index(read_index(spark, index_path), queries, NUM_NEIGHBOURS)


def repeated_span_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier span, and hash the remaining text."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, input_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def shard_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shuffled shards, balanced by row count."""
    documents = read_corpus_table(spark, input_dir, "documents").select(
        "doc_id", "text"
    )
    return shuffle_into_shards(documents, NUM_SHARDS).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from ``URL_RULES``."""
    rules_array = F.array([F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = spark.range(1).select(F.inline(rules_array)).toDF("host", "path", "verdict")
    pages = read_corpus_table(spark, input_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item ids and minimum edit distance."""
    documents = read_corpus_table(spark, input_dir, "documents").select(
        "doc_id", "text"
    )
    annotated = mark_contamination(
        documents, read_corpus_table(spark, input_dir, "benchmark")
    )
    return annotated.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "matches.item_id AS item_ids",
        "array_min(matches.distance) AS edit_distance",
    )


def collapsed_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's periodic runs and collapse each to one period, preserving layout."""
    documents = read_corpus_table(spark, input_dir, "documents").select(
        "doc_id", "text"
    )
    return collapse_runs(documents, keep_layout=True)


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's weighted SimHash in hex and its near-duplicate count within 3 bits."""
    hashes = materialize(
        fingerprint_documents(read_corpus_table(spark, input_dir, "documents"))
    )
    return count_near_duplicates(hashes).withColumn(
        "fingerprint", fingerprint_to_hex("fingerprint")
    )


def training_triples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine positives and hard negatives for each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    return mine_hard_negatives(
        vectors, vectors.filter(F.col("vec_id") % ANCHOR_ID_STEP == 0)
    )


JOBS = (
    url_verdicts,
    language_predictions,
    near_duplicate_components,
    document_fingerprints,
    collapsed_texts,
    repeated_span_report,
    benchmark_contamination,
    pseudonymized_texts,
    nearest_embeddings,
    training_triples,
    shard_assignment,
    packed_pieces,
    token_store_checksums,
)
