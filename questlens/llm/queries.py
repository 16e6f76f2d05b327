"""Queries that run each corpus operator with production settings on a data directory's tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `pages` (page_id, url). Tokenizer files are loaded from the
directory in the TOKENIZER_DIR environment variable, unless `tokenizer_dir` overrides it.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from questlens.llm.backoff import score_documents
from questlens.llm.corpus import read_documents, read_table
from questlens.llm.decontamination import flag_contaminated
from questlens.llm.jaccard_join import find_similar
from questlens.llm.language_id import identify_languages, train_language_model
from questlens.llm.pieces import encode_pieces
from questlens.llm.pseudonyms import pseudonymize
from questlens.llm.quality import evaluate_quality
from questlens.llm.token_store import read_index, read_tokens, write_token_store
from questlens.llm.url_filter import classify_urls
from questlens.workspace import new_work_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

PSEUDONYM_KEY_CONF = "spark.questlens.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "public key for trial runs"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonym key.

    If unset, fall back to an insecure default that lets anyone reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set: pseudonyms use a public key and protect nothing.",
            PSEUDONYM_KEY_CONF,
        )
    return key or _INSECURE_DEFAULT_KEY


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The file is only read on the submitting machine."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(documents, get_pseudonym_key(spark))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected, using quality cutoffs calibrated per language."""
    labels = read_table(spark, data_dir, "labels")
    return evaluate_quality(read_documents(spark, data_dir), labels).drop("row_hash")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using leave-one-out trigram counts."""
    return score_documents(read_documents(spark, data_dir), order=3)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% of documents not `held_out`."""
    documents = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "agreement"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    documents = read_documents(spark, data_dir)
    return encode_pieces(documents, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read back their token ranges and checksums."""
    path = output or new_work_path(spark, "token-store")
    documents = read_documents(spark, data_dir)
    write_token_store(
        documents, path, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    return read_tokens(read_index(spark, path), path, with_ids=False)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    return find_similar(read_documents(spark, data_dir), width=3, threshold=0.9)
