"""Corpus pipeline from raw text to token ids: filter, deduplicate, decontaminate, scrub, encode.

Each stage takes the previous stage's output and the directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns, whatever their names.

The first stage drops null, empty and very short texts, and the second removes duplicate rows; later
stages also accept such rows. Long texts are not truncated, nulls in other columns are preserved,
and empty input produces empty output. See each operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from questlens.llm.corpus import read_documents, read_table, use_small_arrow_batches
from questlens.llm.decontamination import drop_contaminated
from questlens.llm.jaccard_join import drop_near_duplicates
from questlens.llm.pieces import encode_pieces
from questlens.llm.pseudonyms import pseudonymize_column
from questlens.llm.quality import drop_low_quality
from questlens.llm.queries import PIECE_MODEL, get_pseudonym_key, get_tokenizer_path
from questlens.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or their language's calibrated thresholds."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars` for the affected documents."""
    result = col("text")
    updated_columns = {"text": result["text"]}
    if "n_chars" in docs.columns:
        new_length = when(result["count"] > 0, length(result["text"]))
        updated_columns["n_chars"] = new_length.otherwise(col("n_chars"))
    pseudonymized = pseudonymize_column(col("text"), get_pseudonym_key(spark))
    return docs.withColumn("text", pseudonymized).withColumns(updated_columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with a round-trip decoding check."""
    use_small_arrow_batches(spark)
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii_pseudonyms", replace_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
