"""Predefined queries that each apply one operator to a full table and return per-row results."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from streamtally.llm.common.tokenizing import resolve_tokenizer_path
from streamtally.llm.decontamination import find_contamination
from streamtally.llm.embedding_dedup import find_near_duplicate_vectors
from streamtally.llm.licenses import scan_licenses
from streamtally.llm.mixing import cycled_weights, plan_mix, word_count
from streamtally.llm.near_dedup import find_near_duplicate_groups
from streamtally.llm.substring_dedup import remove_repeated_strings
from streamtally.llm.tables import read
from streamtally.llm.token_files import read_documents, write_tokens
from streamtally.llm.toxicity import fit_toxicity, score_toxicity
from streamtally.sinks.scratch import materialize, create_scratch_directory
from streamtally.sources.files import repartition_small_table

# Source weights cycle through 5, 2 and 1, with a budget of 1.5x the corpus and at most two epochs.
STANDARD_MIX = {"weights": cycled_weights(5, 2, 1), "budget": 1.5, "max_epochs": 2}
STANDARD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated 100-byte substrings, and a hash of the remainder."""
    return remove_repeated_strings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the ids of the matching sentences."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "license_family",
        array_join("licenses", ",").alias("licenses"),
        array_join("sentence_ids", ",").alias("sentence_ids"),
        "n_unknown",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in benchmark 10-grams, and the items it matches."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix samples per document, and its source's target."""
    docs = read(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = plan_mix(doc_sizes, size="size", **STANDARD_MIX)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and checksum each one's token ids."""
    return write_and_list_tokens(read(spark, data_dir, "documents"))


def write_and_list_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Run the token round trip on `docs`, in a new directory at `path` or in scratch space."""
    spark = docs.sparkSession
    path = path or f"{create_scratch_directory(spark, 'token-files').path}/tokens"
    write_tokens(docs, path, resolve_tokenizer_path(STANDARD_TOKENIZER), EOS_TOKEN_ID)
    decoded_docs = read_documents(spark, path)
    return decoded_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings that are connected by a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("lang_threshold"),
        "rejected",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 75% on five-word shingles."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def get_sql_definition(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query, written against views of the tables."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(read(spark, data_dir, "documents"), "doc_id")
