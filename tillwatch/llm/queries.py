"""Corpus operators with production settings, exposed as ``(spark, data_dir)`` queries over the standard tables."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    rint,
    sha2,
    size,
    sort_array,
    transform,
)

from tillwatch.llm.language_id import fit_language_model, identify_languages
from tillwatch.llm.license_templates import BASE_TEMPLATES
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.mixing import Source, plan_mix
from tillwatch.llm.packing import chunk_documents, pack_chunks
from tillwatch.llm.quality_classifier import fit_quality_model, score_quality
from tillwatch.llm.quality_rules import evaluate_documents
from tillwatch.llm.secrets import BASE_RULES, find_secrets
from tillwatch.llm.simhash import find_near_duplicate_groups
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.vector_search import find_top_inner_products
from tillwatch.session import work_folder
from tillwatch.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0
TOKEN_FILE_END_ID = 2
NUM_NEIGHBORS = 20
QUERY_ID_STEP = 20
QUANTIZATION_STEPS = 64


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def repeating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 5, 2, 1, 5, 2, 1, ... to the sources in order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with its token IDs replaced by a checksum."""
    chunks = chunk_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix, capped at three epochs per source."""
    planned = plan_mix(read_corpus_table(spark, data_dir), repeating_weights)
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes. The score is the highest span similarity, or 0 if none."""
    spans = col("licenses")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_TEMPLATES))

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back and return each document's position and checksum."""
    output_dir = work_folder(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir), output_dir, TOKEN_FILE_END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier. A quarter of the documents are held out from training."""
    held_out = _in_fold(2, of=4)
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristically bin-pack the corpus into sequences of up to 2,048 tokens and return one row per chunk."""
    return build_packing_layout(read_corpus_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, after flooring to multiples of 1/64."""
    # Avoid the built-in floor: it returns a long, which would convert NaN and infinities to finite values.
    scaled = transform(
        col("embedding").cast("array<double>"), lambda x: x * QUANTIZATION_STEPS
    )
    quantized = transform(scaled, lambda x: rint(x) - (rint(x) > x).cast("double"))
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    neighbors = find_top_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBORS
    )
    return neighbors.withColumn("score", col("score").try_cast("long"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line metrics, and whether it passes after line-level filtering."""
    return evaluate_documents(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text", "clean_text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the first member of its group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules and spans for all rules."""
    spans = col("secrets")

    def format_spans(matches: Column) -> Column:
        entries = transform(
            matches,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in BASE_RULES],
        sha2(
            format_spans(
                F.filter(spans, lambda span: span["rule_no"] < len(BASE_RULES))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out from all training."""
    held_out = _in_fold(0, of=5)
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
