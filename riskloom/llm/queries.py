"""Jobs that run each corpus operator over a full table and return row-level results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import with_columns_evaluated_once
from riskloom.llm.capture_index import build_capture_histories
from riskloom.llm.collocations import mine_collocations
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.hard_negatives import mine_hard_negatives
from riskloom.llm.jaccard import find_near_duplicate_components
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import mix_sources, assign_cyclic_weights
from riskloom.llm.quality import fit_quality
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.tables import (
    HOLDOUT_PREDICATE,
    read_corpus_table,
    read_training_labels,
)
from riskloom.llm.token_counts import Vocabulary, count_tokens
from riskloom.llm.top_k import quantize, top_k_inner_products
from riskloom.llm.toxicity import fit_toxicity
from riskloom.llm.vector_blocks import VectorBlocks
from riskloom.llm.warc import read_archives, write_archives
from riskloom.runtime import resolve_output_dir, repartition_if_few_files
from riskloom.sources.sinks import write_table

SOURCE_WEIGHTS = (5, 2, 1)
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_OTHER_WHITE_SPACE = range(0x09, 0x0E)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and return each document's score and toxic passages."""
    docs = _read_document_texts(spark, data_dir)
    scored = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic")).score(
        docs, threshold=0.5
    )
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted", "passages"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return find_near_duplicate_components(
        _read_document_texts(spark, data_dir), shingle_words=4, threshold=0.85
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, their locations, and the most restrictive terms."""
    return scan_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id", "licenses", "strictest_terms", "notices"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for each ID divisible by 50, with vectors quantized to 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a compression-based quality classifier on the training labels and score every document."""
    docs = _read_document_texts(spark, data_dir)
    scored = fit_quality(docs, read_training_labels(spark, data_dir, "quality")).score(
        docs, threshold=0.3
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "predicted",
        "size_difference",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_document_texts(spark, data_dir), benchmark, window=13, max_percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of 200-byte substrings duplicated in the corpus and return per-document stats."""
    return remove_repeated_bytes(
        _read_document_texts(spark, data_dir), min_bytes=200, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(coalesce(kept_bytes, X''), 256) AS kept_sha256",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files to ``archives/``, index them in ``capture_index/``, and return their metadata."""
    base_dir = resolve_output_dir(spark, output_dir)
    write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        f"{base_dir}/archives",
        min_revisit_bytes=0,
    )
    captures = read_archives(spark, f"{base_dir}/archives", payloads=False)
    return write_table(
        build_capture_histories(captures), f"{base_dir}/capture_index"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and return per-document stats."""
    cleaned = remove_repeated_passages(_read_document_texts(spark, data_dir), window=50)
    normalize_whitespace_sql = reduce(
        lambda expr, code: f"replace({expr}, chr({code}), ' ')",
        _OTHER_WHITE_SPACE,
        "text",
    )
    collapse_spaces_sql = (
        "IF(contains(kept, '  '), regexp_replace(kept, '  +', ' '), kept)"
    )
    return with_columns_evaluated_once(
        cleaned, kept=f"coalesce(trim({normalize_whitespace_sql}), '')"
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({collapse_spaces_sql}, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokenizer: str = DEFAULT_TOKENIZER_FILE,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 1,024-token context window."""
    docs = repartition_if_few_files(_read_document_texts(spark, data_dir), "doc_id")
    counts = count_tokens(docs, Vocabulary.load(tokenizer, tokenizer_dir), limit=1024)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit", "n_whole")


def hard_negatives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``training_triples`` on the embeddings table."""
    return training_triples(
        read_corpus_table(spark, data_dir, "embeddings", "label"), output_dir
    )


def training_triples(embeddings: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Mine five positives per anchor and five hard negatives per positive, using IDs divisible by 100 as anchors.

    Vectors are quantized in steps of 1/256. Candidate vectors are written to ``vector_blocks/``.
    """
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding").alias("vector")
    )
    blocks = VectorBlocks.build(
        vectors, f"{resolve_output_dir(vectors.sparkSession, output_dir)}/vector_blocks"
    )
    return mine_hard_negatives(
        vectors.where("vec_id % 100 = 0"),
        blocks,
        n_positives=5,
        n_negatives=5,
        min_percent=80,
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations per language among 2- to 5-word phrases that occur at least 100 times."""
    return mine_collocations(
        read_corpus_table(spark, data_dir, "documents"),
        min_count=100,
        max_words=5,
        top=2000,
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
