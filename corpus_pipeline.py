"""From raw documents to a training mix: filter by quality, deduplicate twice, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages but
the last return the ``documents`` columns; extra input columns are dropped. Every stage processes
texts of any length without truncation and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.frames import aggregate, with_columns
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.jaccard import find_near_duplicate_components
from riskloom.llm.mixing import mix_sources, assign_cyclic_weights
from riskloom.llm.quality import fit_quality
from riskloom.llm.queries import SOURCE_WEIGHTS
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.tables import TABLE_COLUMNS, read_corpus_table, read_training_labels
from riskloom.runtime import build_session, materialize_as_table, resolve_output_dir
from riskloom.sources.sinks import write_table

DOCUMENT_COLUMNS = TABLE_COLUMNS["documents"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the compression-based quality classifier.

    Null text is treated as empty, duplicate rows get the same prediction, and a score equal to the threshold
    passes. If there are no usable labels, all documents are kept.
    """
    scored = fit_quality(docs, read_training_labels(spark, sf_dir, "quality")).score(
        docs
    )
    return scored.where("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of documents sharing 80% of their five-word shingles.

    A text with no words forms its own cluster. Rows with the same id are deduplicated by keeping the first,
    ordered by the remaining columns with nulls last. Rows with a null id are not clustered and are always kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    components = find_near_duplicate_components(docs).where("doc_id IS NOT NULL")
    id_flags = aggregate(
        components,
        ["doc_id"],
        "doc_id != min(component_id) AS is_copy",
        "count(*) > 1 AS is_shared",
    )
    # Materialize the ids so Spark knows their size. If they are small enough to broadcast, no text is shuffled.
    flagged_ids = materialize_as_table(id_flags.where("is_copy OR is_shared"))
    unique_docs = docs.join(flagged_ids, "doc_id", "left_anti")
    shared_ids = flagged_ids.where("NOT is_copy")
    if shared_ids.isEmpty():
        return unique_docs
    order_by = ", ".join(f"{name} NULLS LAST" for name in DOCUMENT_COLUMNS[1:])
    duplicates = docs.join(shared_ids, "doc_id", "left_semi")
    deduplicated = with_columns(
        duplicates, place=f"row_number() OVER (PARTITION BY doc_id ORDER BY {order_by})"
    ).where("place = 1")
    return unique_docs.union(deduplicated.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id, and drop documents emptied as a result.

    ``n_chars`` is recomputed for modified texts. All other documents, including those with no words, are unchanged.
    Rows with the same id, including exact duplicates, are not deduplicated against each other. Null ids sort last.
    """
    cleaned = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return cleaned.withColumn(
        "n_chars", expr("IF(n_removed = 0, n_chars, char_length(text))")
    ).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages, and remove those passages from the rest.

    ``n_chars`` is recomputed for modified texts. All other rows are unchanged, including null, empty and duplicate ones.
    """
    uncontaminated = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).where("NOT contaminated")
    updates = {
        "text": col("clean_text"),
        "n_chars": expr("IF(n_hit = 0, n_chars, char_length(clean_text))"),
    }
    return uncontaminated.withColumns(updates).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources with cyclic weights 5, 2, 1 into a mix with the same total word count as the input.

    Returns one row per sampled copy of a document (at most three), in training order. A null source sorts last,
    texts with no words are skipped, duplicate rows count separately, and ties are broken by source.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes to ``corpus/<stage>/``, which the next stage reads."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/corpus/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="the folder for the stages and the mix"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output)
