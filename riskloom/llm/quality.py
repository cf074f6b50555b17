"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. A dictionary's effect diminishes over a
long input, so each text is split into chunks and every chunk is compressed. The main feature is the size
difference per byte of text. The labelled texts are split into two folds. Each trains a dictionary pair
that is applied to the other, so the logistic calibration is fitted on out-of-fold features. It also uses the
compression ratio and text length, since the difference is less informative when both sizes are small.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from riskloom.llm.learning import LogisticModel, fit_logistic, sample_labelled_documents
from riskloom.llm.texts import TextReader, annotate, as_bytes

CHUNK_BYTES = 256
COMPRESSION_LEVEL = 3
SEGMENT_BYTES = 1000
MIN_TRAINING_BYTES = 2**14
SMOOTHING_BYTES = 16

_FEATURES = ("difference", "ratio", "shortness")

# Dictionaries trained on bad and good text, in that order.
DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionary pairs, and a logistic model that calibrates their mean size difference."""

    dictionaries: list[DictionaryPair]
    calibration: LogisticModel

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``size_difference``, ``score`` (probability of being good) and ``predicted`` (1 if score >= threshold).

        Only ``text`` is read, without truncation, and null is scored as an empty string. All rows are preserved,
        including duplicates. Empty input gives empty output. Columns with the same names are replaced.
        """
        bc_dictionaries = docs.sparkSession.sparkContext.broadcast(self.dictionaries)
        calibration = self.calibration

        def make_reader() -> TextReader:
            extract_features = _make_feature_extractor(bc_dictionaries.value)

            def score_batch(texts: pa.Array) -> dict:
                features = extract_features(texts)
                return {
                    "score": calibration.probabilities(features),
                    "size_difference": features[:, 0],
                }

            return score_batch

        scored_df = annotate(docs, "score DOUBLE, size_difference DOUBLE", make_reader)
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 12_000,
    dictionary_bytes: int = 2**20,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on at most ``max_rows`` of the ``labels`` (doc_id, label), where 1 is good and 0 is bad.

    Each dictionary is trained on randomly sampled chunks totalling at most four times ``dictionary_bytes``, taken
    from anywhere in texts of any length. The procedure is the same however little text a class has.
    Unusable labels are dropped as described in ``sample_labelled_documents``. With only one class, all scores
    are biased towards that class, and with no labels every text scores 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, max_rows, seed)
    folds = [sample_df.where(f"pmod(family, 2) = {fold_idx}") for fold_idx in (0, 1)]
    dictionaries = [_train_dictionary_pair(fold, dictionary_bytes) for fold in folds]
    out_of_fold = pa.concat_tables(
        map(_compute_features, folds, reversed(dictionaries))
    )
    features = np.column_stack([out_of_fold[name].to_numpy() for name in _FEATURES])
    return QualityModel(
        dictionaries, fit_logistic(features, out_of_fold["label"].to_numpy())
    )


def chunks_of(text: bytes) -> list[bytes]:
    """Split the whole text into evenly sized chunks of about ``CHUNK_BYTES``."""
    n_chunks = max(round(len(text) / CHUNK_BYTES), 1)
    return [
        text[start:stop]
        for start, stop in pairwise(
            len(text) * i // n_chunks for i in range(n_chunks + 1)
        )
    ]


def _split_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = pa.array(
            map(chunks_of, as_bytes(batch["text"])), pa.list_(pa.binary())
        )
        yield pa.record_batch(
            {
                "label": batch["label"].take(chunks.value_parent_indices()),
                "chunk": chunks.flatten(),
            }
        )


def _train_dictionary_pair(texts: DataFrame, dictionary_bytes: int) -> DictionaryPair:
    chunks_df = texts.mapInArrow(_split_labelled_chunks, "label INT, chunk BINARY")
    max_chunks = 4 * dictionary_bytes // CHUNK_BYTES + 1
    sample_dfs = (
        chunks_df.where(f"label = {label}").orderBy(xxhash64("chunk")).limit(max_chunks)
        for label in (0, 1)
    )
    chunks_by_label = [as_bytes(df.toArrow()["chunk"]) for df in sample_dfs]
    # Use the same size for both dictionaries so that the difference does not just reflect class imbalance.
    dict_size = min(
        dictionary_bytes,
        max(
            min(sum(map(len, chunks)) for chunks in chunks_by_label) // 2,
            MIN_TRAINING_BYTES // 2,
        ),
    )
    return tuple(_train_dictionary(chunks, dict_size) for chunks in chunks_by_label)


def _compute_features(texts: DataFrame, pair: DictionaryPair) -> pa.Table:
    bc_dictionaries = texts.sparkSession.sparkContext.broadcast([pair])

    def make_reader() -> TextReader:
        extract_features = _make_feature_extractor(bc_dictionaries.value)
        return lambda column: dict(zip(_FEATURES, extract_features(column).T))

    return (
        annotate(texts, ", ".join(f"{name} DOUBLE" for name in _FEATURES), make_reader)
        .drop("text")
        .toArrow()
    )


def _train_dictionary(chunks: list[bytes], dict_size: int) -> bytes:
    """Train a dictionary. Zstandard rejects small inputs, so add a zero-filled chunk and repeat the samples as needed."""
    samples = [*filter(None, chunks), bytes(CHUNK_BYTES)]
    samples *= math.ceil(MIN_TRAINING_BYTES / sum(map(len, samples)))
    return zstandard.train_dictionary(
        dict_size,
        samples,
        k=SEGMENT_BYTES,
        d=6,
        split_point=1.0,
        level=COMPRESSION_LEVEL,
    ).as_bytes()


def _make_feature_extractor(
    pairs: list[DictionaryPair],
) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that computes the ``_FEATURES`` of texts from their compressed sizes, averaged over the pairs."""
    compressors = [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dictionary, write_content_size=False, write_dict_id=False
        )
        for dictionary in map(zstandard.ZstdCompressionDict, chain(*pairs))
    ]

    def compute_sizes(text: bytes) -> list[int]:
        chunks = chunks_of(text)
        return [
            len(text),
            *(
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ),
        ]

    def extract_features(texts: pa.Array) -> np.ndarray:
        sizes = np.array(list(map(compute_sizes, as_bytes(texts))), float).T
        raw_size = sizes[0] + SMOOTHING_BYTES
        bad_size = sizes[1::2].mean(axis=0)
        good_size = sizes[2::2].mean(axis=0)
        return np.column_stack(
            [
                (bad_size - good_size) / raw_size,
                good_size / raw_size,
                1 / np.sqrt(raw_size),
            ]
        )

    return extract_features
