"""Flat-array representations of text batches and their words, and helpers to apply batch functions to a text column."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql import quoted
from riskloom.llm.arrays import (
    GOLDEN_RATIO,
    changes,
    hash_ngrams,
    counts_to_offsets,
    concat_ranges,
    mix64,
)
from riskloom.operators.quality import require_columns

# Lookup tables of word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_WHITE_SPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_TABLE = bytes(
    value >= 128 or bytes([value]).isalnum() for value in range(256)
)

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
SLICE_BYTES = 2 * 2**20

TextReader = Callable[..., Mapping[str, object]]


class TextBuffer:
    """UTF-8 texts concatenated into one buffer, with a space on both sides of each. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        texts = as_bytes(column)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.stops = np.cumsum(self.lengths + 1)
        self.starts = self.stops - self.lengths
        self.data = b" ".join([b"", *texts, b" " * 8])

    def totals(self, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, assigning each value to a text by its sorted buffer position in ``starts``."""
        return np.diff(counts_to_offsets(values)[self._offsets(starts)])

    def span_lists(
        self, starts: np.ndarray, stops: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Group sorted buffer spans into one list per text, with offsets relative to the start of that text."""
        offsets = self._offsets(starts)
        text_starts = np.repeat(self.starts, np.diff(offsets))
        spans = pa.record_batch(
            {"start": starts - text_starts, "stop": stops - text_starts, **fields}
        ).to_struct_array()
        return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return each text's bytes with the given spans removed. Spans must be sorted and non-overlapping."""
        keep_starts = np.sort(np.append(self.starts, stops))
        keep_stops = np.sort(np.append(self.stops, starts))
        kept_bytes = b"".join(
            self.data[start:stop]
            for start, stop in zip(keep_starts.tolist(), keep_stops.tolist())
        )
        return binary_array(
            kept_bytes,
            counts_to_offsets(self.lengths - self.totals(starts, stops - starts)),
        )

    def _offsets(self, starts: np.ndarray) -> np.ndarray:
        return np.append(np.searchsorted(starts, self.starts), len(starts))


class WordIndex:
    """Flat index of the words in a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self,
        column: pa.Array | pa.ChunkedArray,
        word_byte_table: bytes,
        *,
        fold_case: bool
    ):
        self.texts = TextBuffer(column)
        self._data = self.texts.data.lower() if fold_case else self.texts.data
        self._edges = np.flatnonzero(
            changes(np.frombuffer(self._data.translate(word_byte_table), bool))
        )[1:]
        self.starts, self.stops = self._edges[::2], self._edges[1::2]
        self.offsets = np.append(
            np.searchsorted(self._edges, self.texts.starts) // 2, len(self.starts)
        )
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return every word as a byte string."""
        return binary_array(self._data, np.append(0, self._edges)).take(
            np.arange(1, len(self._edges), 2)
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of every word, using only its first ``prefix_bytes`` bytes if given."""
        lengths = np.minimum(self.stops - self.starts, prefix_bytes or len(self._data))
        hashes = self._chunk_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            self._chunk_hashes(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes

    def shingle_sets(self, length: int) -> list[np.ndarray]:
        """Return each text's distinct ``length``-word shingles as sorted hashes. A shorter non-empty text is one shingle."""
        hashes = self.hashes()
        shingles, sets = hash_ngrams(hashes, length), []
        for start, stop in pairwise(self.offsets.tolist()):
            if stop - start >= length:
                text_shingles = np.sort(shingles[start : stop - length + 1])
                sets.append(text_shingles[changes(text_shingles)])
            else:
                sets.append(hash_ngrams(hashes[start:stop], max(stop - start, 1)))
        return sets

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def removal_spans(
        self, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to byte spans, each extending to the start of the next word or the end of the text."""
        next_word_starts = np.append(self.starts, len(self._data))[word_stops]
        return self.starts[word_starts], np.minimum(
            next_word_starts, self.texts.stops[self.owners(word_starts)]
        )

    def _chunk_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        chunks = mix64(byte_grams(self._data)[starts] << excess_bits)
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def byte_grams(data: bytes) -> np.ndarray:
    """Return a zero-copy view of every 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Split a column into slices of about ``target_bytes`` bytes to bound memory use. Texts are never split."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [
                *np.flatnonzero(changes(byte_offsets // target_bytes)).tolist(),
                len(texts),
            ]
        )
    ]


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return the quoted names of all columns except ``names`` (given in lowercase), ignoring column case."""
    return [quoted(name) for name in df.columns if name.lower() not in names]


def annotate(
    docs: DataFrame,
    output_ddl: str,
    make_reader: Callable[[], TextReader],
    *extra_inputs: str
) -> DataFrame:
    """Add columns derived from each row's ``text``, replacing any with the same names. Does not shuffle.

    ``make_reader`` is called once per task. The function it returns maps a slice of the texts, and of any
    ``extra_inputs``, to the columns declared in ``output_ddl``.
    """
    require_columns(docs, ["text"], "the documents")
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def read_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = make_reader()
        for batch in batches:
            results = (
                pa.record_batch(dict(reader(*batch[rows].flatten())))
                for rows in slice_by_bytes(batch.field("text"))
            )
            yield pa.concat_arrays(
                [
                    result.select(arrow_schema.names)
                    .cast(arrow_schema)
                    .to_struct_array()
                    for result in results
                ]
            )

    annotations = read_texts(
        struct(col("text").cast("string").alias("text"), *extra_inputs)
    )
    # Catalyst cannot push filters on the new columns through a generator, so the UDF is not evaluated twice.
    return docs.select(
        *columns_except(docs, *output_schema.names), inline(array(annotations))
    )


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a buffer and its value offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
