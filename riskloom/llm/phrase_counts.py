"""Exact counts of the frequent phrases of a corpus, by Rabin-Karp fingerprints.

Nearly all n-grams are rare, so they travel as a few bytes each and are never spelt out:

1. A shard hashes every n-gram from prefix polynomials and sorts the fingerprints. Equal ones are
   folded if their words are equal too, into a tally: fingerprint, count and a pointer to an occurrence.
2. A shuffle adds up the tallies of each fingerprint. Those that reach the minimum send their pointers home.
3. The shard spells out the phrases at these pointers, and their counts are added up by text.

Phrases that collide are told apart in the last step, so a collision costs work but changes no count.
Both exchanges move packets (``riskloom.llm.routes``), so only a frequent phrase ever becomes a row, and once.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from riskloom.llm.arrays import (
    GOLDEN_RATIO,
    changes,
    counts_to_offsets,
    concat_ranges,
    mix64,
    stable_argsort,
    serialize_table,
)
from riskloom.llm.routes import (
    PACKET_SCHEMA,
    ShuffleRoute,
    pack_numbers,
    pack_by_address,
    unpack_numbers,
)
from riskloom.llm.shards import SHARD_BYTES, Columns, ShardedCorpus
from riskloom.llm.texts import WordIndex, as_bytes
from riskloom.operators.quality import require_columns

# The bytes that end a piece of text, which no phrase crosses, and those that merely end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
UNKNOWN_LANGUAGE = "und"

# Fingerprints have this many bits more than it takes to number the corpus's bytes.
SPARE_BITS = 1

_IS_WORD_BYTE = bytes(
    value not in SEGMENT_DELIMITERS + WORD_DELIMITERS for value in range(256)
)
_IS_SEGMENT_DELIMITER = bytes(value in SEGMENT_DELIMITERS for value in range(256))
_INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))
_NO_SHARD = -1
_PHRASE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "lang": pa.string(),
        "phrase": pa.binary(),
        "occurrences": pa.int64(),
    }
)


def find_frequent_phrases(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """(lang, phrase, occurrences) for the phrases of 1 to ``max_words`` words that occur ``min_count`` times.

    Each language that has any word also gets the empty phrase, which occurs once for each word. A-Z are
    put in lower case, words are joined by one blank, and occurrences may overlap.
    """
    require_columns(docs, ["doc_id", "text", "lang"], "the documents")
    shards = ShardedCorpus(
        docs.selectExpr(
            "doc_id", "text", f"coalesce(string(lang), '{UNKNOWN_LANGUAGE}') AS lang"
        )
    )
    route = ShuffleRoute(shards.count, (SHARD_BYTES - 1).bit_length() + SPARE_BITS)

    def send_tallies(rows: pa.Table) -> Columns:
        shard = rows["shard"][0].as_py()
        return route.packets(
            ShardNgrams(rows, max_words).tallies(route.key_bits, shard), shard
        )

    def send_home(packets: pa.Table) -> pa.Table:
        frequent = Tallies.of(packets).frequent_by_shard(min_count)
        homes, cargo = pack_by_address(
            frequent._replace(keys=route.coarsened(frequent.keys)), frequent.shards
        )
        return pa.table({"shard": homes.astype(np.int32), "cargo": cargo})

    def send_phrases(rows: pa.Table, answers: pa.Table) -> Columns:
        return route.packets(
            ShardNgrams(rows, max_words).phrases(Tallies.of(answers)),
            rows["shard"][0].as_py(),
        )

    def verify(packets: pa.Table) -> pa.Table:
        is_kept = (pc.field("occurrences") >= min_count) | (pc.field("phrase") == b"")
        return Phrases.of(packets).table.filter(is_kept).drop_columns("key")

    stations = route.stations(
        shards.scan(send_tallies, PACKET_SCHEMA),
        lambda own: Tallies.of(own).unsettled(min_count),
    )
    answers = reduce(
        DataFrame.union,
        (own.applyInArrow(send_home, "shard INT, cargo BINARY") for own in stations),
    )
    spelt = route.stations(
        shards.scan_with(answers, send_phrases, PACKET_SCHEMA), Phrases.of
    )[-1]
    verified = spelt.applyInArrow(
        verify, "lang STRING, phrase BINARY, occurrences BIGINT"
    )
    return verified.selectExpr("lang", "string(phrase) AS phrase", "occurrences")


class Tallies(NamedTuple):
    """Counts of n-grams whose ``keys`` are fingerprints, each with the shard and the place there of one occurrence."""

    keys: np.ndarray
    counts: np.ndarray
    shards: np.ndarray
    pointers: np.ndarray

    @classmethod
    def of(cls, packets: pa.Table) -> "Tallies":
        """The tallies of all the packets together, in order."""
        together = cls(*unpack_numbers(packets, len(cls._fields))[0])
        return together.take(stable_argsort(together.keys))

    def take(self, places: np.ndarray) -> "Tallies":
        return Tallies(*(column[places] for column in self))

    def packed(self, runs: list[slice]) -> Iterator[bytes]:
        return pack_numbers(self, runs)

    def frequent_by_shard(self, min_count: int) -> "Tallies":
        """The tallies of the fingerprints that reach the minimum, in the order of their shards."""
        frequent = self.take(
            np.flatnonzero(self._is_frequent(min_count) & (self.shards != _NO_SHARD))
        )
        return frequent.take(stable_argsort(frequent.shards))

    def unsettled(self, min_count: int) -> "Tallies":
        """What a further hop needs. A frequent fingerprint goes on as one tally, however many shards have it."""
        is_frequent = self._is_frequent(min_count)
        counts = np.where(is_frequent, min_count, self.counts)
        shards = np.where(is_frequent, _NO_SHARD, self.shards)
        return self._replace(counts=counts, shards=shards).take(
            ~is_frequent | changes(self.keys)
        )

    def _is_frequent(self, min_count: int) -> np.ndarray:
        borders = np.append(np.flatnonzero(changes(self.keys)), len(self.counts))
        return (np.diff(counts_to_offsets(self.counts)[borders]) >= min_count).repeat(
            np.diff(borders)
        )


class Phrases:
    """A ``table`` of phrases that are spelt out, in the order of the keys that bring equal ones together."""

    def __init__(self, table: pa.Table):
        self.table = table.cast(_PHRASE_SCHEMA).sort_by("key")
        self.keys = self.table["key"].to_numpy()

    @classmethod
    def of(cls, packets: pa.Table) -> "Phrases":
        """The phrases of all the packets, added up by their text."""
        together = pa.concat_tables(
            pa.ipc.open_stream(cell.as_buffer()).read_all() for cell in packets["cargo"]
        )
        by_text = together.combine_chunks().group_by(
            _PHRASE_SCHEMA.names[:-1], use_threads=False
        )
        return cls(
            by_text.aggregate([("occurrences", "sum")]).rename_columns(
                _PHRASE_SCHEMA.names
            )
        )

    def packed(self, runs: list[slice]) -> Iterator[bytes]:
        return (serialize_table(self.table[run]) for run in runs)


class ShardNgrams:
    """The n-grams of a shard. The pointer to one is its first word's number, plus all words for each further word."""

    def __init__(self, rows: pa.Table, max_words: int):
        rows = pa.table(
            {"lang": pc.struct_field(rows["rest"], "lang"), "text": rows["text"]}
        ).sort_by("lang")
        self._words = WordIndex(rows["text"], _IS_WORD_BYTE, fold_case=True)
        self._max_words = max_words
        languages = rows["lang"].combine_chunks().dictionary_encode()
        spellings = self._words.strings()
        self._languages = languages.dictionary
        self._spellings = spellings.dictionary_encode()
        self._language_of = languages.indices.to_numpy().repeat(self._words.counts)
        self._n_words = len(self._language_of)

    def tallies(self, bits: int, shard: int) -> Tallies:
        """A tally for each run of occurrences that agree in a fingerprint of so many bits, and in their words."""
        fingerprints, pointers = self._fingerprints(bits)
        order = stable_argsort(fingerprints)
        fingerprints = fingerprints[order]
        pointers = pointers[order]
        opens = changes(fingerprints)
        repeats = np.flatnonzero(~opens)
        opens[repeats] = self._differ(pointers[repeats - 1], pointers[repeats])
        firsts = np.flatnonzero(opens)
        counts = np.diff(firsts, append=len(opens))
        return Tallies(
            fingerprints[firsts], counts, np.full(len(firsts), shard), pointers[firsts]
        )

    def phrases(self, tallies: Tallies) -> Phrases:
        """The phrases that the tallies point to, and for each language the empty one with the number of its words."""
        (further, firsts), n_words = np.divmod(
            tallies.pointers, self._n_words
        ), np.bincount(self._language_of)
        spoken = np.flatnonzero(n_words)
        offsets = counts_to_offsets(np.append(further + 1, np.zeros_like(spoken)))
        words = self._spellings.take(
            concat_ranges(firsts, further + 1)
        ).dictionary_decode()
        columns = [
            np.append(tallies.keys, np.zeros_like(spoken)),
            self._languages.take(np.append(self._language_of[firsts], spoken)),
            pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, words),
                pa.scalar(b" ", words.type),
            ),
            np.append(tallies.counts, n_words[spoken]),
        ]
        return Phrases(pa.table(columns, _PHRASE_SCHEMA.names))

    def _fingerprints(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Every n-gram's fingerprint and pointer. The former is the difference of two prefixes, scaled back."""
        hashes = WordIndex(
            self._spellings.dictionary, _IS_WORD_BYTE, fold_case=False
        ).hashes()
        salts = np.array(
            list(map(xxh3_64_intdigest, as_bytes(self._languages))), np.uint64
        )
        terms = mix64(
            hashes[self._spellings.indices.to_numpy()] + salts[self._language_of]
        )
        powers, inverses = (
            np.full(self._n_words, base).cumprod()
            for base in (GOLDEN_RATIO, _INVERSE_BASE)
        )
        prefixes = np.append(np.uint64(0), np.cumsum(terms * powers))
        goes_on = self._goes_on()
        starts = np.arange(self._n_words)
        found = []
        for length in range(1, self._max_words + 1):
            polynomials = (prefixes[length:][starts] - prefixes[starts]) * inverses[
                starts
            ]
            found.append(
                (
                    (polynomials >> (64 - bits)).view(np.int64),
                    starts + (length - 1) * self._n_words,
                )
            )
            starts = starts[goes_on[length:][starts]]
        return tuple(map(np.concatenate, zip(*found)))

    def _goes_on(self) -> np.ndarray:
        """Whether each word, and one after the last, is in the same piece as the word before it."""
        piece_ends = np.flatnonzero(
            np.frombuffer(self._words.texts.data.translate(_IS_SEGMENT_DELIMITER), bool)
        )
        goes_on = np.ones(self._n_words + 1, bool)
        goes_on[np.searchsorted(self._words.starts, piece_ends)] = goes_on[
            self._words.offsets
        ] = False
        return goes_on

    def _differ(self, pointers: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether the n-grams at two pointers differ in language, length or any word."""
        (further, left), (others_further, right) = np.divmod(
            pointers, self._n_words
        ), np.divmod(others, self._n_words)
        differ = (further != others_further) | (
            self._language_of[left] != self._language_of[right]
        )
        numbers = self._spellings.indices.to_numpy()
        pairs = np.flatnonzero(~differ)
        for step in range(self._max_words):
            differ[
                pairs[numbers[step:][left[pairs]] != numbers[step:][right[pairs]]]
            ] = True
            pairs = pairs[further[pairs] > step]
        return differ
