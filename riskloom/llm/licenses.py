"""Detect licence notices in texts by aligning them with templates using patience diff.

Words that occur exactly once in both a template and a text window are anchors. The longest
increasing subsequence of the anchors is matched first, and the gaps between them are aligned
recursively, since more words are unique within a gap. Coverage is the fraction of template
words that are matched, so detection tolerates edits and line breaks.
"""

import math
import re
from bisect import bisect, bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.sql import array_of
from riskloom.llm.arrays import find
from riskloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    TERMS,
    UNKNOWN,
    LicenseTemplate,
)
from riskloom.llm.spdx import LicenseCatalogue, parse_spdx_expression
from riskloom.llm.texts import ALPHANUMERIC_TABLE, TextReader, WordIndex, annotate

# "All rights reserved" is part of a copyright line if a copyright marker is at most COPYRIGHT_LINE_WORDS before it.
# Such a line is attributed to any licence named within GRANT_DISTANCE_WORDS.
COPYRIGHT_LINE_WORDS = 25
GRANT_DISTANCE_WORDS = 120

_NOTICES_TYPE = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT, license: STRING, terms: STRING, coverage: DOUBLE, binding: BOOLEAN>>"
_SPDX_TAG_TEMPLATE = LicenseTemplate(
    "SPDX", UNKNOWN, "SPDX-License-Identifier", "SPDX", is_name=True
)
_VERSION_SUFFIX_PATTERN = "-[0-9.]+$"
_STATED_VERSION_RE = re.compile(rb"\W+version\W+[0-9]", re.IGNORECASE)
_COPYRIGHT_RE = re.compile(r"copyright|\(c\)|©".encode(), re.IGNORECASE)

IndexPair = tuple[int, int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add each text's ``notices``, its sorted distinct ``licenses``, and the ``strictest_terms`` of its binding notices.

    A notice must match at least ``min_coverage`` of a template and all of its keywords. Case, punctuation and
    whitespace are ignored. When notices overlap, the best fit is kept, scored as the matched words minus twice
    the unmatched words in the span. Ties are broken by higher coverage, then shorter span, then earlier
    template. A licence is listed without a version only if the text names no version of it, and a reference
    to a nonexistent version produces no notice.

    An SPDX tag produces one notice per identifier in its expression (``riskloom.llm.spdx``). Identifiers without
    a template get unknown terms and a null licence. Every notice is ``binding`` except the stricter alternatives
    in such an expression. "All rights reserved" is ignored when it only ends the copyright line of a nearby licence.

    Texts are scanned in full. Null texts, empty texts and texts without notices get empty lists and null terms. All
    rows are preserved, including duplicates. Empty input gives empty output. Columns with the same names are replaced.
    """
    reader = make_notice_reader(templates, min_coverage)
    has_version = f"exists(notices.license, other -> regexp_replace(other, '{_VERSION_SUFFIX_PATTERN}', '-') <=> (own || '-'))"
    licenses_expr = f"filter(array_sort(array_distinct(array_compact(notices.license))), own -> NOT {has_version})"
    is_binding = "exists(notices, notice -> notice.binding AND notice.terms = kind)"
    strictest_expr = (
        f"try_element_at(filter({array_of(TERMS)}, kind -> {is_binding}), -1)"
    )
    summary_cols = {
        "licenses": expr(licenses_expr),
        "strictest_terms": expr(strictest_expr),
    }
    return annotate(docs, f"notices {_NOTICES_TYPE}", lambda: reader).withColumns(
        summary_cols
    )


def make_notice_reader(
    templates: Sequence[LicenseTemplate] = TEMPLATES, min_coverage: float = 0.8
) -> TextReader:
    """Return a function that extracts ``notices`` from a column of texts."""
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    spdx_pattern, *patterns = (
        _CompiledTemplate(template, min_coverage)
        for template in (_SPDX_TAG_TEMPLATE, *templates)
    )
    triggers = np.array(
        sorted(
            {word for pattern in (spdx_pattern, *patterns) for word in pattern.triggers}
        ),
        np.uint64,
    )
    catalogue = {
        template.license.lower(): (template.license, template.terms)
        for template in templates
    }
    families = {
        re.sub(_VERSION_SUFFIX_PATTERN, "", t.license)
        for t in templates
        if re.search(_VERSION_SUFFIX_PATTERN, t.license)
    }

    def extract_notices(texts: pa.Array) -> dict:
        words = WordIndex(texts, ALPHANUMERIC_TABLE, fold_case=True)
        hashes = words.hashes()
        positions = np.flatnonzero(find(triggers, hashes) >= 0)
        spdx_notices, occupied = _parse_spdx_tags(
            words, spdx_pattern.notices(words, hashes, positions), catalogue
        )
        matches = _select_non_overlapping(
            [
                match
                for pattern in patterns
                for match in pattern.notices(words, hashes, positions)
            ],
            occupied,
        )
        matches = [
            match
            for match in matches
            if match.license not in families
            or not _is_followed_by_version(words, match)
        ]
        notices = _drop_superseded_reservations(
            words, sorted(spdx_notices + matches, key=attrgetter("first"))
        )
        field_types = {
            "license": pa.string(),
            "terms": pa.string(),
            "coverage": pa.float64(),
            "binding": pa.bool_(),
        }
        fields = {
            name: pa.array(map(attrgetter(name), notices), dtype)
            for name, dtype in field_types.items()
        }
        starts = words.starts[[notice.first for notice in notices]]
        stops = words.stops[[notice.last for notice in notices]]
        return {"notices": words.texts.span_lists(starts, stops, **fields)}

    return extract_notices


def patience_align(left: Sequence, right: Sequence) -> list[IndexPair]:
    """Return the index pairs of aligned equal words, increasing in both sequences."""
    pairs = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        if anchors := _find_anchors(left, right, left_range, right_range):
            pairs += anchors
            bounds = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[IndexPair]) -> list[IndexPair]:
    """Return a longest subsequence of pairs with increasing second indices, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _find_anchors(
    left: Sequence, right: Sequence, left_range: range, right_range: range
) -> list[IndexPair]:
    """Find a gap's anchors. If no word is unique, fall back to a match next to an anchor, then to the first match."""
    left_words = left[left_range.start : left_range.stop]
    right_words = right[right_range.start : right_range.stop]
    left_counts = Counter(left_words)
    right_counts = Counter(right_words)
    first_positions = dict(zip(reversed(right_words), reversed(right_range)))
    matches = [
        (pos, first_positions[word])
        for pos, word in zip(left_range, left_words)
        if word in first_positions
    ]
    if unique_matches := [
        pair
        for pair in matches
        if left_counts[left[pair[0]]] == right_counts[left[pair[0]]] == 1
    ]:
        return longest_increasing_subsequence(unique_matches)
    if matches and left_range.stop < len(left) and left_words[-1] == right_words[-1]:
        return [(left_range[-1], right_range[-1])]
    return matches[:1]


class _Notice(NamedTuple):
    first: int
    last: int
    n_matched: int
    coverage: float
    license: str | None
    terms: str
    binding: bool = True

    @property
    def fit(self) -> int:
        """Match score. Unmatched words are penalised so that extending into the next sentence does not raise it."""
        return self.n_matched - 2 * (self.last - self.first + 1 - self.n_matched)


class _CompiledTemplate:
    """A licence template compiled to word hashes.

    A notice that may omit at most k template words must contain one of any k + 1 of them, and every keyword.
    Alignment is only attempted around these ``triggers``, for which long words are chosen because they are rare.
    """

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        words = WordIndex(
            pa.array([template.text, template.key_words]),
            ALPHANUMERIC_TABLE,
            fold_case=True,
        )
        hashes = words.hashes().tolist()
        length = words.counts[0]
        self._template = template
        self._words = hashes[:length]
        self._key_words = set(hashes[length:])
        if (
            not length
            or template.terms not in TERMS
            or not self._key_words <= set(self._words)
        ):
            raise ValueError(
                f"the template of {template.license} needs known terms and a text with its key words"
            )
        self._needed = (
            length if template.is_name else math.ceil(round(min_coverage * length, 9))
        )
        self._room = 0 if template.is_name else length // 2
        length_order = np.argsort((words.starts - words.stops)[:length], kind="stable")
        longest_first = [self._words[pos] for pos in length_order]
        trigger_words = [word for word in longest_first if word in self._key_words][:1]
        trigger_words = trigger_words or longest_first[: length - self._needed + 1]
        self.triggers = {
            trigger: [pos for pos, word in enumerate(self._words) if word == trigger]
            for trigger in trigger_words
        }

    def notices(
        self, words: WordIndex, hashes: np.ndarray, positions: np.ndarray
    ) -> Iterator[_Notice]:
        """Yield matches by aligning the template around each trigger, with a margin of half its length on each side."""
        positions = positions[
            np.isin(hashes[positions], np.array(list(self.triggers), np.uint64))
        ]
        length, resume_pos = len(self._words), 0
        for pos, text_idx in zip(positions.tolist(), words.owners(positions).tolist()):
            if pos < resume_pos:
                continue
            template_positions = self.triggers[int(hashes[pos])]
            margin = self._room
            start = max(
                pos - template_positions[-1] - margin,
                words.offsets[text_idx],
                resume_pos,
            )
            stop = min(
                pos - template_positions[0] + length + margin,
                words.offsets[text_idx + 1],
            )
            window = hashes[start:stop].tolist()
            window_words = set(window)
            if (
                not self._key_words <= window_words
                or sum(map(window_words.__contains__, self._words)) < self._needed
            ):
                continue
            pairs = patience_align(self._words, window)
            if len(pairs) >= self._needed and self._key_words <= {
                self._words[template_pos] for template_pos, _ in pairs
            }:
                resume_pos = start + pairs[-1][1] + 1
                yield _Notice(
                    start + pairs[0][1],
                    resume_pos - 1,
                    len(pairs),
                    len(pairs) / length,
                    *self._template[:2],
                )


def _parse_spdx_tags(
    words: WordIndex, tags: Iterable[_Notice], catalogue: LicenseCatalogue
) -> tuple[list[_Notice], set[int]]:
    """Return the notices in the tags' expressions, and the word positions that the tags and expressions occupy."""
    notices, occupied = [], set()
    for tag in tags:
        text_stop = words.texts.stops[words.owners(tag.last)]
        identifiers, end = parse_spdx_expression(
            words.texts.data, words.stops[tag.last], text_stop, catalogue
        )
        occupied.update(range(tag.first, np.searchsorted(words.starts, end)))
        for start, stop, *license_fields in identifiers:
            start_word, stop_word = np.searchsorted(
                words.starts, [start, stop]
            ).tolist()
            notices.append(
                _Notice(
                    start_word,
                    stop_word - 1,
                    stop_word - start_word,
                    1.0,
                    *license_fields,
                )
            )
    return notices, occupied


def _select_non_overlapping(
    notices: list[_Notice], occupied: set[int]
) -> list[_Notice]:
    """Greedily select the best notices that overlap neither each other nor the ``occupied`` word positions."""
    selected = []
    for notice in sorted(
        notices,
        key=lambda notice: (-notice.fit, -notice.coverage, notice.last - notice.first),
    ):
        if occupied.isdisjoint(span := range(notice.first, notice.last + 1)):
            occupied.update(span)
            selected.append(notice)
    return selected


def _is_followed_by_version(words: WordIndex, notice: _Notice) -> bool:
    text_stop = words.texts.stops[words.owners(notice.last)]
    return bool(
        _STATED_VERSION_RE.match(words.texts.data, words.stops[notice.last], text_stop)
    )


def _drop_superseded_reservations(
    words: WordIndex, notices: list[_Notice]
) -> list[_Notice]:
    """Drop "all rights reserved" notices superseded by a nearby licence grant. ``notices`` must be in text order."""
    grants = [
        notice for notice in notices if TERMS.index(notice.terms) < TERMS.index(UNKNOWN)
    ]

    def is_superseded(reservation: _Notice) -> bool:
        text_idx = words.owners(reservation.first)
        grant_idx = bisect(grants, reservation.first, key=attrgetter("first"))
        line_start = max(
            words.starts[max(reservation.first - COPYRIGHT_LINE_WORDS, 0)] - 1,
            words.texts.starts[text_idx],
        )
        neighbours = (
            grant
            for grant in grants[max(grant_idx - 1, 0) : grant_idx + 1]
            if words.owners(grant.first) == text_idx
        )
        distances = (
            max(grant.first - reservation.last, reservation.first - grant.last)
            for grant in neighbours
        )
        has_nearby_grant = any(
            distance <= GRANT_DISTANCE_WORDS for distance in distances
        )
        return has_nearby_grant and bool(
            _COPYRIGHT_RE.search(
                words.texts.data, line_start, words.starts[reservation.first]
            )
        )

    return [
        notice
        for notice in notices
        if notice.license != ALL_RIGHTS_RESERVED or not is_superseded(notice)
    ]
