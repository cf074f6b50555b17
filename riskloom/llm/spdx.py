"""Parser for the licence expression that follows an ``SPDX-License-Identifier`` tag.

All licences joined by AND are binding. OR lets the user choose, so only the most permissive
alternative is binding. AND takes precedence over OR, and parentheses group. A WITH exception only
waives some of a licence's conditions, so it does not change the licence's terms.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from riskloom.llm.license_templates import TERMS, UNKNOWN

_TOKEN_RE = re.compile(
    rb"[ \t:\"']*([()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)"
)
_VERSION_QUALIFIER_RE = re.compile(r"(-only|-or-later|\+)\Z")

# Maps the lowercase identifier of each known licence to (licence, terms).
LicenseCatalogue = Mapping[str, tuple[str, str]]


class LicenseMention(NamedTuple):
    """An identifier's byte span, its licence (None if unknown), its terms, and whether they are binding."""

    start: int
    stop: int
    license: str | None
    terms: str
    binding: bool = False


def parse_spdx_expression(
    data: bytes, start: int, stop: int, catalogue: LicenseCatalogue
) -> tuple[list[LicenseMention], int]:
    """Return the licences in the expression at ``start`` and its end offset. Unclosed parentheses are closed implicitly."""
    # One stack entry per open group: a list of OR alternatives, each a list of its binding licences.
    stack, mentions, expected = [[[]]], [], "licence"

    def close_group() -> None:
        selected = _select_most_permissive(stack.pop())
        stack[-1][-1] += selected

    while token := _TOKEN_RE.match(data, start, stop):
        match expected, token[1].decode().lower():
            case "licence", "(":
                stack.append([[]])
            case "licence", identifier if identifier != ")":
                entry = catalogue.get(
                    _VERSION_QUALIFIER_RE.sub("", identifier), (None, UNKNOWN)
                )
                mentions.append(LicenseMention(*token.span(1), *entry))
                stack[-1][-1].append(mentions[-1])
                expected = "operator"
            case "exception", _:
                expected = "operator"
            case "operator", ")" if len(stack) > 1:
                close_group()
            case "operator", "with":
                expected = "exception"
            case "operator", "and":
                expected = "licence"
            case "operator", "or":
                stack[-1].append([])
                expected = "licence"
            case _:
                break
        start = token.end()
    while len(stack) > 1:
        close_group()
    binding = set(_select_most_permissive(stack[0]))
    return [mention._replace(binding=mention in binding) for mention in mentions], start


def _select_most_permissive(
    alternatives: list[list[LicenseMention]],
) -> list[LicenseMention]:
    return min(
        filter(None, alternatives),
        key=lambda mentions: max(TERMS.index(mention.terms) for mention in mentions),
        default=[],
    )
