"""Derive the investment horizon, objective, expected return and age group from questionnaire answers."""

from riskloom.functions.numbers import ratio
from riskloom.functions.sql import literal
from riskloom.functions.text import matches, contains_any

# Patterns for numbers in free text. The signed pattern treats the hyphen in "3-5 Years" as a minus sign.
SIGNED_NUMBER_PATTERN = r"-?[0-9]+[.]?[0-9]*"
RANGE_AWARE_NUMBER_PATTERN = r"(?:(?<![0-9%] ?)-)?[0-9]+[.]?[0-9]*"

# Keywords and year thresholds for classifying an investment horizon.
OPEN_ENDED_WORDS = ("more than", "above", "greater")
LONG_TERM_WORDS = ("more than", "above", "long")
SHORT_TERM_WORDS = ("short",)
MEDIUM_TERM_WORDS = ("medium", "moderate")
SHORT_TERM_MAX_YEARS = 3
LONG_TERM_MIN_YEARS = 5

# Keywords for classifying an investment objective.
GROWTH_WORDS = ("capital appreciation", "wealth creation", "growth", "aggressive")
INCOME_WORDS = ("income", "saving", "preservation", "safety", "secure")

# Maximum age (inclusive) of each age group.
AGE_GROUPS = {"Young": 25, "Adult": 50, "Senior": 150}


def extract_numbers(text: str, range_aware: bool = False) -> str:
    """Extract all numbers from the text. With ``range_aware``, a hyphen between two numbers is not a minus sign."""
    pattern = RANGE_AWARE_NUMBER_PATTERN if range_aware else SIGNED_NUMBER_PATTERN
    return f"CAST(regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0) AS ARRAY<DOUBLE>)"


def duration_class(text: str, range_aware: bool = False) -> str:
    """Classify a horizon as ``short``, ``medium``, ``long`` or ``unknown`` by its largest year count, else by keyword."""
    max_years = f"array_max({extract_numbers(text, range_aware)})"
    return f"""CASE
        WHEN {matches(text, "[0-9]")} THEN CASE
            WHEN {contains_any(text, OPEN_ENDED_WORDS)} THEN 'long'
            WHEN {max_years} <= {SHORT_TERM_MAX_YEARS} THEN 'short'
            WHEN {max_years} >= {LONG_TERM_MIN_YEARS} THEN 'long'
            ELSE 'medium' END
        WHEN {contains_any(text, LONG_TERM_WORDS)} THEN 'long'
        WHEN {contains_any(text, SHORT_TERM_WORDS)} THEN 'short'
        WHEN {contains_any(text, MEDIUM_TERM_WORDS)} THEN 'medium'
        ELSE 'unknown' END"""


def objective_class(text: str) -> str:
    """Classify an objective as ``growth``, ``income`` or ``unknown``. Growth takes precedence if both match."""
    return f"""CASE
        WHEN {contains_any(text, GROWTH_WORDS)} THEN 'growth'
        WHEN {contains_any(text, INCOME_WORDS)} THEN 'income'
        ELSE 'unknown' END"""


def expected_return(text: str, range_aware: bool = False) -> str:
    """Return the mean of the numbers in the text, or 0 if there are none."""
    numbers = extract_numbers(text, range_aware)
    return ratio(
        f"aggregate({numbers}, 0D, (so_far, number) -> so_far + number)",
        f"size({numbers})",
    )


def age_group(age: str) -> str:
    """Return the age group, or null if the age is out of range."""
    when_clauses = " ".join(
        f"WHEN {age} <= {max_age} THEN '{group}'"
        for group, max_age in AGE_GROUPS.items()
    )
    return f"CASE WHEN {age} < 0 THEN NULL {when_clauses} END"
