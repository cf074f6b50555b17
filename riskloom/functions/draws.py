"""Deterministic pseudo-random values derived from a row's key and a seed.

Unlike ``rand``, they are stable across task retries, repartitioning and changes in row order.
"""

from collections.abc import Sequence

from riskloom.functions.sql import literal


def random_bits(key: Sequence[str], seed: int, salt: str) -> str:
    """Hash the key to a pseudo-random bigint. Different salts give independent values."""
    return f"xxhash64({literal(f'{salt}/{seed}')}, {', '.join(key)})"


def uniform(key: Sequence[str], seed: int, salt: str) -> str:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        f"((shiftrightunsigned({random_bits(key, seed, salt)}, 12) + 0.5D) / {2**52}D)"
    )


def standard_normal(key: Sequence[str], seed: int, salt: str) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = uniform(key, seed, f"{salt}/radius")
    angle = uniform(key, seed, f"{salt}/angle")
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"
