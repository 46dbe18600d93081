"""Deterministic random values derived from a seed, a purpose and a row key.

Each value is a hash of the row key rather than the output of a stateful generator, so results are
stable across repartitioning and task retries.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Makes experiments reproducible. Anyone who knows the seed can remove the privacy noise, so models
# intended for release must be fitted with ``secret_seed()`` instead.
DEFAULT_SEED = 42

_UNIFORM_HEX_DIGITS = 13


def secret_seed() -> int:
    """Generate a cryptographically secure 128-bit seed."""
    return secrets.randbits(128)


def derive_seed(seed: int, *purpose: object) -> int:
    """Derive an independent seed for the given purpose without revealing the parent seed."""
    digest = hashlib.sha256("|".join(map(str, (seed, *purpose))).encode()).digest()
    return int.from_bytes(digest[:16], "big")


def long_seed(seed: int, *purpose: object) -> int:
    """Derive a seed that fits in a BIGINT."""
    return derive_seed(seed, *purpose) % 2**63


def random_long(seed: int, purpose: str, key_col: Column | str) -> Column:
    """Return a uniformly distributed BIGINT for each key."""
    return F.xxhash64(F.lit(long_seed(seed, purpose)), key_col)


def random_choice(
    seed: int, purpose: str, key_col: Column | str, num_choices: int
) -> Column:
    """Return a uniformly distributed INT from 0 to ``num_choices - 1`` for each key."""
    return F.pmod(random_long(seed, purpose, key_col), F.lit(num_choices)).cast("int")


def random_uniform(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a uniform DOUBLE in (0, 1). Uses SHA-256, so it is suitable for privacy noise."""
    derived_seed = F.lit(str(derive_seed(seed, purpose)))
    digest = F.sha2(F.concat_ws("|", derived_seed, *key_cols), 256)
    bits = F.conv(F.substring(digest, 1, _UNIFORM_HEX_DIGITS), 16, 10).cast("long")
    return (bits + 0.5) / float(16**_UNIFORM_HEX_DIGITS)


def random_laplace(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Generate Laplace noise with scale 1 as the difference of two exponential samples."""
    log_u1 = F.ln(random_uniform(seed, f"{purpose} rise", *key_cols))
    log_u2 = F.ln(random_uniform(seed, f"{purpose} fall", *key_cols))
    return log_u1 - log_u2
