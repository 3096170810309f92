"""Repeatable per-row random numbers derived from a key.

A split decided by ``randomSplit`` changes when the input is partitioned
differently, even with a seed.  Deriving a uniform number from the row's own
key makes the split a pure function of the data: every executor, every re-run
and every partitioning gives the same answer, and SQL engines that have
``md5`` reproduce it.

``u(key) = int(first 8 hex digits of md5("<seed>:<key>"), 16) / 2**32``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 101
_TWO_POW_32 = 4294967296.0


def _as_column(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def _hash_number(key, seed: int) -> Column:
    text = F.concat(F.lit(f"{seed}:"), _as_column(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_unit(key, seed: int = DEFAULT_SEED) -> Column:
    """Uniform number in [0, 1) determined by ``seed`` and the key's text."""
    return _hash_number(key, seed).cast("double") / F.lit(_TWO_POW_32)


def hash_fold(key, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Fold 0..folds-1 determined by ``seed`` and the key's text."""
    return (_hash_number(key, seed) % folds).cast("int")
