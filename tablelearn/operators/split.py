"""Repeatable train/test splits decided by a hash of each row's key.

``random_split`` needs no shuffle: membership is a filter on u(key).
``exact_split`` takes exactly ceil(fraction·n) rows with the smallest
(u, key); it finds the row at the cut by counting and then filters, never
sorting or moving the rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.keys import DEFAULT_SEED, hash_unit
from tablelearn.operators.ordering import values_at_ranks



def random_split(df: DataFrame, key, test_fraction: float = 0.3, seed: int = DEFAULT_SEED,
                 part: str = "part") -> DataFrame:
    """Label each row 'test' when u(key) < test_fraction, else 'train'.

    Equal keys always fall on the same side, whatever the partitioning.
    """
    u = hash_unit(key, seed)
    return df.withColumn(part, F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def exact_count(fraction: float, n: int) -> int:
    """ceil(fraction·n) in exact arithmetic (0.3·10 is 3, not 4)."""
    f = Fraction(str(fraction))
    return -(-f.numerator * n // f.denominator)


def exact_split(df: DataFrame, key: str, test_fraction: float = 0.3, seed: int = DEFAULT_SEED,
                part: str = "part") -> DataFrame:
    """Exactly ceil(test_fraction·n) rows with the smallest (u(key), key) are 'test'.

    The row at the cut is found by counting (``values_at_ranks``), first on u
    and, where rows on either side of the cut share its u, on their keys.  The
    split itself is then a filter, so no row is shuffled or written.  Keys must
    be numeric, unique and non-null for the share to be exact.
    """
    share = Fraction(str(test_fraction))
    with_u = df.withColumn("__u", hash_unit(F.col(key), seed))
    raised = lambda n: n * share.numerator + share.denominator - 1
    cut = values_at_ranks(with_u, [], "__u", lambda n: F.array(
        ((raised(n) - F.pmod(raised(n), F.lit(share.denominator))) / share.denominator).cast("bigint"))).first()
    if cut is None:
        test = F.lit(False)
    elif cut["left"] == cut["among"]:
        test = F.col("__u") <= F.lit(cut["value"])
    else:
        tied = with_u.filter(F.col("__u") == F.lit(cut["value"]))
        last = values_at_ranks(tied, [], key, lambda n: F.array(F.lit(cut["left"]))).first()["value"]
        test = (F.col("__u") < F.lit(cut["value"])) | ((F.col("__u") == F.lit(cut["value"])) & (F.col(key) <= F.lit(last)))
    return with_u.withColumn(part, F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("__u")
