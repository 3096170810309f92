"""Quality rules whose cutoffs are certified, on labelled documents, to reject few good ones."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import table, written

_SPACES, _SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
#: Share of good documents that each certified rule may reject, and the chance that any certificate is wrong.
RISK, ERROR = 0.02, 0.05
#: Rules reject above a cutoff; these are the cutoffs that may be certified, from harsh to mild.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5),
    "dup_line_share": (0.05, 0.1, 0.2, 0.3, 0.5, 0.7),
    "repeat_share": (0.05, 0.1, 0.2, 0.3, 0.4),
    "word_length": (7.0, 8.0, 9.0, 10.0, 12.0, 15.0),
}


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in three-word windows that occur again."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    n, again = len(words), 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        hit = np.zeros(n, dtype=bool)
        at = np.flatnonzero(np.fromiter(map(counts.__getitem__, windows), dtype=np.int64, count=n - 2) > 1)
        for k in range(3):
            hit[at + k] = True
        again = int(hit.sum())
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    return (n, len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), again)


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each whole text (all 0 for null), as ``long`` columns."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(*text_measures(x), (x or "").count("\n") + 1) for x in texts]
            yield pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"])

    return docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")


def shares() -> dict[str, Column]:
    """The quantities that rules are set on."""
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return {"symbol_share": part("n_symbols", "word_chars"), "dup_line_share": part("n_dup_lines", "n_lines"),
            "repeat_share": part("n_repeat_words", "n_words"), "word_length": part("word_chars", "n_words")}


def stratum() -> Column:
    """Short, middle and long documents are certified apart, as their measures differ."""
    return F.when(F.col("n_words") < 200, "short").when(F.col("n_words") < 1000, "middle").otherwise("long")


def at_most(hits: int, n: int, share: float) -> float:
    """Exact binomial chance of ``hits`` or fewer in ``n`` trials."""
    if hits >= n:
        return 1.0
    total = 0.0
    for k in range(hits, -1, -1):
        term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                        + k * math.log(share) + (n - k) * math.log1p(-share))
        total += term
        if k < n * share and term < total * 1e-12 or total >= 1:
            break
    return min(total, 1.0)


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> dict[tuple[str, str], float]:
    """The harshest cutoff of each (stratum, quantity) that provably rejects at most ``risk`` of good documents.

    ``labels`` marks good documents with ``quality`` 1.  A cutoff passes where so
    few rejections would have a chance below ``error`` / number of tests
    (Bonferroni) if more than ``risk`` of good documents were above it.
    Without enough labelled documents no cutoff passes and nothing is rejected.
    """
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    held = measured.join(good, "doc_id").select(stratum().alias("stratum"), *(v.alias(k) for k, v in shares().items()))
    counts = held.groupBy("stratum").agg(F.count("*").alias("n"), *(
        F.count_if(F.col(name) > cut).alias(f"{name}_{k}") for name, cuts in CUTOFFS.items() for k, cut in enumerate(cuts))).collect()
    tests = 3 * sum(map(len, CUTOFFS.values()))
    found = {}
    for row in counts:
        for name, cuts in CUTOFFS.items():
            passed = [cut for k, cut in enumerate(cuts) if at_most(row[f"{name}_{k}"], row["n"], risk) <= error / tests]
            if passed:
                found[row["stratum"], name] = min(passed)
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 50) -> DataFrame:
    """Measures of every document, whether it fails the base rule, and whether it is kept.

    The base rule fails documents with fewer than ``min_words`` words or more
    than half of their words in repeated three-word windows.  Others are
    rejected only above a certified cutoff.
    """
    measured = written(with_measures(docs), "measures")
    rejected = F.lit(False)
    for (group, name), cut in sorted(certified_cutoffs(measured, labels).items()):
        rejected = rejected | ((stratum() == group) & (shares()[name] > cut))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & ~rejected}).drop("n_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
