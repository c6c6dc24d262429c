"""Score text quality with a sparse ensemble of readable rules.

Each text is reduced to a few statistics. Small decision trees are grown on a bounded sample of
labelled texts; every path from a root is a rule, a conjunction of limits on statistics. A
logistic regression with a lasso penalty keeps the few rules that matter, and these become one
Spark column expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import with_text_columns, written
from seqframe.llm.words import SPACED, cut_words, sequence_keys

ship_with_tasks(__name__)

STATISTICS = ["words", "word_length", "distinct_words", "top_word", "repeated_triples", "upper", "digits", "symbols", "non_ascii", "short_words"]
TRAINING_ROWS = 20_000
#: ASCII punctuation apart from the marks of ordinary prose.
SYMBOLS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()?"]


class Rule(NamedTuple):
    """Holds if every statistic is at most (or, if ``above``, over) its limit."""

    limits: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, limit in self.limits:
            out &= (F.col(name) > limit) if above else (F.col(name) <= limit)
        return out


class Model(NamedTuple):
    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """Probability of label 1, from the statistics columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _shares(column: pa.Array) -> list[np.ndarray]:
    words = cut_words(column, SPACED)
    rows, row, n = words.rows, words.row_of_word(), np.maximum(np.diff(words.rows), 1)
    size = np.maximum(np.diff(words.begins) - 1, 1)

    def runs(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row: the number of distinct keys, and how often the most frequent one occurs."""
        order = np.lexsort([keys, row])
        keys, row = keys[order], row[order]
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))) if len(keys) else row
        top = np.zeros(len(n), np.int64)
        np.maximum.at(top, row[first], np.diff(np.append(first, len(keys))))
        return np.bincount(row[first], minlength=len(n)), top

    def share(table: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(table[words.data], dtype=np.int64))
        return (total[words.begins[1:]] - total[words.begins[:-1]]) / size

    kind = np.zeros((4, 256), np.int8)
    kind[0, 65:91] = kind[1, 48:58] = kind[3, 128:] = 1
    kind[2, SYMBOLS] = 1
    length = words.ends - words.starts
    distinct, top = runs(words.keys, row)
    triples = sequence_keys(words.keys, 3)
    inside = row[2:] == row[: len(triples)]
    fresh, _ = runs(triples[inside], row[: len(triples)][inside])
    count = np.maximum(np.diff(rows) - 2, 1)
    return [
        np.diff(rows).astype(float), np.bincount(row, length, len(n)) / n, distinct / n, top / n,
        np.where(np.diff(rows) > 2, 1 - fresh / count, 0.0), *map(share, kind), np.bincount(row[length <= 3], minlength=len(n)) / n,
    ]


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``STATISTICS``: sizes and shares, all 0 for null and empty texts."""
    return with_text_columns(df, text, ", ".join(f"{s} double" for s in STATISTICS), lambda: _shares)


def _paths(node, limits: tuple = ()) -> list[Rule]:
    """The rule of every node below the root of a fitted tree."""
    out = [Rule(limits)] if limits else []
    if node.subtreeDepth() > 0:
        name, limit = STATISTICS[node.split().featureIndex()], node.split().threshold()
        out += _paths(node.leftChild(), (*limits, (name, False, limit))) + _paths(node.rightChild(), (*limits, (name, True, limit)))
    return out


def _sample_order(key: str) -> tuple[Column, Column]:
    """A random order of the keys that is always the same."""
    return F.xxhash64(F.col(key).cast("string")), F.col(key)


def fit_rules(labelled: DataFrame, label: str, key: str, trees: int = 20, depth: int = 3, penalty: float = 0.001, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on rows with the statistics columns and a 0/1 ``label``.

    At most ``rows`` rows are used, those with the smallest hashes of ``key``. Without labels
    the score is 0.5 everywhere, with a single one it is 0.01 or 0.99.
    """
    sample = labelled.filter(F.col(label).isNotNull()).orderBy(*_sample_order(key)).limit(rows)
    sample = sample.select(F.col(label).cast("double").alias("label"), *STATISTICS).persist()
    n, positive = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, n):
        sample.unpersist()
        return Model(0.0 if not n else 4.6 if positive else -4.6, [])
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    held = sample.select("label", *[r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    sample.unpersist()
    weights = fitted.coefficients.toArray()
    return Model(float(fitted.intercept), [(r, float(w)) for r, w in zip(rules, weights) if w])


def score_quality(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", learn: Column | None = None) -> DataFrame:
    """Add the statistics and ``score``, the probability of label 1, to every row.

    The model learns from the rows of ``df`` that ``labels`` marks (joined on ``key``) and for
    which ``learn`` holds. Only statistics of the text enter the score, so equal texts have equal
    scores; null and empty ones count as texts without words. Other columns and repeated rows pass
    through; columns named like a result are replaced.
    """
    marks = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).filter(F.col("_label").isNotNull())
    known = (df.filter(learn) if learn is not None else df).select(key)
    # Choose the rows by their keys alone; only then are their texts fetched.
    chosen = known.join(marks, F.col(key) == F.col("_key")).orderBy(*_sample_order("_key")).limit(TRAINING_ROWS).select("_key", "_label").distinct()
    known = df.select(key, text).join(F.broadcast(written(chosen, "quality-sample")), F.col(key) == F.col("_key")).drop("_key")
    model = fit_rules(text_statistics(known, text), "_label", key)
    return text_statistics(df, text).withColumn("score", model.score())
