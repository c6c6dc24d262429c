"""Judge URLs by many pattern rules while running only a few regular expressions per URL.

Each rule is filed under the rarest of the literal words that every URL it fits must contain.
A URL's own words fetch the rules filed under them, and only those run their expressions. All
of it is column expressions: the pages are neither shuffled nor handed to Python.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_TYPE = "struct<name: string, action: string, expression: string, weight: int, listed: boolean>"


class Rule(NamedTuple):
    """``expression`` is searched in host + path; ``words`` are words it can't match without."""

    name: str
    action: str
    expression: str
    words: tuple[str, ...]
    listed: bool = True  # site rules outrank patterns and are named in the result


def site(action: str, name: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix, such as ``example.org/es/``."""
    host, slash, path = name.partition("/")
    # The last word of a path prefix may go on in the URL, so it can't serve as a literal word.
    words = re.findall("[a-z0-9]+", host) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return Rule(name, action, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(words))


def pattern(action: str, expression: str, *words: str) -> Rule:
    return Rule(expression, action, expression, words, False)


SITES = [site("allow", "org/"), site("block", "example.org/es/"), site("block", "example.org/en/1"), site("allow", "com/fr/"), site("block", "com/de/")]
#: Hosts of link farms and pill shops; they decide where no site rule fits.
PATTERNS = [
    pattern("block", r"^[^/]*\bspam\b", "spam"), pattern("block", r"^[^/]*\b(?:cheap|online)-pills\b", "pills"),
    pattern("block", r"^[^/]*\bcasino\b", "casino"), pattern("block", r"^[^/]*\bfree-money\b", "money"),
]


def _words(host: Column, path: Column) -> Column:
    return F.array_distinct(F.split(F.translate(F.concat(host, path), UPPER, LOWER), "[^a-z0-9]+"))


def judge_urls(df: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; the path
    follows up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The
    longest site rule that fits decides (of equally long ones a blocking one) and is named in
    ``rule``; else the patterns do, and a URL that nothing blocks is allowed. Other columns and
    repeated rows pass through; columns named like a result are replaced.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    df = without(df, [c for c in ("host", "path", "rule", "verdict") if c != url.lower()])
    df = df.withColumns({"host": F.translate(F.regexp_extract(address, parts, 1), UPPER, LOWER), "path": F.regexp_extract(address, parts, 2)})
    literal = sorted({w for r in rules for w in r.words})
    words = df.select(F.explode(_words(F.col("host"), F.col("path"))).alias("word")).filter(F.col("word").isin(literal))
    frequency = {r.word: r["count"] for r in words.groupBy("word").count().collect()}  # a row for each literal word
    index: dict[str, list] = {}
    for r in rules:
        key = min(r.words, key=lambda w: (frequency.get(w, 0), w), default="")  # "": tried on every URL
        index.setdefault(key, []).append({"name": r.name, "action": r.action, "expression": r.expression, "weight": len(r.name), "listed": r.listed})
    filed = F.from_json(F.lit(json.dumps(index)), f"map<string, array<{RULE_TYPE}>>")
    keys = F.array_union(F.array_intersect(_words(F.col("host"), F.col("path")), F.lit(list(index))), F.array(F.lit("")))
    fetched = F.flatten(F.filter(F.transform(keys, lambda w: F.try_element_at(filed, w)), lambda r: r.isNotNull()))
    fits = F.filter(fetched, lambda r: F.regexp(F.concat("host", "path"), r["expression"]))
    order = lambda r: F.struct(r["listed"], F.when(r["listed"], r["weight"]).otherwise(0), r["action"] == "block", r["name"], r["action"].alias("action"))
    best = F.array_max(F.transform(fits, order))
    return df.withColumn("_best", best).withColumns({
        "rule": F.when(F.col("_best")["listed"], F.col("_best")["name"]),
        "verdict": F.coalesce(F.col("_best")["action"], F.lit("allow")),
    }).drop("_best")
