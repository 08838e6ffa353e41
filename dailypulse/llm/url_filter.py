"""Allow or block URLs: by curated rules, else by a classifier of the words in host and path.

Site names are words run together. A unigram model of the pages' own words splits them at the most
likely places (Viterbi), and naive Bayes scores the parts. It learns from the pages that a rule
decides, and judges the others. What only tells which pages the rules cover is left out, so that
names decide: the words that rules test, numbers, codes of languages and countries, and the share
of blocked pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.intermediate import written

_PARTS = re.compile(r"[^\W\d_]+|\d+")
_CODE = "^[a-z]{1,2}$"  # as of languages
_LONGEST = 40  # letters of a word; longer runs are no words of any language
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Decides all URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, with A-Z in lower case, and its path; both empty for a null or other text."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The name and verdict of the longest rule that fits, else nulls."""
    fits = [
        (rule, ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path))
        for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host)), reverse=True)
    ]
    none = F.lit(None).cast("string")
    return (
        F.coalesce(*[F.when(fit, rule.name) for rule, fit in fits], none),
        F.coalesce(*[F.when(fit, rule.verdict) for rule, fit in fits], none),
    )


def url_parts(host: str, path: str) -> list[tuple[str, str]]:
    """Runs of letters or digits, each with "host" or "path" before it."""
    texts = (("host", host), ("path", path.lower()))
    return [(kind, part) for kind, text in texts for part in _PARTS.findall(text)]


def split_name(name: str, costs: dict[str, float], letter_cost: float = 25.0) -> list[str]:
    """Split run-together words by the least total cost; letters outside any word stand alone."""
    longest = max(map(len, costs), default=1)
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + letter_cost, end - 1)]
        for start in range(max(0, end - longest), end):
            if (cost := costs.get(name[start:end])) is not None:
                options.append((best[start] + cost, start))
        cost, start = min(options)
        best.append(cost)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def _split(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Splits each name by the words found in it, a list of structs ``word, cost`` or null."""
    for names, words in batches:
        costs = ({x["word"]: x["cost"] for x in found or ()} for found in words.to_pylist())
        split = [split_name(*row) for row in zip(names.to_pylist(), costs)]
        yield pa.array(split, pa.list_(pa.string()))


def word_costs(texts: DataFrame, column: str) -> DataFrame:
    """``word, cost``: how unlikely each word of all texts is. Markup is left out."""
    plain = F.lower(F.regexp_replace(column, "<[^>]*>", " "))
    words = texts.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("word"))
    counts = written(
        words.where(F.length("word").between(2, _LONGEST)).groupBy("word").count(), "words"
    )
    total = counts.agg(F.sum("count")).first()[0] or 1
    return counts.select("word", (-F.log(F.col("count") / total)).alias("cost"))


def split_names(names: DataFrame, costs: DataFrame) -> DataFrame:
    """``name, words`` for each distinct name: its parts by the unigram model ``costs``.

    Each name meets just the words that occur in it, so no task needs the whole dictionary.
    """
    distinct = names.select("name").distinct()
    size = F.length("name")
    pieces = F.transform(
        F.sequence(F.lit(1), size),
        lambda at: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(_LONGEST), size - at + 1)),
            lambda n: F.substring(F.col("name"), at, n),
        ),
    )
    found = (
        distinct.select("name", F.explode(F.array_distinct(F.flatten(pieces))).alias("word"))
        .join(costs, "word")
        .groupBy("name")
        .agg(F.collect_list(F.struct("word", "cost")).alias("found"))
    )
    split = F.arrow_udf(_split, "array<string>")
    return distinct.join(found, "name", "left").select(
        "name", split("name", "found").alias("words")
    )


def _names(judged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``row, kind, name`` for each run of letters in a host or path that can tell sites apart."""
    tested = [f"{kind}:{part}" for rule in rules for kind, part in url_parts(rule.host, rule.path)]
    texts = F.array(
        F.struct(F.lit("host").alias("kind"), F.col("host").alias("text")),
        F.struct(F.lit("path").alias("kind"), F.lower("path").alias("text")),
    )
    return (
        judged.select("row", "verdict", F.inline(texts))
        .select(
            "row",
            "verdict",
            "kind",
            F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0))).alias("name"),
        )
        .where(~F.col("name").rlike(_CODE) & ~F.concat_ws(":", "kind", "name").isin(tested))
    )


def name_scores(names: DataFrame, splits: DataFrame) -> DataFrame:
    """``kind, name, score``: how much each name speaks for blocking, by multinomial naive Bayes.

    Learns from the names of all URLs that a rule decides (``verdict``), with one added to each
    count. Hosts and paths have words of their own.
    """
    counts = [F.count_if(F.col("verdict") == v).alias(v) for v in ("block", "allow")]
    counted = written(
        names.groupBy("kind", "name")
        .agg(*counts)
        .join(splits, "name")
        .select("kind", "name", "block", "allow", F.explode("words").alias("word")),
        "url-words",
    )
    words = (
        counted.groupBy("kind", "word")
        .agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"))
        .where("block + allow > 0")
    )
    n, blocked, allowed = words.agg(F.count("*"), F.sum("block"), F.sum("allow")).first()
    in_blocked, in_allowed = ((total or 0) + max(n, 1) for total in (blocked, allowed))
    weight = F.log((F.col("block") + 1) / in_blocked) - F.log((F.col("allow") + 1) / in_allowed)
    weights = words.select("kind", "word", weight.alias("weight"))
    return (
        counted.join(weights, ["kind", "word"])
        .groupBy("kind", "name")
        .agg(F.sum("weight").alias("score"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row of ``pages``.

    ``verdict`` is the rule's, else the classifier's: block where ``score`` is above 0. Where the
    rules decide no page, every other page is allowed; where all that they decide are blocked, a
    page without known words is blocked too.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    name, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    numbered = parsed.select(
        F.monotonically_increasing_id().alias("row"),
        "*",
        name.alias("rule"),
        verdict.alias("verdict"),
    )
    judged = written(numbered, "urls")
    names = _names(judged, rules)
    scores = name_scores(names, split_names(names, word_costs(pages, "html")))
    by_row = (
        names.join(scores, ["kind", "name"]).groupBy("row").agg(F.sum("score").alias("names_score"))
    )
    blocked, allowed = judged.agg(
        F.count_if(F.col("verdict") == "block"), F.count_if(F.col("verdict") == "allow")
    ).first()
    prior = 0.0 if blocked and allowed else log((blocked + 1) / (allowed + 1))
    score = F.coalesce("names_score", F.lit(0.0)) + prior
    guess = F.when(F.col("score") > 0, "block").otherwise("allow")
    return (
        judged.join(by_row, "row", "left")
        .select("page_id", "host", "path", "rule", "verdict", score.alias("score"))
        .withColumn("verdict", F.coalesce("verdict", guess))
    )
