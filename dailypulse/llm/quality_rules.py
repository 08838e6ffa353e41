"""Clean texts line by line, then reject those that lose too much; DataFrame functions only.

Junk usually comes as whole lines: menus, slogans, notices, symbol soup. Judging lines first spares
a good text with some junk in it, and what the bad lines add up to decides about the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = "[ \t-\r]+"
_SYMBOL = "[#*$%&|<>]"
_NOTICE = (
    r"(?i)\b(?:accept (?:all )?cookies|enable javascript|privacy policy|terms of (?:use|service)"
    r"|click here|sign (?:in|up)|log ?in|subscribe (?:now|to)|back to top|all rights reserved)\b"
)
# Marks that end or divide sentences, in any script, and scripts that do without them.
_MARK = r"""[\p{Po}&&[^#%&*@/\\"']]"""
_UNMARKED = r"[\p{IsThai}\p{IsLao}]"
# Scripts that put no spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# With one letter a line (e: like a menu's entry, _: blank), those with two more such lines close by.
_MENU = "e(?=_{0,2}e_{0,2}e)|(?<=e_{0,2})e(?=_{0,2}e)|(?<=e_{0,2}e_{0,2})e"


def _mostly_capitals(line: Column) -> Column:
    """Whether capitals are over half of the letters: many scripts have none, but quote acronyms."""
    capitals, letters = (F.regexp_count(line, F.lit(x)) for x in (r"\p{Lu}", r"\p{L}"))
    return (capitals * 2 > letters) & line.rlike(r"\p{L}{2}.*\p{L}{2}")


def line_fails(line: Column) -> Column:
    """Whether a line is junk: symbols, navigation, shouting, boilerplate or unpunctuated text."""
    size = F.length(line)
    return (
        (F.regexp_count(line, F.lit(_SYMBOL)) * 15 > size)
        | line.rlike(r"\|[^|]*\|[^|]*\|")
        | ((size >= 20) & (line == F.upper(line)) & _mostly_capitals(line))
        | ((size < 200) & line.rlike(_NOTICE))
        | ((size > 400) & ~line.rlike(_MARK) & ~line.rlike(_UNMARKED))
    )


def without_junk(lines: Column) -> Column:
    """``lines`` but those that fail alone and menus with an entry a line.

    An entry has up to three words, starts with a letter and has no closing punctuation. So do
    headings, hence it takes three together, with at most two blank lines between them. Lines of
    verse are longer.
    """

    def kind(line: Column) -> Column:
        entry = line.rlike(r"^[^\p{L}\p{N}]*\p{L}") & ~line.rlike(r"\p{Po}[\p{Pe}\p{Pf}\s]*$")
        blank = ~line.rlike("[^ \t-\r]")
        long = line.rlike(r"\S\s+\S+\s+\S+\s+\S") | line.rlike(rf"(?:{_UNSPACED}.*){{10}}")
        short = (F.length(line) <= 30) & ~long
        return F.when(blank, "_").when(short & entry, "e").otherwise("x")

    kinds = F.regexp_replace(F.array_join(F.transform(lines, kind), ""), _MENU, "m")
    good = F.zip_with(
        lines, F.split(kinds, ""), lambda line, k: F.when((k != "m") & ~line_fails(line), line)
    )
    return F.array_compact(good)


def apply_quality_rules(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, max_lost_percent: int = 40
) -> DataFrame:
    """``docs`` with the struct columns ``measures`` and ``verdict`` in place of any so called.

    ``measures`` holds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one) and ``n_repeat_words`` (words in windows of three that occur again in the
    text). ``verdict`` holds ``base_failed`` (too few words or too many repeated), ``kept``, and
    ``cleaned``, the text without its junk lines. A null or blank text measures 0 and is rejected.
    Work on a text grows with its length times the logarithm of that.
    """
    others = [docs[c] for c in docs.columns if c not in ("measures", "verdict")]
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.struct(*others).alias("doc"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    rows = rows.withColumn("lines", F.split("text", "\n"))
    rows = rows.withColumn("n", F.size("words"))

    # A window is known by the hash of its words; few texts repeat one, only those are sorted.
    window = F.transform(
        F.slice("words", 1, F.greatest(F.col("n") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    rows = rows.withColumn("windows", window)
    numbered = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.sort_array(numbered)))
    again = F.filter(
        "sorted",
        lambda x, k: (x["h"] == F.get("sorted", k + 1)["h"])
        | ((k > 0) & (x["h"] == F.get("sorted", F.greatest(k - 1, F.lit(0)))["h"])),
    )
    rows = rows.withColumn("at", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.transform(
        "at", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - i, F.lit(3)))
    )
    n_repeat_words = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))

    rows = rows.withColumn("good", without_junk(F.col("lines")))
    with_word = F.filter("lines", lambda line: line.rlike("[^ \t-\r]"))
    counts = {
        "n_words": F.col("n"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_dup_lines": F.size(with_word) - F.size(F.array_distinct(with_word)),
        "n_repeat_words": n_repeat_words,
    }
    measures = F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])
    judged = F.struct(measures.alias("m"), F.array_join("good", "\n").alias("clean"))
    # Filters stop at explode(); moved further down, they would repeat all the work above.
    rows = rows.select("doc", "text", F.explode(F.array(judged)).alias("j")).select(
        "doc", "text", "j.*"
    )
    base_failed = (F.col("m.n_words") < min_words) | (
        100 * F.col("m.n_repeat_words") > max_repeat_percent * F.col("m.n_words")
    )
    enough = 100 * F.length("clean") >= (100 - max_lost_percent) * F.length("text")
    verdict = F.struct(
        base_failed.alias("base_failed"),
        (~base_failed & enough).alias("kept"),
        F.col("clean").alias("cleaned"),
    )
    return rows.select("doc.*", F.col("m").alias("measures"), verdict.alias("verdict"))
