"""Licence notices, quality rules, URL rules and chat windows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from re import _constants as sre
from re._parser import parse as sre_parse

import pytest
from pyspark.sql import functions as F

from dailypulse.llm import chat_format, licenses, queries, quality_rules, url_filter
from dailypulse.llm.licenses import find_licenses, license_findings
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize(
    "text, phrases, labels",
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by"], ["cc-by", "cc-by-nc"]),
        ("the GNU Lesser General Public License", ["gpl"], ["gpl", "lgpl"]),
        ("SPDX-License-Identifier: Apache-2.0", [], ["apache"]),
        ("ALL RIGHTS\nRESERVED", ["reserved"], ["reserved"]),
        ("all rights are reserved; bcc by post", [], []),
        ("Released under the MIT License.", [], ["mit"]),
        ("Licensed under GPLv3", [], ["gpl"]),
        ("Copyright (c) 2020 Acme", [], ["copyright"]),
        ("Copyright © 2019-2021 Acme", [], ["copyright"]),
        ("Licensed under MIT", [], ["mit"]),
        ("Licensed under the MPL", [], ["mpl"]),
        ("SPDX-License-Identifier: MIT", [], ["mit"]),
        ("SPDX-License-Identifier: MIT-0", [], ["mit-0"]),
        ("SPDX-License-Identifier: ISC", [], ["isc"]),
        ("SPDX-License-Identifier: MPL-2.0", [], ["mpl"]),
        ("SPDX-License-Identifier: EPL-2.0", [], ["epl"]),
        ("SPDX-License-Identifier: Unlicense", [], ["unlicense"]),
        ("SPDX-License-Identifier: (Apache-2.0 OR MIT)", [], ["apache", "mit"]),
        (
            "SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note OR BSD-3-Clause AND Zlib",
            [],
            ["bsd-3-clause", "gpl", "zlib"],
        ),
        ("Available under X11, with a mit of wool", [], []),
        ("LGPLv2.1 or AGPLv3", [], ["agpl", "lgpl"]),
    ],
)
def test_license_labels(text, phrases, labels):
    found = find_licenses(text)
    assert (found.phrase_labels, found.labels) == (phrases, labels)
    assert (found.score > 0) == bool(labels)


def _forms(parsed) -> list[str]:
    """Texts that a parsed pattern matches: each choice is taken, repeated parts occur 0 to 2 times."""
    texts = [""]
    for kind, value in parsed:
        if kind is sre.LITERAL:
            more = [chr(value)]
        elif kind is sre.IN:
            more = ["3"] if value[0][0] is sre.CATEGORY else [chr(x) for _, x in value]
        elif kind is sre.BRANCH:
            more = [text for branch in value[1] for text in _forms(branch)]
        elif kind is sre.SUBPATTERN:
            more = _forms(value[3])
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            low, high, part = value
            more = [text * n for n in {low, min(high, max(low, 1))} for text in set(_forms(part))]
        else:
            assert kind is sre.ASSERT, kind
            more = [""]
        texts = [a + b for a in texts for b in more]
    return texts


def test_every_license_rule_fires_on_each_of_its_forms():
    rules = {rule for rules in licenses.RULES.values() for rule in rules}
    for rule in [*rules, *licenses.TAG_RULES]:
        tag = "spdx license identifier" if rule in licenses.TAG_RULES else ""
        for text in _forms(sre_parse(rule.pattern.pattern.decode())):
            assert rule.label in find_licenses(tag + text).labels, (rule, text)


def test_license_words_equal_a_plain_search():
    pick = random.Random(4)
    parts = ["cc", "by", "CC-BY", "general", "public", "license", "all", "rights", "reserved", "é", "7"]
    phrases = [(["cc", "by"], "cc-by"), (["general", "public", "license"], "gpl")]
    phrases += [(["all", "rights", "reserved"], "reserved")]
    for _ in range(200):
        text = "".join(word + pick.choice(" \n-,") for word in pick.choices(parts, k=60))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = sorted(
            (i, label)
            for phrase, label in phrases
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        )
        found = find_licenses(text)
        assert (found.n_words, found.n_phrases) == (len(words), len(places))
        assert found.phrase_labels == sorted({label for _, label in places})
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        assert (found.first_word, found.last_word) == ends


@pytest.mark.parametrize(
    "text, labels",
    [
        ("MIT License, Apache License 2.0, " * 60_000, ["apache", "mit"]),
        ("SPDX-License-Identifier: " + "MIT WITH x OR MIT OR " * 500, ["mit"]),
        ("SPDX-License-Identifier: MIT " * 50_000, ["mit"]),
    ],
)
def test_long_lists_of_licenses_take_little_time(text, labels):
    begin = time.process_time()
    assert find_licenses(text).labels == labels
    assert time.process_time() - begin < 10  # a second or two; it was minutes when compared pairwise


def test_license_positions_and_odd_rows(odd_docs):
    found = find_licenses("Cc by, then CC-BY and all rights reserved")
    assert (found.n_words, found.n_phrases, found.first_word, found.last_word) == (9, 3, 0, 6)
    rows = odd_docs.select("doc_id", license_findings(F.col("text")).alias("f")).collect()
    assert {(r.f.n_words, r.f.first_word, r.f.score) for r in rows if r.doc_id in (0, 1, 2)} == {
        (0, None, 0.0)
    }


def _measured(text: str | None) -> tuple:
    """Plain Python version of the measures."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures(spark, odd_docs):
    judged = quality_rules.apply_quality_rules(odd_docs)
    assert {"score", "n", "verdict"} <= set(judged.columns)
    rows = judged.select("text", "measures.*").collect()
    assert len(rows) == len(ODD_TEXTS)
    made_up = ["a b c a b c", "a b c d a b c", "x\nx\n\n\n y | # é\nx", "a a a a"]
    more = spark.createDataFrame([(text,) for text in made_up], "text string")
    rows += quality_rules.apply_quality_rules(more).select("text", "measures.*").collect()
    for text, *measures in rows:
        assert tuple(measures) == _measured(text), text


def test_junk_lines_go_and_junk_texts_are_rejected(spark):
    story = "\n".join(f"Day{i} brought rain{i * i}, and wind{i + 40} came later{i}." for i in range(30))
    menu = "Home | News | Sport | Weather | Contact"
    shout = "\n".join(f"BUY NOW NUMBER {i} AND SAVE A LOT OF MONEY TODAY" for i in range(20))
    docs = spark.createDataFrame(
        [(1, f"{menu}\n{story}"), (2, f"{story[:200]}\n{shout}"), (3, "Too short.")],
        "doc_id long, text string",
    )
    verdicts = {
        row.doc_id: row.verdict for row in quality_rules.apply_quality_rules(docs).collect()
    }
    assert [verdicts[i].kept for i in (1, 2, 3)] == [True, False, False]
    assert verdicts[1].cleaned == story


def test_scripts_without_capitals_are_not_shouting(spark):
    """Sentences made up for this test, the first with an acronym in Latin capitals."""
    sentences = [
        "أعلنت وكالة NASA اليوم أن المركبة وصلت إلى القمر بعد رحلة طويلة.",
        "הנהר זורם ליד הטחנה הישנה והטוחן סופר את השקים בכל ערב.",
        "नदी पुरानी चक्की के पास बहती है और चक्कीवाला हर शाम बोरियाँ गिनता है।",
        "강은 오래된 방앗간 옆을 흐르고 주인은 매일 저녁 자루를 세어 봅니다.",
    ]
    shouts = ["BUY NOW AND SAVE A LOT OF MONEY", "КУПИТЕ СЕЙЧАС И СЭКОНОМЬТЕ"]
    docs = spark.createDataFrame([(x,) for x in sentences + shouts], "text string")
    rows = quality_rules.apply_quality_rules(docs, min_words=5).collect()
    assert {row.text: row.verdict.cleaned for row in rows} == {
        **{x: x for x in sentences},
        **{x: "" for x in shouts},
    }
    assert {row.text for row in rows if row.verdict.kept} == set(sentences)


def test_menus_with_an_entry_a_line_go_but_headings_stay(spark):
    """Pages made up for this test."""
    menu = [f"{a} {b}" for a in ("Our", "All", "New", "Top") for b in "news shops jobs films".split()]
    story = "The mill\n\nBy the river\n" + "\n".join(
        f"Day{i} brought rain{i * i}, and wind{i + 40} came later{i}." for i in range(30)
    )
    texts = ["\n".join(menu * 2), "\n\n".join(menu), story, "\n".join([*menu[:3], story[10:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_rules.apply_quality_rules(docs, min_words=20, max_repeat_percent=100).collect()
    verdicts = {row.doc_id: row.verdict for row in rows}
    assert [verdicts[i].kept for i in range(4)] == [False, False, True, True]
    assert verdicts[0].cleaned == "" and verdicts[1].cleaned.strip() == ""
    assert verdicts[2].cleaned == story
    assert not any(entry in verdicts[3].cleaned for entry in menu)


def test_urls(spark):
    pages = spark.createDataFrame(
        [
            (1, "https://Shop.Example.com/en/a?b#c", "<p>red river</p>"),
            (2, "http://www.example.com/en/", None),
            (3, "http://badexample.com/en/", "red"),
            (4, "http://redriver.net/es/1", ""),
            (5, "http://redriver.org/es/1", "river river"),
            (6, None, None),
            (7, "no address", "x"),
            (8, "ftp://host?query", "x"),
        ],
        "page_id long, url string, html string",
    )
    rows = {row.page_id: row for row in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert [(rows[i].host, rows[i].path) for i in (1, 6, 7, 8)] == [
        ("shop.example.com", "/en/a"),
        ("", ""),
        ("", ""),
        ("host", ""),
    ]
    assert [rows[i].rule for i in range(1, 9)] == [
        "example.com/en/",
        "www.example.com/en/",
        "com/",
        "net/es/",
        *[None] * 4,
    ]
    assert [rows[i].verdict for i in range(1, 6)] == ["block", "allow", "allow", "block", "block"]
    assert url_filter.judge_urls(pages.limit(0), queries.URL_RULES).collect() == []


def test_names_decide_where_no_rule_does(spark):
    """Made-up pages: rules block some Spanish .net pages, which says nothing of English ones."""
    pages = [("redriver.com/en", 30), ("bluelake.net/es", 20), ("redriver.net/en", 1)]
    pages += [("bluelake.org/en", 1)]
    urls = [f"http://{page}/{i}" for page, n in pages for i in range(n)]
    table = spark.createDataFrame(
        [(i, url, "red river blue lake") for i, url in enumerate(urls)],
        "page_id long, url string, html string",
    )
    judged = url_filter.judge_urls(table, queries.URL_RULES).where("rule is null").collect()
    assert {row.host: row.verdict for row in judged} == {
        "redriver.net": "allow",
        "bluelake.org": "block",
    }


def test_names_split_at_the_least_cost():
    costs = {"red": 3.0, "river": 4.0, "drive": 5.0, "re": 4.0, "driver": 6.5, "edr": 1.0}
    assert url_filter.split_name("redriver", costs) == ["red", "river"]

    def total(words: list[str]) -> float:
        return sum(costs.get(word, 25.0 if len(word) == 1 else 1e9) for word in words)

    pick = random.Random(6)
    for _ in range(100):
        name = "".join(pick.choices(["red", "river", "drive", "re", "x", "e"], k=3))
        cuts = [[i for i in range(1, len(name)) if n >> i & 1] for n in range(0, 1 << len(name), 2)]
        every = [[name[i:j] for i, j in zip([0, *c], [*c, len(name)])] for c in cuts]
        split = url_filter.split_name(name, costs)
        assert "".join(split) == name
        assert total(split) == pytest.approx(min(map(total, every)))


def test_each_name_meets_the_words_in_it(spark):
    """Made-up names, one of them long, one with a word longer than most."""
    text = "red river donaudampfschifffahrt " * 3
    costs = url_filter.word_costs(spark.createDataFrame([(text,)], "html string"), "html")
    names = ["redriver", "donaudampfschifffahrtred", "xyz", "redriver", "red" * 500]
    split = url_filter.split_names(spark.createDataFrame([(n,) for n in names], "name string"), costs)
    assert {row.name[:9]: row.words[:3] for row in split.collect()} == {
        "redriver": ["red", "river"],
        "donaudamp": ["donaudampfschifffahrt", "red"],
        "xyz": ["x", "y", "z"],
        "redredred": ["red"] * 3,
    }


def test_the_longest_fitting_rule_decides(spark):
    rules = queries.URL_RULES
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "notexample.com", "x.net", "net", ""]
    paths = ["/", "/en/", "/en/x", "/en", "/es/", "/fr/1", ""]
    table = spark.createDataFrame([(h, p) for h in hosts for p in paths], "host string, path string")
    name, verdict = url_filter.longest_rule(F.col("host"), F.col("path"), rules)
    for row in table.select("host", "path", name.alias("rule"), verdict.alias("verdict")).collect():
        fits = [
            rule
            for rule in rules
            if f".{row.host}".endswith(f".{rule.host}") and row.path.startswith(rule.path)
        ]
        best = max(fits, key=lambda rule: len(rule.name), default=None)
        assert (row.rule, row.verdict) == ((best.name, best.verdict) if best else (None, None)), row


@pytest.mark.parametrize(
    "text",
    ["<|im_end|>", "<\\|x", "[INST] a [/INST]</s><s>", "<\\\\/s>", "a < b | c [x]", "", "\\<|"],
)
def test_escaping_is_reversible(spark, text):
    row = (
        spark.range(1)
        .select(F.lit(text).alias("t"))
        .select(
            chat_format.escaped(F.col("t")).alias("e"),
            chat_format.unescaped(chat_format.escaped(F.col("t"))).alias("back"),
        )
        .first()
    )
    assert row.back == text
    assert not re.search(r"<\||</?s>|\[/?INST\]", row.e)


def test_chat_windows_teach_each_answer_once(spark):
    """One long made-up conversation with a system turn, and odd small ones."""
    long = [(1, 0, "system", "Be brief.")]
    for i in range(1, 2500):
        long.append((1, i, ("assistant", "user")[i % 2], f"turn {i} says <|im_start|> {i * i}"))
    odd = [(2, 0, "assistant", None), (2, 0, "assistant", None), (None, None, None, "x")]
    odd += [(3, 1, "assistant", "b"), (3, 0, "system", "a" * 9000), (3, 2, "system", "late")]
    table = spark.createDataFrame(
        [(*row, "extra") for row in long + odd],
        "conv_id long, turn long, role string, text string, window string",
    )
    windows = chat_format.read_back(chat_format.format_conversations(table, 1000, 100))
    rows = sorted(windows.collect(), key=lambda r: (r.conv_id or -1, r.window))
    for conv_id in (1, 2, 3, None):
        turns = sorted(
            (turn or 0, role or "", text or "")
            for conv, turn, role, text in long + odd
            if conv == conv_id
        )
        own = [row for row in rows if row.conv_id == conv_id]
        assert [(t.role, t.text) for row in own for t in row.turns] == [t[1:] for t in turns]
        answers = [answer for row in own for answer in row.answers]
        assert answers == [text for _, role, text in turns if role == "assistant"]
    first = [row for row in rows if row.conv_id == 1]
    assert len(first) > 10
    assert all(row.text.startswith("<|im_start|>system\nBe brief.") for row in first)
    assert all(row.n_context >= 2 for row in first[1:])


def test_chat_windows_keep_what_an_answer_needs(spark):
    """Made-up conversations: one just fits the budget, one is a token longer, one has long turns."""
    talk = [("user", "assistant")[i % 2] for i in range(10)]
    rows = [(1, i, role, "a " * 95) for i, role in enumerate(talk)]
    rows += [(2, i, role, "a " * (95 + (i == 9))) for i, role in enumerate(talk)]
    rows += [(3, i, role, f"{i} " * (20, 240, 490, 480, 30)[i % 5]) for i, role in enumerate(talk * 9)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_conversations(table, 1000, 100).collect()
    assert [row.n_context for row in windows if row.conv_id == 1] == [0]
    for conv_id in (2, 3):
        own = sorted((row for row in windows if row.conv_id == conv_id), key=lambda r: r.window)
        assert len(own) > 1 and own[0].n_context == 0
        assert all(row.n_context >= 1 for row in own[1:])
        said = [text for conv, _, _, text in rows if conv == conv_id]
        done = 0
        for row in own:
            shown = re.findall(r"<\|im_start\|>\w+\n(.*?)<\|im_end\|>", row.text)
            assert shown == said[done - row.n_context : done - row.n_context + len(shown)]
            assert sum(len(text.split()) + 5 for text in shown) <= 1000
            done += len(shown) - row.n_context
            for answer in row.loss:
                assert row.text[answer.start - 1 :][: answer.length] in said
        assert done == len(said)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.conversation_digests(empty).collect() == []


@pytest.mark.parametrize(
    "text",
    [
        "ประเทศไทยมีภูมิประเทศที่หลากหลายและมีแม่น้ำหลายสายไหลผ่านที่ราบ " * 12,  # Thai has no full stops
        "دریا پرانی چکی کے پاس سے گزرتا ہے اور لوگ ہر شام وہاں بیٹھتے ہیں۔ " * 12,
        "မြစ်သည် စက်ဟောင်းကို ဖြတ်၍ စီးဆင်းသည်။ " * 20,
        "ወንዙ ከአሮጌው ወፍጮ አጠገብ ያልፋል። " * 25,
        "The river runs to the sea\nand never asks the way\nit takes the rain along\n"
        "and gives it back one day\n\nThe miller counts his sacks\nwhile evening comes to stay",
    ],
)
def test_clean_texts_of_many_scripts_and_forms_stay_whole(spark, text):
    """Texts made up for the test."""
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = quality_rules.apply_quality_rules(docs, min_words=1, max_repeat_percent=100).collect()
    assert row.verdict.kept and row.verdict.cleaned == text
