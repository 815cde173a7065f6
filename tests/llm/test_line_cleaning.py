"""Text measures against plain definitions, and verdicts on made-up pages."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.llm.line_cleaning import CleaningRules, clean_lines, line_passes
from tests.llm.texts import ODD_TEXTS, documents, prose


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_their_definitions(spark):
    rng = random.Random(7)
    some = list(ODD_TEXTS)
    for _ in range(150):
        part = prose(rng, rng.randrange(1, 60))
        some.append(part + rng.choice(["", part, "\n" + part[:80], " #1 & <b> | $5 \x0b\x0c\r\n\n"]) * rng.randrange(3))
    docs = documents(spark, list(enumerate(some))).withColumn("kept", F.lit("old"))
    found = clean_lines(docs).collect()
    assert len(found) == len(some)
    for r in found:
        mine = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed
        assert mine == measures(some[r.doc_id]), repr(some[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_furniture_goes_and_prose_stays(spark):
    story = "The ferry left late and the wind had turned by then.\nNobody on deck said a word until the harbour lights came up."
    menu = "Home | News | Sport | Weather | About\nAccept cookies\n"
    spam = "buy cheap pills online fast now best price shop deal offer win cash prize today free gift card bonus code"
    found = {r.doc_id: r for r in clean_lines(documents(spark, [(1, menu + story), (2, story), (3, spam), (4, None)])).collect()}
    assert found[1].kept and found[1].cleaned_text == story
    assert found[2].kept and found[2].cleaned_text == story and found[2].n_words_lost == 0
    assert not found[3].base_failed and not found[3].kept
    assert not found[4].kept and found[4].cleaned_text == ""
    assert clean_lines(documents(spark, [])).collect() == []


def test_prose_in_other_scripts_stays():
    # Made-up sentences of twenty words, with the sign that ends a sentence in each script.
    for word, end in [("शब्द", "।"), ("كلمة", "؟"), ("لفظ", "۔"), ("բառ", "։"), ("ቃል", "።"), ("စကား", "။")]:
        line = " ".join(f"{word}{i}" for i in range(20))
        assert line_passes(f"{line}{end}", CleaningRules()) and not line_passes(line, CleaningRules())
