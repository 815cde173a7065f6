"""Line-first text cleaning.

Rules judge one line at a time: sentence punctuation, navigation, symbols,
repetition and boilerplate phrases. Failing lines are removed. A document that
loses too large a part of its words that way is rejected, and so is one with
too few words or too much repeated text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.text_columns import with_text_columns

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Characters that end a sentence or close a quotation or bracket after one; then
# those of Chinese and Japanese, Hindi, Arabic, Urdu, Armenian, Ethiopic, Burmese,
# Khmer and Tibetan.
SENTENCE_ENDS = tuple(".!?:;…\"'”’»)]" "。！？｡」』" "।॥" "؟؛" "۔" "։" "።፧" "။" "។" "།")
# Separators between the links of a menu or a path.
MENU_MARKS = frozenset(["|", "»", "›", "•", "·", ">", "/"])
# Phrases of site furniture, as a rule alone on a line.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "log in", "privacy policy", "sign up", "skip to content", "terms of use",
)


@dataclass(frozen=True)
class CleaningRules:
    min_words: int = 20
    #: Largest share, in percent, of words in repeated eight-word windows.
    max_repeat_percent: int = 30
    #: Up to this many words a line is a heading or site furniture; longer ones are
    #: prose, in which a sentence must end.
    heading_words: int = 12
    #: A line with this share of menu marks among its words is navigation.
    menu_share: float = 0.15
    #: Symbols per character above which a line is junk.
    symbol_share: float = 0.08
    #: A line of prose with fewer different words than this share repeats itself.
    distinct_share: float = 0.15
    #: Share of a document's words that may be removed.
    max_lost_share: float = 0.4


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    alike = np.zeros(n, bool)
    alike[order[1:][same]] = alike[order[:-1][same]] = True
    # Equal hashes only propose windows; their words decide.
    places = np.flatnonzero(alike).tolist()
    times = Counter(tuple(words[i : i + window]) for i in places)
    covered = np.zeros(len(words), bool)
    for i in places:
        if times[tuple(words[i : i + window])] > 1:
            covered[i : i + window] = True
    return int(covered.sum())


def line_passes(line: str, rules: CleaningRules) -> bool:
    """Whether a line is worth keeping. Lines without words pass."""
    words = line.split()
    if not words:
        return True
    if sum(w in MENU_MARKS for w in words) > rules.menu_share * len(words):
        return False
    raw = line.encode()
    if len(raw) - len(raw.translate(None, SYMBOLS)) > rules.symbol_share * len(line):
        return False
    if len(words) <= rules.heading_words:
        lower = line.lower()
        return not any(phrase in lower for phrase in BOILERPLATE)
    if len(set(words)) < rules.distinct_share * len(words):
        return False
    return any(word.endswith(SENTENCE_ENDS) for word in words)


def _judge(text: str, rules: CleaningRules) -> tuple:
    raw = text.encode()
    words = raw.split()
    bare = raw.translate(None, SPACES)
    lines = text.split("\n")
    spaces = SPACES.decode()
    filled = [line for line in lines if line.strip(spaces)]
    repeats = repeated_words(words)
    base_failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    passed = [line for line in lines if line_passes(line, rules)]
    cleaned = "\n".join(passed)
    lost = len(words) - len(cleaned.encode().split())
    return (
        len(words),
        len(text) - (len(raw) - len(bare)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeats,
        base_failed,
        not base_failed and lost <= rules.max_lost_share * len(words),
        lost,
        cleaned,
    )


def clean_lines(docs: DataFrame, text: str = "text", rules: CleaningRules | None = None) -> DataFrame:
    """Add the measures of each text, the verdict and the cleaned text.

    Columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``n_words_lost`` and
    ``cleaned_text``. Every row stays, so that rejections can be examined.

    A null or empty text has no words and is not kept. Equal rows get equal
    results.
    """
    rules = rules or CleaningRules()

    def rows(texts: list[str]) -> Iterable[tuple]:
        return (_judge(text, rules) for text in texts)

    return with_text_columns(
        docs,
        text,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, n_words_lost long, cleaned_text string",
        lambda: rows,
    )
