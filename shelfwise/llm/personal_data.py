"""Personal data and credentials in texts: strict formats and learned spans.

Strict formats find e-mail addresses, IP addresses, payment cards and phone
numbers. Looser generators propose many more spans, which may overlap. Boosted
trees judge each proposal by its shape and by what surrounds it. They learn from
proposals of the corpus itself: those that a rule confirms, such as a checksum, a
word that announces a phone number or a name that a key is assigned to, against the
rest. What the rules look at is hidden from the trees: they see neither checksums
nor plus signs, telling words or assignments. So they can find what the rules miss.

Each kind has a threshold at which proposals of other documents were almost always
right. Those of the rules count there too, as the only ones known to be right.

Credentials and national phone numbers of a known form need no such judgement and
are always found.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.boosting import BoostedTrees
from shelfwise.llm.text_columns import with_text_columns

KINDS = ("email", "ip", "card", "phone", "secret")
#: Most documents whose proposals the trees learn from.
TRAINING_DOCS = 20_000
#: Most proposals that the trees learn from, which bounds the driver's memory.
TRAINING_ROWS = 40_000
#: Share of the texts that the trees learn from at most; the others set the thresholds.
LEARNING_SHARE = 1 / 2
#: Share of proposals above a threshold that must be right.
PRECISION = 0.98
#: Standard errors to spare above that share, so that luck with a few does not count.
ERRORS_TO_SPARE = 1.0
#: Steps in which chances are counted.
_STEPS = 200

# A search skips characters quickly if the pattern begins with those that a match can begin
# with. So what must stand before a number is looked at after its first character.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"[0-9+(](?:(?<=[0-9])|(?<=[+(])[0-9])[0-9 ().+/-]{5,38}[0-9]")
_KEY = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_NOT_DIGITS = re.compile(r"[^0-9]+")
# Words before a credential, and the prefix of a common kind of access key.
_KEY_WORDS = re.compile(r"(?:password|passwd|pwd|secret|token|api.?key)[\"' ]*[=:]?[\"' ]*\Z", re.IGNORECASE)
_TELLING = re.compile(
    r"(?:\b(?:e-?mail|mail|contact|write|ip|server|host|address|card|visa|mastercard|amex|call|phone|telephone|tel|fax"
    r"|mobile|cell|whatsapp)|[\w.-]*(?:password|passwd|pwd|secret|token|api.?key))?[\"' ]*[=:]?[\"' ]*\Z",
    re.IGNORECASE,
)
_KEY_PREFIX = "AKIA"
_ACCESS_KEY = re.compile(_KEY_PREFIX + "[0-9A-Z]{16}(?![0-9A-Za-z])")
_ASSIGNED = re.compile(r"(?:password|passwd|pwd|secret|token|api.?key)[\"' ]*[=:] *([\"']?)\Z", re.IGNORECASE)
# Words that announce an address, a card or a phone number, by the kind's number.
_ANNOUNCED = {
    order: re.compile(rf"\b(?:{words})\b[^0-9]*\Z", re.IGNORECASE)
    for order, words in enumerate(
        ("e-?mail|mail|contact|write", "ip|server|host|address", "card|visa|mastercard|amex",
         "call|phone|telephone|tel|fax|mobile|cell|whatsapp")
    )
}
_MAILBOX = re.compile(r"[\w.%+-]+@(?:\w[\w-]*\.)+[^\W\d_]{2,}")
_NATIONAL = re.compile(
    r"[(2-9](?<![\w.+-].)(?:(?<=\()[2-9][0-9]{2}\) ?|(?<=[2-9])[0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}(?![\w-])"
)


class Span(NamedTuple):
    start: int
    order: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


class Placed:
    """Spans that can be searched by position, however many there are."""

    def __init__(self, spans: Iterable[Span]):
        ordered = sorted(spans)
        self.starts = [s.start for s in ordered]
        self.reach, furthest = [], 0
        for span in ordered:
            furthest = max(furthest, span.end)
            self.reach.append(furthest)

    def overlaps(self, span: Span) -> bool:
        """Whether any of the spans shares a character with ``span``."""
        before = bisect_left(self.starts, span.end)
        return before > 0 and self.reach[before - 1] > span.start

    def covers(self, span: Span) -> bool:
        """Whether ``span`` lies inside one of the spans."""
        before = bisect_right(self.starts, span.start)
        return before > 0 and self.reach[before - 1] >= span.end


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        # The part before the sign reaches back to the last address at most.
        begin = at
        while begin > done and (local := _LOCAL_END.search(text, max(done, begin - 256), begin)):
            begin = local.start()
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            done = domain.end()
            yield begin, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict formats, in order. Those of different kinds may overlap."""
    found = [Span(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if _is_address(m[0]):
            found.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


def _keys(text: str) -> Iterator[Span]:
    for m in _KEY.finditer(text):
        begin = m.start() + m[0].find("=") + 1 if "=" in m[0].rstrip("=") else m.start()
        if m.end() - begin >= 12:
            yield Span(begin, 4, m.end())


def known_credentials(text: str) -> list[Span]:
    """Access keys, and keys assigned to a name like ``token``.

    Without quotes a key needs a digit, since names of variables look alike.
    """
    found = []
    for span in _keys(text):
        named = _ASSIGNED.search(text, max(0, span.start - 24), span.start)
        if _ACCESS_KEY.match(text, span.start) or named and (named[1] or re.search("[0-9]", text[span.start : span.end])):
            found.append(span)
    return found


def certain_spans(text: str, strict: list[Span]) -> list[Span]:
    """The strict spans, and known credentials and national numbers that do not lie inside one of them."""
    known = [*known_credentials(text), *(Span(m.start(), 3, m.end()) for m in _NATIONAL.finditer(text))]
    placed = Placed(strict)
    return sorted(strict + [k for k in known if not placed.covers(k)])


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


def proposals(text: str) -> list[Span]:
    """Spans that might be personal data: many, and overlapping ones among them."""
    found = []
    for m in re.finditer("@", text):
        left = re.search(r"[^\s<>\"'(),;]*\Z", text[max(0, m.start() - 64) : m.start()])
        right = re.match(r"[^\s<>\"'(),;]*", text[m.end() : m.end() + 128])
        if left[0] and right[0]:
            found.append(Span(m.start() - len(left[0]), 0, m.end() + len(right[0].rstrip(".!?:"))))
    for m in _NUMBER.finditer(text):
        digits = len(_NOT_DIGITS.sub("", m[0]))
        bare = m.start() + (m[0][0] == "+")
        if m[0].count(".") == 3:
            found.append(Span(m.start(), 1, m.end()))
        if 12 <= digits <= 19:
            found.append(Span(bare, 2, m.end()))
        if 7 <= digits <= 15:
            # With the sign if there is one: of equals, the first is taken.
            found.append(Span(m.start(), 3, m.end()))
    return [*found, *_keys(text)]


def describe(text: str, span: Span) -> list[float]:
    """Format and context features of a proposal, without what the rules look at."""
    inside, before = text[span.start : span.end].lstrip("+"), text[max(0, span.start - 40) : span.start]
    before = before[: _TELLING.search(before).start()]
    around = before[-1:] + text[span.end : span.end + 1]
    groups = [len(g) for g in re.findall("[0-9]+", inside)] or [0]
    digits, letters = sum(groups), sum(map(str.isalpha, inside))
    return [
        span.order,
        len(inside),
        digits / len(inside),
        letters / len(inside),
        sum(map(str.isupper, inside)) / len(inside),
        len(groups),
        max(groups),
        min(groups),
        inside.count("."),
        inside.count("-") + inside.count(" "),
        inside.count("(") - inside.count(")"),
        len(set(inside)) / len(inside),
        len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", inside)) / len(inside),
        sum(map(str.isalnum, text[max(0, span.start - 1) : span.start] + text[span.end : span.end + 1])),
        sum(map(str.isdigit, before[-16:])),
        any(c in "#$€£%/_" for c in around),
    ]


def _has_evidence(text: str, span: Span) -> bool:
    """Whether the proposal is valid for its kind and, but for mail addresses, announced."""
    inside, before = text[span.start : span.end], text[max(0, span.start - 24) : span.start]
    if span.order == 0:
        return bool(_MAILBOX.fullmatch(inside))
    if span.order == 4:
        return bool(_KEY_WORDS.search(before) and re.search("[0-9]", inside) and re.search("[A-Za-z]", inside))
    if not _ANNOUNCED[span.order].search(before):
        return False
    if span.order == 1:
        parts = re.sub("[ ()+/-]", "", inside)
        return bool(_IP.fullmatch(parts)) and _is_address(parts)
    return span.order == 3 or passes_luhn(_NOT_DIGITS.sub("", inside))


def _judged_by_rules(text: str) -> list[tuple[Span, bool]]:
    """All proposals, and whether a rule confirms them: as a certain span of their kind, or by evidence."""
    found = proposals(text)
    if not found:
        return []
    certain = certain_spans(text, strict_spans(text))
    same = [Placed(s for s in certain if s.order == order) for order in range(len(KINDS))]
    return [(span, same[span.order].overlaps(span) or _has_evidence(text, span)) for span in found]


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    thresholds: tuple[float, ...]


def fit_span_model(
    docs: DataFrame, text: str = "text", training_docs: int = TRAINING_DOCS, training_rows: int = TRAINING_ROWS
) -> SpanModel:
    """Learn to judge proposals from about ``training_docs`` documents.

    The documents are picked by a hash of their text. They give at most about
    ``training_rows`` different proposals, half of them right ones. All proposals of
    all other documents set the thresholds.
    """
    share = min(LEARNING_SHARE, training_docs / max(1, docs.count()))
    learning = F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000)

    known = _sample_proposals(docs.select(text).where(learning), text, training_rows)
    trees = BoostedTrees().fit(known[:, 1:], known[:, 0])
    counts = _count_scores(docs.select(text).where(~learning), text, trees)
    return SpanModel(trees, tuple(map(_threshold, counts)))


def _sample_proposals(docs: DataFrame, text: str, most: int) -> np.ndarray:
    """Different proposals, about ``most`` of them: whether each is right, and its features."""

    def rows(texts: list[str]) -> Iterator[tuple]:
        for value in texts:
            found = {(float(right), *map(float, describe(value, span))) for span, right in _judged_by_rules(value)}
            yield ([*found],)

    table = with_text_columns(docs, text, "found array<array<double>>", lambda: rows)
    known = table.select(F.explode("found").alias("row")).distinct().persist()
    right = F.element_at("row", 1)
    times = dict(known.groupBy(right).count().collect())
    # Rows are picked by their hash, so that a run on the same texts learns the same.
    share = F.when(right == 1, most / 2 / max(1, times.get(1.0, 0))).otherwise(most / 2 / max(1, times.get(0.0, 0)))
    some = known.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < share * 1_000_000).sort("row").toArrow()
    known.unpersist()
    width = len(describe("0", Span(0, 0, 1))) + 1
    return some["row"].combine_chunks().flatten().to_numpy().reshape(-1, width)


def _count_scores(docs: DataFrame, text: str, trees: BoostedTrees) -> np.ndarray:
    """How many proposals are wrong and right, by kind and step of their chance."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)
    shape = len(KINDS), _STEPS + 1, 2

    def scorer() -> Callable[[list[str]], Iterable[tuple]]:
        judge = sent.value

        def rows(texts: list[str]) -> Iterator[tuple]:
            features, right, sizes = [], [], []
            for value in texts:
                judged = _judged_by_rules(value)
                features += [describe(value, span) for span, _ in judged]
                right += [is_right for _, is_right in judged]
                sizes.append(len(judged))
            if not right:
                return (([],) for _ in texts)
            table = np.array(features, float)
            steps = (judge.predict(table) * _STEPS).astype(int)
            cells = np.ravel_multi_index((table[:, 0].astype(int), steps, np.array(right, int)), shape)
            return ((some,) for some in np.split(cells, np.cumsum(sizes)[:-1]))

        return rows

    cells = with_text_columns(docs, text, "cells array<int>", scorer).select(F.explode("cells").alias("cell"))
    counts = np.zeros(shape, np.int64)
    for cell, times in cells.groupBy("cell").count().collect():
        counts.flat[cell] = times
    return counts


def _threshold(counts: np.ndarray) -> float:
    """The lowest chance, 0.5 at least, from which on proposals are right often enough.

    The lower end of Wilson's interval decides. If no chance is good enough, the
    threshold cannot be reached.
    """
    wrong, right = np.cumsum(counts[::-1], axis=0)[::-1].T
    n, z = np.maximum(wrong + right, 1), ERRORS_TO_SPARE
    share = right / n
    least = (share + z * z / (2 * n) - z * np.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    enough = np.flatnonzero(counts.any(axis=1) & (least >= PRECISION))
    return max(0.5, enough[0] / _STEPS) if len(enough) else 2.0


def learned_spans(text: str, certain: list[Span], model: SpanModel) -> list[Span]:
    """Proposals above their threshold, the likeliest first, that overlap no other span."""
    return next(learned_spans_of_all([text], [certain], model))


def learned_spans_of_all(texts: list[str], certain: list[list[Span]], model: SpanModel) -> Iterator[list[Span]]:
    """The learned spans of each text. The trees judge all texts at once, which takes hardly longer than one."""
    found = []
    for text, spans in zip(texts, certain, strict=True):
        placed = Placed(spans)
        found.append([s for s in proposals(text) if not placed.overlaps(s)])
    features = [describe(text, s) for text, some in zip(texts, found, strict=True) for s in some]
    chances = model.trees.predict(np.array(features, float)) if features else np.empty(0)
    done = 0
    for some in found:
        yield _likeliest(some, chances[done : done + len(some)], model.thresholds)
        done += len(some)


def _likeliest(found: list[Span], chance: np.ndarray, thresholds: tuple[float, ...]) -> list[Span]:
    chosen: list[Span] = []
    for k in np.argsort(-chance, kind="stable") if found else ():
        span = found[k]
        if chance[k] < thresholds[span.order]:
            continue
        # The chosen spans are apart, so only the two neighbours can be in the way.
        at = bisect_left(chosen, span)
        if all(s.end <= span.start or span.end <= s.start for s in chosen[max(0, at - 1) : at + 1]):
            insort(chosen, span)
    return chosen


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind."""
    out, done = [], 0
    for span in sorted(spans):
        if span.start >= done:
            out += [text[done : span.start], f"<{KINDS[span.order].upper()}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``strict_spans``, ``all_spans`` and ``redacted_text``.

    Spans are written ``kind:start:end`` in characters, the end exclusive, in
    order of their start. A null or empty text has no spans and an empty
    redacted text. Equal texts get equal spans.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def finder() -> Callable[[list[str]], Iterable[tuple]]:
        learned = sent.value

        def rows(texts: list[str]) -> Iterator[tuple]:
            strict = [strict_spans(value) for value in texts]
            certain = [certain_spans(value, spans) for value, spans in zip(texts, strict, strict=True)]
            added = learned_spans_of_all(texts, certain, learned)
            for value, formats, known, more in zip(texts, strict, certain, added, strict=True):
                spans = sorted(known + more)
                yield [*map(str, formats)], [*map(str, spans)], redact(value, spans)

        return rows

    return with_text_columns(
        docs, text, "strict_spans array<string>, all_spans array<string>, redacted_text string", finder
    )
