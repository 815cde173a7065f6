"""Token counts per document, from piece counts of distinct pre-tokens.

No piece of the vocabulary reaches from one word into the white space after it,
so a text's pieces are those of its pre-tokens: a word with the spaces before it.
Each distinct pre-token of a slice of documents is encoded once, only to count
its pieces. The counts are then joined by position to the frequencies of the
pre-tokens in each document and summed. Ids of whole texts are never held.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.text_columns import with_text_columns

#: The character that stands for a space in the pieces; in a text it counts as one.
SPACE_MARK = "▁"
#: Distinct pre-tokens whose counts a task keeps for later slices.
REMEMBERED = 500_000

_SPACED_WORD = re.compile(r" *[^ ]+| +")


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, each without its first space.

    The encoder puts a space before whatever it gets, so the first space of
    each pre-token is left to it, and a text starts as if after a space.
    """
    plain = text.replace(SPACE_MARK, " ")
    if not plain:
        return []
    if "  " not in plain and plain[0] != " " and plain[-1] != " ":
        return plain.split(" ")
    return [found[1:] for found in _SPACED_WORD.findall(" " + plain)]


def piece_counter(model_file: str) -> Callable[[list[str]], Iterable[int]]:
    """A function that counts the pieces of pre-tokens without their first space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)

    def count(some: list[str]) -> Iterable[int]:
        # The encoder gives nothing for an empty string, which here is a lone
        # space, a piece of its own.
        return (len(ids) or 1 for ids in model.encode(some, num_threads=1))

    return count


def _token_counter(model_file: str) -> Callable[[list[str]], Iterable[tuple]]:
    count = piece_counter(model_file)
    known: dict[str, int] = {}

    def rows(texts: list[str]) -> Iterable[tuple]:
        number: dict[str, int] = {}
        found = [[number.setdefault(w, len(number)) for w in pre_tokens(text)] for text in texts]
        new = [w for w in number if w not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(number)
        known.update(zip(new, count(new), strict=True))
        pieces = np.fromiter(map(known.__getitem__, number), np.int64, len(number))
        for text, numbers in zip(texts, found, strict=True):
            distinct, frequency = np.unique(np.array(numbers, np.int64), return_counts=True)
            yield len(text.encode()), int(pieces[distinct] @ frequency)

    return rows


def count_tokens(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each text.

    The counts equal those of the sentencepiece library for the whole text,
    without begin and end tokens. ``model_file`` must be readable by the
    executors, and hold a model that splits at white space and keeps it.

    A null or empty text has no bytes and no tokens. Equal rows get equal
    counts. The frequencies stay in the task that reads the documents, so
    neither a frequent word nor a long text makes rows for a shuffle.
    """
    return with_text_columns(
        docs, text, "n_bytes long, n_tokens long", lambda: _token_counter(model_file)
    )
