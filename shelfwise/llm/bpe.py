"""BPE encoding and decoding of documents, with long texts encoded in parts.

A long text is halved until its parts are short. The parts are encoded in
parallel, as if each stood alone, and joined in pairs up the tree. At a join the
tokens next to the cut may be wrong. A window around the cut is encoded again
and grows until it shares a token with the part on either side, far enough from
every edge; the tokens between these two then replace those of the parts.

This is exact. Two neighbouring tokens of a BPE encoding never depend on the
tokens around them, so encodings may be exchanged at any token that they share.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_columns import arrow_types, with_text_columns

#: Characters of the longest text that is encoded in one piece.
PART_CHARS = 65_536
#: Characters on each side of a cut in the first window.
FIRST_WINDOW = 128
#: Distinct words whose ids a task keeps for later texts.
REMEMBERED = 150_000
#: Words that the library encodes at a time, joined into one text by a mark.
_LEARNED_AT_A_TIME = 200
_MARK = "~"

# Punctuation at the end of a word, without the apostrophe of contractions.
_LAST_MARKS = re.compile(r"(?<=[A-Za-z0-9])[!-&(-/:-@\[-`{-~]+(?= |$)")

# Characters that may not lie between an exchanged token and a cut: the longest
# special token, and as many that start a new character in normalisation.
_SPECIAL_CHARS, _STARTERS = 16, 4


class Encoding(NamedTuple):
    """Token ids and, for each token, the character of the text where it ends."""

    ids: np.ndarray
    ends: np.ndarray


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: str):
    """The tokenizer of a Python worker, which serves one task after another."""
    # Spark runs a task for each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Encoder:
    """Encodes texts with a ``tokenizers`` file, remembering words.

    Words are runs without ASCII white space, at which neither the
    normalisation, the pre-tokens nor the special tokens of the file may reach
    across. Each distinct word is encoded once by the library.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = _tokenizer(tokenizer_file)
        self.number: dict[str, int] = {}
        self.sizes = self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        # Without a decoder, the library joins the tokens by spaces.
        size = self.tokenizer.get_vocab_size() if self.tokenizer.decoder is None else 0
        self.tokens = np.array([self.tokenizer.id_to_token(i) for i in range(size)], object)
        # Whether the file itself ignores case and parts letters from other signs.
        self.folds = all(self._same_ids(*pair) for pair in (("Az ÀÞ", "az àþ"), ("az.", "az ."), ("9!?", "9 !?")))
        self.mark_ids = self.tokenizer.encode(_MARK, add_special_tokens=False).ids

    def _forget(self, new: set[str]) -> None:
        """Drop the words that were learnt last."""
        for word in new:
            del self.number[word]
        self.sizes, self.starts = (some[: len(self.number)] for some in (self.sizes, self.starts))
        self.ids = self.ids[: self.sizes.sum()]

    def _same_ids(self, *texts: str) -> bool:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return ids[0] == ids[1]

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each word, and the ids of all words in turn.

        One text of many words costs the library less than many texts of one.
        """
        if len(self.mark_ids) == 1 and not any(_MARK in word for word in words):
            joined = self.tokenizer.encode_batch_fast([f" {_MARK} ".join(words)], add_special_tokens=False)
            ids = np.array(joined[0].ids, np.int32)
            marks = np.flatnonzero(ids == self.mark_ids[0])
            if len(marks) == len(words) - 1:
                return np.diff(marks, prepend=-1, append=len(ids)) - 1, np.delete(ids, marks)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(list(words), add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())

    def _learn(self, new: set[str]) -> None:
        sizes, ids = [self.sizes], [self.ids]
        # Words with a mark come last, so that few others are encoded one by one.
        for some in batched(sorted(new, key=lambda word: _MARK in word), _LEARNED_AT_A_TIME):
            self.number.update(zip(some, range(len(self.number), len(self.number) + len(some)), strict=True))
            some_sizes, some_ids = self._encode_words(some)
            sizes.append(some_sizes)
            ids.append(some_ids)
        self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _split(self, text: str) -> list[str]:
        """Words with the same ids as the text, spelt alike where that changes no id."""
        for space in "\t\n\x0b\x0c\r":
            text = text.replace(space, " ")
        if self.folds and "<|" not in text:
            text = _LAST_MARKS.sub(r" \g<0>", text)
            # In Latin-1 there are no characters that combine with others.
            if text.isascii() or _is_latin(text):
                text = text.lower()
        return text.split(" ")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        split = [self._split(text) for text in texts]
        new = set().union(*split).difference(self.number)
        self._learn(new)
        for words in split:
            which = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
            sizes = self.sizes[which]
            ends = np.cumsum(sizes)
            yield self.ids[np.arange(ends[-1]) + np.repeat(self.starts[which] - ends + sizes, sizes)]
        if len(self.number) > REMEMBERED:
            # The frequent words came early and stay.
            self._forget(new)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(self.tokens[ids].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def encode_with_ends(self, text: str) -> Encoding:
        """The ids of one text and where each token ends."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return Encoding(np.array(found.ids, np.int32), np.array([b for _, b in found.offsets], np.int32))


def _settled(text: str, start: int, stop: int) -> bool:
    """Whether enough text lies between a token's end and a cut or edge."""
    between = text[start:stop]
    return len(between) >= _SPECIAL_CHARS and (
        between.isascii() or sum(not unicodedata.combining(c) for c in between) >= _STARTERS
    )


def _shared_end(a: Encoding, b: Encoding, ends: Iterable[int]) -> int | None:
    """The first of ``ends`` at which both encodings have the same tokens."""
    for end in ends:
        some_a, some_b = (e.ids[slice(*np.searchsorted(e.ends, (end, end + 1)))] for e in (a, b))
        if len(some_a) and np.array_equal(some_a, some_b):
            return end
    return None


def join_encodings(
    text: str,
    left: Encoding,
    right: Encoding,
    cut: int,
    encode: Callable[[str], Encoding],
    window: int = FIRST_WINDOW,
) -> Encoding:
    """The encoding of ``text`` from those of ``text[:cut]`` and ``text[cut:]``."""
    right = Encoding(right.ids, right.ends + np.int32(cut))
    while True:
        low, high = max(0, cut - window), min(len(text), cut + window)
        again = encode(text[low:high])
        again = Encoding(again.ids, again.ends + np.int32(low))
        ends = np.unique(again.ends)
        a, b = 0, len(text)
        if low > 0:
            a = _shared_end(left, again, [p for p in ends.tolist() if p <= cut and _settled(text, p, cut)])
        if high < len(text):
            inside = [p for p in ends[::-1].tolist() if p > cut and _settled(text, p, high)]
            b = _shared_end(right, again, [p for p in inside if _settled(text, cut, p)])
        if a is not None and b is not None:
            parts = (left, left.ends <= a), (again, (again.ends > a) & (again.ends <= b)), (right, right.ends > b)
            return Encoding(
                np.concatenate([e.ids[kept] for e, kept in parts]),
                np.concatenate([e.ends[kept] for e, kept in parts]),
            )
        window *= 2


def join_parts(texts: list[str], parts: list[Encoding], encode: Callable[[str], Encoding]) -> Encoding:
    """Join the encodings of consecutive texts in pairs until one is left."""
    while len(parts) > 1:
        joined = [
            join_encodings(texts[i] + texts[i + 1], parts[i], parts[i + 1], len(texts[i]), encode)
            for i in range(0, len(parts) - 1, 2)
        ]
        odd = len(parts) % 2
        parts = joined + parts[len(parts) - odd :]
        texts = ["".join(texts[i : i + 2]) for i in range(0, len(texts), 2)]
    return parts[0]


def _results(encoder: Encoder, ids: list[np.ndarray], fields: str) -> list[list]:
    """The columns named in ``fields``: ids, and the texts decoded from them if asked for."""
    return [ids, [encoder.decode(i) for i in ids]] if "decoded_text" in fields else [ids]


def _encode_long(texts: DataFrame, tokenizer_file: str, part_chars: int, fields: str) -> DataFrame:
    """``__key`` and the ``fields`` of distinct long texts ``(__key, __text)``."""
    halvings = F.ceil(F.log2(F.length("__text") / F.lit(part_chars)))
    parts = (
        texts.withColumn("__n", F.pow(F.lit(2), halvings).cast("int"))
        .withColumn("__chars", F.length("__text").cast("long"))
        .withColumn("__part", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)))
        .withColumn("__from", F.floor(F.col("__chars") * F.col("__part") / F.col("__n")))
        .withColumn("__to", F.floor(F.col("__chars") * (F.col("__part") + 1) / F.col("__n")))
        .select(
            "__key",
            "__part",
            F.col("__text").substr((F.col("__from") + 1).cast("int"), (F.col("__to") - F.col("__from")).cast("int"))
            .alias("__text"),
        )
        .repartition("__key", "__part")
    )

    def encode_parts() -> Callable[[list[str]], Iterable[tuple]]:
        encoder = Encoder(tokenizer_file)
        return lambda some: ((e.ids, np.diff(e.ends, prepend=0)) for e in map(encoder.encode_with_ends, some))

    encoded = with_text_columns(parts, "__text", "__ids array<int>, __steps array<int>", encode_parts)

    def join(rows: pa.Table) -> pa.Table:
        encoder = Encoder(tokenizer_file)
        rows = rows.sort_by("__part")
        found = [
            Encoding(np.array(i.values, np.int32), np.cumsum(np.array(s.values), dtype=np.int32))
            for i, s in zip(rows["__ids"], rows["__steps"], strict=True)
        ]
        whole = join_parts(rows["__text"].to_pylist(), found, encoder.encode_with_ends)
        columns = [pa.array(c, t) for c, t in zip(_results(encoder, [whole.ids], fields), arrow_types(fields), strict=True)]
        return pa.table([rows["__key"][:1], *columns], names=["__key", *(f.split()[0] for f in fields.split(", "))])

    return encoded.groupBy("__key").applyInArrow(join, f"__key string, {fields}")


def encode_documents(
    docs: DataFrame, tokenizer_file: str, text: str = "text", part_chars: int = PART_CHARS, decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, equal to the library's ids of each whole text.

    With ``decode``, the ``decoded_text`` of :func:`decode_documents` is added
    too, in the same pass.

    No begin and end tokens are added; the strings of special tokens inside a
    text become these tokens. Texts above ``part_chars`` characters are encoded
    in parts by several tasks, each distinct text once. ``tokenizer_file`` must
    be readable by the executors.

    A null or empty text has no ids. Repeated rows stay, with equal ids.
    """
    fields = "token_ids array<int>" + ", decoded_text string" * decode
    docs = docs.drop(*(f.split()[0] for f in fields.split(", ")))
    is_long = F.coalesce(F.length(text) > part_chars, F.lit(False))

    def encode_whole() -> Callable[[list[str]], Iterable[tuple]]:
        encoder = Encoder(tokenizer_file)
        return lambda some: zip(*_results(encoder, list(encoder.encode(some)), fields), strict=True)

    short = with_text_columns(docs.where(~is_long), text, fields, encode_whole)
    long = docs.where(is_long).withColumn("__key", F.sha2(text, 256))
    distinct = long.groupBy("__key").agg(F.first(text).alias("__text"))
    encoded = _encode_long(distinct, tokenizer_file, part_chars, fields)
    return short.unionByName(long.join(encoded, "__key").drop("__key"))


def decode_documents(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``, the library's text of each list of ids.

    Special tokens are kept. A null or empty list gives an empty text.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_file)
        for batch in batches:
            found = (np.array(v.as_py() or [], np.int64) for v in batch)
            yield pa.array([encoder.decode(v) for v in found], pa.string())

    return docs.withColumn("decoded_text", F.arrow_udf(decode, "string")(F.col(ids)))
