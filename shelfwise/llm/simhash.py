"""SimHash near-duplicates: fingerprints linked through sharded BK-trees.

A fingerprint has 64 bits. Fingerprints that differ in at most ``radius`` bits
are linked, and linked fingerprints form components.

The bits are cut into blocks. Two linked fingerprints differ in at most
``radius`` blocks, so they agree on all of some set of the other blocks. Each
such set with the bits in it names a shard. Larger corpora get more blocks, which
make more sets but far more shards, so that a shard's size stays about the same. Every shard gets a BK-tree: a node's
children are keyed by their Hamming distance to it, and a search follows only
the edges within the radius. Fingerprints and trees meet by a shuffle, since all
trees together grow with the corpus and could not be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.text_columns import with_text_columns
from shelfwise.sources.staging import materialize

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Fingerprints that a shard should hold on average, at most.
SHARD_CODES = 64

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the text's word shingles, as an unsigned number."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, HASH_SEED)
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    spans = zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in spans), np.uint64, len(starts))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    set_bits = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(set_bits).tobytes(), "big")


class BKTree:
    """A BK-tree that joins each new fingerprint to the components within reach.

    All nodes below an edge of at most ``radius`` lie within the radius of its
    upper node and share its component. A fingerprint linked to the upper node
    needs no search among them.
    """

    def __init__(self, radius: int) -> None:
        self.radius = radius
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []
        self.parent: list[int] = []

    def root(self, node: int) -> int:
        parent = self.parent
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def add(self, code: int) -> None:
        new, radius = len(self.codes), self.radius
        self.codes.append(code)
        self.children.append({})
        self.parent.append(new)
        if not new:
            return
        codes, children = self.codes, self.children
        todo = [0]
        while todo:
            node = todo.pop()
            distance = (codes[node] ^ code).bit_count()
            if distance <= radius:
                a, b = self.root(node), self.root(new)
                self.parent[max(a, b)] = min(a, b)
            lowest = radius if distance <= radius else 0
            for edge, child in children[node].items():
                if edge > lowest and abs(edge - distance) <= radius:
                    todo.append(child)
        node = 0
        while (distance := (codes[node] ^ code).bit_count()) in children[node]:
            node = children[node][distance]
        children[node][distance] = new

    def links(self) -> Iterator[tuple[int, int]]:
        """Each fingerprint with the first one of its component, if another."""
        for node, code in enumerate(self.codes):
            if (top := self.root(node)) != node:
                yield code, self.codes[top]


def _shard_keys(codes: np.ndarray, radius: int, blocks: int) -> Iterator[np.ndarray]:
    """For each set of blocks that may agree, the fingerprints' shard number."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    for k, agreeing in enumerate(combinations(masks, blocks - radius)):
        # The number of the set goes into bits that the set leaves free.
        free = ~sum(agreeing) & ((1 << 64) - 1)
        tag, rest = 0, k
        while rest:
            low = free & -free
            tag |= low * (rest & 1)
            free ^= low
            rest >>= 1
        yield (codes & np.uint64(sum(agreeing))) | np.uint64(tag)


def blocks_for(codes: int, radius: int = RADIUS, shard_codes: int = SHARD_CODES) -> int:
    """The fewest blocks with at most ``shard_codes`` fingerprints in a shard on average.

    At least two blocks have to agree, since the bits of one tell too little.
    """
    blocks = radius + 2
    while blocks < 64 and codes > shard_codes << 64 * (blocks - radius) // blocks:
        blocks += 1
    return blocks


def fingerprint_links(codes: DataFrame, column: str, radius: int = RADIUS, blocks: int | None = None) -> DataFrame:
    """Rows ``(a, b)`` that connect the distinct fingerprints within ``radius``.

    They are enough for the components: not every linked pair has a row. ``blocks``
    follows from the number of fingerprints unless it is given, and never changes
    which ones are connected.
    """
    if blocks is None:
        blocks = blocks_for(codes.count(), radius)
    if not 0 <= radius < blocks:
        raise ValueError("there must be more blocks than differing bits")

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for shard in _shard_keys(found, radius, blocks):
                yield pa.record_batch([pa.array(shard.view(np.int64)), batch.column(0)], names=["shard", "code"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of their shard. A run may go on in the next batch.
        tree, current = BKTree(radius), None
        for batch in batches:
            if not batch.num_rows:
                continue
            shards, found = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(shards)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(shards))
            out: list[tuple[int, int]] = []
            last = len(starts) - 1
            for i in np.flatnonzero((ends - starts > 1) | np.isin(np.arange(last + 1), (0, last))):
                shard = shards[starts[i]]
                if shard != current:
                    out += tree.links()
                    tree, current = BKTree(radius), shard
                for code in found[starts[i] : ends[i]].tolist():
                    tree.add(code)
            yield _link_batch(out)
        yield _link_batch(list(tree.links()))

    return (
        codes.select(column)
        .mapInArrow(spread, "shard long, code long")
        .repartition("shard")
        .sortWithinPartitions("shard", "code")
        .mapInArrow(link, "a long, b long")
        .distinct()
    )


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.record_batch([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])


def _fingerprints(shingle_words: int) -> Callable[[list[str]], Iterable[tuple]]:
    def rows(texts: list[str]) -> Iterable[tuple]:
        return ((int(np.uint64(fingerprint(text, shingle_words)).view(np.int64)),) for text in texts)

    return rows


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    blocks: int | None = None,
) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` for each document.

    ``component_id`` is the smallest id of all documents that are reachable
    over links. Texts with the same fingerprint are linked and take part as one
    fingerprint, so exact copies cost nothing in the search.

    A null, empty or blank text has fingerprint 0 and is linked like any other.
    A text with fewer words than a shingle is one shingle. Repeated rows stay.
    A null id never becomes a ``component_id`` unless its component has no other.
    """
    marked = materialize(
        with_text_columns(docs.select(doc_id, text), text, "__code long", lambda: _fingerprints(shingle_words))
        .select(doc_id, "__code")
    )
    codes = materialize(marked.groupBy("__code").agg(F.min(doc_id).alias("__first")))
    links = fingerprint_links(codes, "__code", radius, blocks)
    members = connected_components(links)
    linked = codes.join(members, codes["__code"] == members["node"])
    smallest = linked.groupBy("component").agg(F.min("__first").alias("__smallest"))
    found = linked.join(smallest, "component").select("__code", "__smallest")
    answers = codes.join(found, "__code", "left").select(
        "__code", F.coalesce("__smallest", "__first").alias("component_id")
    )
    return marked.join(answers, "__code").select(
        doc_id, F.lower(F.lpad(F.hex("__code"), 16, "0")).alias("fingerprint"), "component_id"
    )
