"""Repair of the turn order of conversations, whatever their length.

The cheapest edits (see :mod:`.turn_order`) depend on all turns up to the last
one. A conversation is cut into chunks that are worked out side by side, as in
parallel Viterbi decoding by rank convergence (Maleki and others, 2014): each
chunk starts from a guess of the costs behind it. Only chunks whose neighbour
came out differently run again, until none does. Costs that differ by a constant
lead to the same edits, so a guess is mostly right after a few turns. The edits
are then traced forward, again from a guess of the state before each chunk.

Turns are put in order without their texts. The texts move once, to the task that
reads a conversation from its first turn to its last.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import turn_order
from shelfwise.sources.staging import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHUNK_TURNS = 65_536
#: The order of turns; equal turns are told apart by role and text.
_TURN = ["turn", "role", "__hash", "__check"]


def _with_text_hashes(turns: DataFrame) -> DataFrame:
    return turns.withColumns({"__hash": F.xxhash64("text"), "__check": F.xxhash64(F.lit(1), "text")})


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """All turns in order, numbered by ``__at``, with their fault and letter."""
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    order = ["conv_id", *_TURN]
    rows = _with_text_hashes(turns).select(
        *order,
        (F.coalesce(F.btrim("text", F.lit(WHITE_SPACE)), F.lit("")) == "").alias("__blank"),
        (~end.isin(".", "!", "?")).alias("__truncated"),
    )
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(rows.withColumn("__at", F.monotonically_increasing_id()))
    seen = rows.groupBy("conv_id", "role", "__hash", "__check").agg(F.min("__at").alias("__at"))
    rows = rows.join(seen.select("__at", F.lit(True).alias("__new")), "__at", "left")
    fault = (
        F.when(F.col("__blank"), "blank").when(F.col("__new").isNull(), "duplicate").when(F.col("__truncated"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(initial)).otherwise(initial)
    return rows.select("conv_id", *_TURN, "__at", fault.alias("fault"), letter.alias("__letter"))


def _chunks(rows: DataFrame, chunk_turns: int) -> DataFrame:
    """One row for each stretch of up to ``chunk_turns`` turns of a conversation."""
    turn = F.struct("__at", *_TURN, "fault", "__letter")
    grouped = rows.groupBy("conv_id", F.floor(F.col("__at") / chunk_turns)).agg(F.array_sort(F.collect_list(turn)).alias("__turns"))
    return grouped.select(
        "conv_id",
        F.get("__turns", F.lit(0))["__at"].alias("__from"),
        F.array_join(F.transform("__turns", lambda t: t["__letter"]), "").alias("__letters"),
        "__turns",
    )


def _settled(
    chunks: DataFrame, run: Callable[[Column, Column], Column], neighbour: Callable[[str], Column], at_edge: str
) -> DataFrame:
    """``chunks`` with ``__given``, what ``neighbour`` made of its own turns.

    ``run(letters, given)`` makes a text from a chunk. All chunks start from
    ``at_edge``, which holds for those without a neighbour. There are at most as
    many passes as a conversation has chunks.
    """
    in_order = Window.partitionBy("conv_id").orderBy("__from")
    first = chunks.withColumn("__given", F.lit(at_edge))
    state = materialize(first.withColumn("__made", run(F.col("__letters"), F.col("__given"))))
    while True:
        due = state.withColumn("__due", F.coalesce(neighbour("__made").over(in_order), F.lit(at_edge)))
        again = F.col("__due") != F.col("__given")
        if due.where(again).isEmpty():
            return state.drop("__made")
        made = F.coalesce(run(F.when(again, F.col("__letters")), F.col("__due")), F.col("__made"))
        state = materialize(due.withColumns({"__made": made, "__given": F.col("__due")}).drop("__due"))


def _cost_vectors(letters: pa.Array, behind: pa.Array) -> pa.Array:
    rows = zip(letters.to_pylist(), behind.to_pylist(), strict=True)
    return pa.array([None if some is None else turn_order.cost_vector(some, vector) for some, vector in rows], pa.string())


_TRACED = pa.struct([("edits", pa.list_(pa.string())), ("state", pa.string())])


def _traced(letters: pa.Array, behind: pa.Array, last: pa.Array, state: pa.Array) -> pa.Array:
    found = []
    for some, *rest, start in zip(letters.to_pylist(), behind.to_pylist(), last.to_pylist(), state.to_pylist(), strict=True):
        edits, end = turn_order.trace(some, rest[0], int(start), rest[1]) if some else (None, None)
        found.append({"edits": edits, "state": None if end is None else str(end)})
    return pa.array(found, _TRACED)


def _edited_turns(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Fault and edits of every turn, without its text."""
    chunks = materialize(_chunks(_faulty_turns(turns), chunk_turns))
    letters = chunks.select("conv_id", "__from", "__letters")
    behind = _settled(letters, F.arrow_udf(_cost_vectors, "string"), F.lead, turn_order.AT_END)
    is_last = F.lead("__from").over(Window.partitionBy("conv_id").orderBy("__from")).isNull()
    traceable = behind.withColumnRenamed("__given", "__behind").withColumn("__last", is_last)

    traced = F.arrow_udf(_traced, "edits array<string>, state string")

    def trace(letters: Column, state: Column) -> Column:
        return traced(letters, F.col("__behind"), F.col("__last"), state)

    started = _settled(traceable, lambda some, state: trace(some, state)["state"], F.lag, "0")
    edits = started.select("__from", trace(F.col("__letters"), F.col("__given"))["edits"].alias("__edits"))
    both = chunks.drop("__letters").join(edits, "__from")
    pairs = both.select("conv_id", F.explode(F.arrays_zip("__turns", "__edits")).alias("pair"))
    return pairs.select("conv_id", "pair.__turns.*", F.col("pair.__edits").alias("__edits")).drop("__letter")


def _log_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the edits of a turn with its text, and write one row for each edit."""
    current, position, state, waiting = object(), 0, 0, deque()
    for batch in batches:
        out: list[tuple] = []
        for conv, turn, role, text, fault, edits in zip(*(c.to_pylist() for c in batch.columns[:6]), strict=True):
            if edits is not None:
                waiting.append((fault, edits))
                continue
            if conv != current:
                current, position, state = conv, 0, 0
            fault, edits = waiting.popleft()
            # Turns are inserted before this one, and after it at the very end.
            for edit in edits:
                added = edit == turn_order.INSERT
                new_role, state = turn_order.new_role(state, edit, role)
                own = (None, None, "", None) if added else (turn, role, text, fault)
                out.append((conv, position, *own, edit, new_role))
                position += 1
        kinds = [batch.schema.types[0], pa.int64(), batch.schema.types[1], *[pa.string()] * 5]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*out) if out else [[]] * len(kinds), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=_LOG_NAMES)


_LOG_NAMES = ["conv_id", "position", "turn", "role", "text", "fault", "edit", "new_role"]


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The cheapest edits that bring each conversation into order, one a row.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``;
    other columns are left out. Turns are read by ``turn``, nulls first, then by
    role and a hash of the text. A turn is ``blank`` without any character but
    white space, ``duplicate`` if role and text came before in its conversation, or
    ``truncated`` if it does not end in ``.``, ``!`` or ``?``; the first fault counts.

    ``edit`` is K (keep, cost 0), R (change the role to the one that is due, 2), D
    (delete, 3; blank and duplicate turns must go) or I (insert an empty turn, 2). A
    truncated turn that stays costs 1. Of several cheapest ways, the edits first in
    ASCII order are taken. ``new_role`` is the role afterwards, null for D.

    Rows of a null ``conv_id`` are one conversation. Nulls in ``role`` and ``text``
    count as empty. The rows of a conversation come in order, numbered by
    ``position``, and in one partition.
    """
    kinds = dict(turns.dtypes)
    turns = turns.select("conv_id", "turn", "role", "text")
    texts = _with_text_hashes(turns).withColumns({"fault": F.lit(None).cast("string"), "__edits": F.lit(None).cast("string")})
    edits = _edited_turns(turns, chunk_turns).withColumn("text", F.lit(None).cast("string"))
    columns = ["conv_id", "turn", "role", "text", "fault", "__edits", "__hash", "__check", "__at"]
    both = edits.select(*columns).unionByName(texts.withColumn("__at", F.lit(None).cast("long")).select(*columns))
    # Of equal turns, all edits come before the texts, which are equal too.
    order = ["conv_id", *_TURN, F.col("__at").asc_nulls_last()]
    in_order = both.repartition("conv_id").sortWithinPartitions(*order)
    schema = f"conv_id {kinds['conv_id']}, position long, turn {kinds['turn']}, role string, text string, fault string, edit string, new_role string"
    return in_order.mapInArrow(_log_batches, schema)


class _Audit:
    """Figures of one conversation, from its edits in order."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.last_turn, self.initial = conv_id, [], None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.distinct = self.illegal = self.cost = 0
        self.edits, self.digest, self.is_first = [], hashlib.sha256(), True

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        self.edits.append(edit)
        self.cost += turn_order.COSTS[edit]
        if edit != turn_order.INSERT:
            if turn is not None and turn != self.last_turn:
                self.turns, self.last_turn = [*self.turns[:1], turn], turn
                self.distinct += 1
            initial = (role or "")[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if fault:
                self.faults[fault] += 1
        if edit != turn_order.DELETE:
            self.cost += turn_order.TRUNCATED_COST if fault == "truncated" else 0
            self.digest.update(f"{'' if self.is_first else chr(10)}{new_role}:{text}".encode())
            self.is_first = False

    def row(self) -> tuple:
        gaps = self.turns[-1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return (
            self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest(),
        )


_AUDIT_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def conversation_audits(log: DataFrame) -> DataFrame:
    """One row for each conversation of a log as :func:`repair_conversations` returns it.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring roles other
    than system-user, user-assistant and assistant-user, both before the repair.
    ``audit`` joins the edits, ``cost`` adds them up, and ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines. Each conversation is read as a stream.
    """
    names = ["conv_id", *(field.split()[0] for field in _AUDIT_SCHEMA.split(", "))]

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = None

        def table(rows: list[_Audit]) -> pa.RecordBatch:
            columns = zip(*(a.row() for a in rows)) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        current = None
        for batch in batches:
            kinds = [batch.schema.types[0], *[pa.int64()] * 6, pa.string(), pa.string()]
            done = []
            for conv, _, *entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv_id != conv:
                    if current is not None:
                        done.append(current)
                    current = _Audit(conv)
                current.add(*entry)
            yield table(done)
        if current is not None:
            yield table([current])

    return log.select(*_LOG_NAMES).mapInArrow(audited, f"conv_id {dict(log.dtypes)['conv_id']}, {_AUDIT_SCHEMA}")
