"""What is wrong with conversations, and the cheapest edits that put them right.

A turn is at fault if it is blank, repeats an earlier one, or breaks off without a full stop, question or
exclamation mark. ``turn_costs`` says what a sound conversation looks like and what each edit costs. Of
equally cheap lists of edits, the first in alphabetical order is taken.

Turns are sorted over all tasks, so a conversation of any length is cut into chunks of bounded size.
Chunks work from their last turn to their first at the same time, each from a guessed cost vector. Passes
then start each chunk from the vector its successor has found, and end where the new vectors differ from
the old ones by nothing but a constant; after few turns they nearly always do. With the right vectors,
the edits are read off from front to back: each chunk says which state every state leads to, and these
small tables are put together for each conversation.

Defined results for odd input: null roles and texts count as one space; rows with a null id are one
conversation; null turn numbers come first and count for no gap; turns of one number are ordered by role
and text, so repeated rows stand side by side and all but one are duplicates; an empty table gives an
empty table; other columns are left alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmart.llm import turn_costs as costs
from wardmart.llm.staging import staged

#: Characters after which a chunk ends, however few turns it has.
CHUNK_CHARS = 2_000_000
WHITE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
VECTOR = "array<int>"
#: The columns of a chunk beside its conversation's id: turns as marks and, for parts of a conversation, as digests; the edits with
#: their cost and the repaired turns (of parts, at first the turns as they were); what the counts of a conversation are made of.
CHUNK = {
    "chunk": "long",
    "whole": "boolean",
    "marks": "string",
    "keys": "array<binary>",
    "edits": "string",
    "cost": "long",
    "roles": "array<string>",
    "texts": "array<string>",
    "initials": "string",
    "illegal": "long",
    "low": "long",
    "high": "long",
    "numbers": "long",
}

ARROW = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<binary>": pa.list_(pa.binary()), "array<string>": pa.list_(pa.string())}


def as_batch(rows: list[tuple], id_type: pa.DataType, columns: dict[str, str]) -> pa.RecordBatch:
    """Rows of an id and the given columns."""
    types = [id_type, *(ARROW[x] for x in columns.values())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["id", *columns])


def fields(df: DataFrame, columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in {"id": df.schema["id"].dataType.simpleString(), **columns}.items())


def mark(role: str, text: str) -> str:
    """A turn as one character, see ``turn_costs``; duplicates are marked later."""
    last = text.rstrip(WHITE)[-1:]
    if not last:
        return costs.BLANK
    known = role[:1] in ("s", "u", "a")
    if last in ".!?":
        return role[0] if known else costs.OTHER
    return role[0].upper() if known else costs.OTHER_TRUNCATED


def mended(marks: str, after: costs.Vector, state: int, last: bool, roles: list[str], texts: list[str]) -> tuple[str, int, list[str], list[str]]:
    """The cheapest edits of a chunk, what they cost, and the roles and texts they leave. The ``last`` chunk closes the conversation."""
    edits, end = costs.traced(marks, after, state)
    cost, new_roles, new_texts = 0, [], []
    for sign, edit, role, text in zip(marks + "=" * last, edits + [costs.closing(end)] * last, [*roles, None], [*texts, None]):
        for letter in edit:
            cost += costs.PRICE[letter]
            if letter == "D":
                continue
            state = costs.KEPT[role[0], state] if letter == "K" else costs.NEXT[state]
            new_roles.append(role if letter == "K" else costs.ROLE[state])
            new_texts.append("" if letter == "I" else text)
            cost += costs.TRUNCATED * (letter != "I" and costs.truncated(sign))
    return "".join(edits) + costs.closing(end) * last, cost, new_roles, new_texts


class Chunk:
    """Turns of one conversation that follow each other."""

    def __init__(self) -> None:
        self.numbers: list[int | None] = []
        self.roles: list[str] = []
        self.texts: list[str] = []
        self.chars = 0

    def add(self, number: int | None, role: str, text: str) -> None:
        self.numbers.append(number)
        self.roles.append(role)
        self.texts.append(text)
        self.chars += len(text)

    def full(self, turns: int) -> bool:
        return len(self.texts) >= turns or self.chars >= CHUNK_CHARS

    def row(self, chunk: int, whole: bool) -> tuple:
        """The columns of ``CHUNK``."""
        marks, met = [], set()
        for turn in zip(self.roles, self.texts):
            found = mark(*turn)
            marks.append(costs.DUPLICATE if found != costs.BLANK and turn in met else found)
            met.add(turn)
        marks = "".join(marks)
        if whole:
            keys, repaired = None, mended(marks, costs.END, costs.START, True, self.roles, self.texts)
        else:
            keys = [hashlib.blake2b(f"{len(r)} {r}{t}".encode(), digest_size=16).digest() for r, t in zip(self.roles, self.texts)]
            repaired = None, None, self.roles, self.texts
        initials = "".join(role[:1] or " " for role in self.roles)
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        known = {x for x in self.numbers if x is not None}
        return chunk, whole, marks, keys, *repaired, initials[0] + initials[-1], illegal, min(known, default=None), max(known, default=None), len(known)


def chunked(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """The chunks of all conversations, in the order of their numbers. ``turns`` has the columns ``id``, ``number``, ``role`` and ``text``."""
    # Long texts stay out of the sampled order; the last column spreads rows that are equal in all others.
    order = ["id", "number", "role", F.substring("text", 1, 64), F.xxhash64("text"), "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        made, conversation, at_edge, chunk = 0, None, True, Chunk()
        arrow = None
        for batch in batches:
            arrow, rows = batch.schema.field("id").type, []
            ids = batch.column("id").to_pylist()
            for key, number, role, text in zip(ids, *(batch.column(x).to_pylist() for x in ("number", "role", "text"))):
                if chunk.texts and (key != conversation or chunk.full(chunk_turns)):
                    ended = key != conversation
                    rows.append((conversation, *chunk.row(first + made, ended and not at_edge)))
                    made, at_edge, chunk = made + 1, not ended, Chunk()
                conversation = key
                chunk.add(number, role, text)
            yield as_batch(rows, arrow, CHUNK)
        if chunk.texts:
            yield as_batch([(conversation, *chunk.row(first + made, False))], arrow, CHUNK)

    placed = turns.withColumn("place", F.monotonically_increasing_id())
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "number", "role", "text").mapInArrow(cut, fields(turns, CHUNK))


def without_late_duplicates(chunks: DataFrame) -> DataFrame:
    """``id``, ``chunk`` and ``marks``, where turns that an earlier chunk of the conversation holds are duplicates too."""
    turns = chunks.select("id", "chunk", F.posexplode("keys").alias("place", "key"))
    first = turns.groupBy("id", "key").agg(F.min("chunk").alias("first"), F.max("chunk").alias("last")).where("first < last")
    same = turns["id"].eqNullSafe(first["id"]) & (turns["key"] == first["key"])
    late = turns.join(first, same).where("chunk > first").groupBy("chunk").agg(F.collect_set("place").alias("late"))

    @F.udf("string")
    def marked(marks, late):
        out = list(marks)
        for place in late or ():
            if out[place] != costs.BLANK:
                out[place] = costs.DUPLICATE
        return "".join(out)

    return chunks.join(late, "chunk", "left").select("id", "chunk", marked("marks", "late").alias("marks"))


def with_vectors(chunks: DataFrame) -> DataFrame:
    """Add to each chunk the cost vector ``after`` it."""
    guess = F.array(*map(F.lit, costs.END))
    in_order = Window.partitionBy("id").orderBy("chunk")

    @F.udf(VECTOR)
    def first_pass(marks, after):
        return list(costs.vector_before(marks, tuple(after)))

    @F.udf(VECTOR)
    def next_pass(marks, guessed, result, after):
        return list(costs.corrected(marks, tuple(guessed), tuple(result), tuple(after)))

    now = staged(chunks.withColumn("after", guess).withColumn("before", first_pass("marks", "after")), "cost-vectors")
    while True:
        passed = now.withColumn("found", F.coalesce(F.lead("before").over(in_order), guess))
        if passed.where("found != after").isEmpty():
            return now.select("id", "chunk", "marks", "after")
        now = staged(passed.select("id", "chunk", "marks", F.col("found").alias("after"), next_pass("marks", "after", "before", "found").alias("before")), "cost-vectors")


def with_states(chunks: DataFrame) -> DataFrame:
    """Add the state of the conversation before each chunk, and whether it is the ``last`` one."""

    @F.udf("array<int>")
    def leads_to(marks, after):
        return [costs.traced(marks, tuple(after), state)[1] for state in range(4)]

    @F.udf("array<struct<chunk:long,state:int,last:boolean>>")
    def in_turn(tables):
        out, state = [], costs.START
        for chunk, ends in tables:
            out.append((chunk, state, chunk == tables[-1][0]))
            state = ends[state]
        return out

    # One small row for each chunk of a conversation, not for its turns.
    tables = F.array_sort(F.collect_list(F.struct("chunk", leads_to("marks", "after").alias("ends"))))
    states = chunks.groupBy("id").agg(tables.alias("tables")).select(F.inline(in_turn("tables")))
    return chunks.drop("id").join(states, "chunk")


def repair(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", chunk_turns: int = 4096
) -> DataFrame:
    """Every chunk of a conversation with its faults, its cheapest edits and its repaired turns: ``id`` and the columns of ``CHUNK``.

    Conversations of more than ``chunk_turns`` turns have several chunks; results don't depend on it.
    """
    columns = {"id": F.col(id_col), "number": F.col(turn_col).cast("long")}
    columns |= {name: F.coalesce(F.col(c), F.lit(" ")) for name, c in (("role", role_col), ("text", text_col))}
    chunks = staged(chunked(turns.select(*(c.alias(name) for name, c in columns.items())), chunk_turns), "chunks")
    parted = chunks.where("not whole")

    @F.udf("edits string, cost long, roles array<string>, texts array<string>")
    def solved(marks, after, state, last, roles, texts):
        return mended(marks, tuple(after), state, last, roles, texts)

    known = with_states(with_vectors(without_late_duplicates(parted)))
    found = parted.drop("marks", "edits", "cost").join(known, "chunk").withColumn("new", solved("marks", "after", "state", "last", "roles", "texts"))
    return chunks.where("whole").unionByName(found.drop("roles", "texts").select("*", "new.*").select(chunks.columns))


REPORT = {name: "long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": "string", "repaired_sha256": "string"}


class Report:
    """What the chunks of one conversation say together, chunk by chunk."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.numbers = 0
        self.low = self.high = None
        self.before, self.edits, self.digest, self.some = "", [], hashlib.sha256(), False

    def add(self, chunk: dict) -> None:
        marks = chunk["marks"]
        self.blank += marks.count(costs.BLANK)
        self.duplicate += marks.count(costs.DUPLICATE)
        self.truncated += sum(map(costs.truncated, marks))
        self.illegal += chunk["illegal"] + bool(self.before and self.before + chunk["initials"][0] not in LEGAL)
        self.before = chunk["initials"][-1]
        if chunk["numbers"]:
            self.numbers += chunk["numbers"] - (chunk["low"] == self.high)
            self.low = chunk["low"] if self.low is None else self.low
            self.high = chunk["high"]
        self.cost += chunk["cost"]
        self.edits.append(chunk["edits"])
        for role, text in zip(chunk["roles"], chunk["texts"]):
            self.digest.update(f"{chr(10) * self.some}{role}:{text}".encode())
            self.some = True

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its edits, and a digest of the repaired turns.

    A digest is made from front to back, so the chunks of one conversation pass through one task, one after the other.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, conversation, id_type = None, None, None
        for batch in batches:
            rows, id_type = [], batch.schema.field("id").type
            for chunk in batch.to_pylist():
                if report and (chunk["whole"] or chunk["id"] != conversation):
                    rows.append((conversation, *report.row()))
                    report = None
                report, conversation = report or Report(), chunk["id"]
                report.add(chunk)
            yield as_batch(rows, id_type, REPORT)
        if report:
            yield as_batch([(conversation, *report.row())], id_type, REPORT)

    needed = repaired.drop("keys")
    parts = needed.where("not whole").repartition("id").sortWithinPartitions("id", "chunk")
    return needed.where("whole").mapInArrow(joined, fields(repaired, REPORT)).union(parts.mapInArrow(joined, fields(repaired, REPORT)))
