"""Repair of chat transcripts whose turns are missing, repeated, cut off or out of order.

A sound transcript has an optional system turn and then user and assistant
turns by turns, ending with the assistant.  The cheapest edits that make one are
found by depth-first branch and bound; what the search needs of a turn is one
byte, so only that travels to it, and texts are streamed past the found edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.store import save

# the text of a turn that holds something, and of one that ends like a sentence
_FILLED = r"[^\x20\x09-\x0D]"
_FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

DELETE_COST, INSERT_COST, REROLE_COST, CUT_OFF_COST = 2, 5, 1, 5

_INITIALS = "sua"  # any other role has the number 3
_SOUND, _TRUNCATED, _DUPLICATE, _BLANK = range(4)

# Places in a transcript: at its start, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWING = [_USER, _USER, _ASSISTANT, _USER]  # where the next user or assistant turn leads
_KEPT = {(0, _START): _SYSTEM, (1, _START): _USER, (1, _SYSTEM): _USER, (1, _ASSISTANT): _USER, (2, _USER): _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
# what is left to insert behind the last turn, by place
_ENDINGS = ["", "II", "I", ""]

_BLOCK = 4096  # turns searched at a time


def _edits(code: int, place: int) -> list[tuple[str, int, int, int]]:
    """Edits that can come next at a turn, in the order of their letters: letter, cost, turns used, next place."""
    fault, role = divmod(code, 4)
    edits = [("D", DELETE_COST, 1, place), ("I", INSERT_COST, 0, _FOLLOWING[place])]
    if fault in (_SOUND, _TRUNCATED):
        extra = CUT_OFF_COST if fault == _TRUNCATED else 0
        if (role, place) in _KEPT:
            edits.append(("K", extra, 1, _KEPT[role, place]))
        edits.append(("R", REROLE_COST + extra, 1, _FOLLOWING[place]))
    return edits


_EDITS = [[_edits(code, place) for place in range(4)] for code in range(16)]


def _lower_bounds(codes: bytes, ends: Sequence[int]) -> list[list[int]]:
    """Least cost from each turn and place on, were every place as good an end as the best."""
    bounds = [[min(ends)] * 4]
    for code in reversed(codes):
        later = bounds[-1]
        here = [min(cost + later[to] for _, cost, used, to in edits if used) for edits in _EDITS[code]]
        for _ in range(2):  # an insertion leads to a place that may itself call for one
            here = [min(here[p], INSERT_COST + here[_FOLLOWING[p]]) for p in range(4)]
        bounds.append(here)
    return bounds[::-1]


def _search(codes: bytes, place: int, ends: Sequence[int]) -> tuple[int, str, int]:
    """Cost, edits and last place of the cheapest way through a block of turns.

    `ends` is the cost still to come after the block, by place.  Branches are
    taken in the order of their letters, so of equally cheap ways the first one
    met has the least string of edits: a branch survives only if it beats every
    earlier one, both the best whole way and the best way to the same turn and place.
    """
    n = len(codes)
    bounds = _lower_bounds(codes, ends)
    # a first whole way, along the bounds, says how much a better one may cost
    at, here, limit = 0, place, 0
    while at < n:
        _, cost, used, to = min(_EDITS[codes[at]][here], key=lambda e: (e[1] + bounds[at + e[2]][e[3]], -e[2]))
        at, here, limit = at + used, to, limit + cost
    limit += ends[here]
    reached = [[limit + 1] * 4 for _ in range(n + 1)]
    way, best = [], None
    stack = [(0, 0, place, 0, "")]  # edits before, turns used, place, cost, letter that led here
    while stack:
        depth, at, here, cost, letter = stack.pop()
        if cost + bounds[at][here] > limit or cost >= reached[at][here]:
            continue
        reached[at][here] = cost
        del way[max(depth - 1, 0) :]
        way.append(letter)
        if at == n:
            if cost + ends[here] <= limit:
                limit = cost + ends[here] - 1
                best = (cost + ends[here], "".join(way), here)
            continue
        for name, price, used, to in reversed(_EDITS[codes[at]][here]):
            stack.append((depth + 1, at + used, to, cost + price, name))
    return best


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a transcript, given a byte per turn.

    The byte is four times the fault (0 none, 1 truncated, 2 duplicate, 3 blank)
    plus the role (0 system, 1 user, 2 assistant, 3 other).  Letters: Delete,
    Insert, Keep, Rerole.  Long transcripts are searched in blocks from the last
    to the first, each from every place it can start at, so memory beyond the
    letters themselves stays bounded.
    """
    ends = [INSERT_COST * len(e) for e in _ENDINGS]
    found = []
    for start in range((max(len(codes), 1) - 1) // _BLOCK * _BLOCK, -1, -_BLOCK):
        block = codes[start : start + _BLOCK]
        ways = [_search(block, place, ends) for place in (range(4) if start else [_START])]
        found.append(ways)
        ends = [way[0] for way in ways]
    letters, place = [], _START
    for ways in reversed(found):
        letters.append(ways[place][1])
        place = ways[place][2]
    return ends[_START], "".join(letters) + _ENDINGS[place]


def _fault() -> Column:
    """The first fault of a turn, by number."""
    return (
        F.when(~F.col("text").rlike(_FILLED), _BLANK)
        .when(F.col("_repeat") > 1, _DUPLICATE)
        .when(~F.col("text").rlike(_FINISHED), _TRUNCATED)
        .otherwise(_SOUND)
    )


_ORDER = ["turn", "role", "text", "_repeat"]


def read_turns(turns: DataFrame) -> DataFrame:
    """The turns with the byte that `cheapest_edits` reads, stored for the steps after.

    Null roles and texts count as one space.  Of a conversation's turns with the
    same role and text, all but the earliest are duplicates.
    """
    space = F.lit(" ")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    role = F.position(F.substring("role", 1, 1), F.lit(_INITIALS)) - 1
    role = F.when((F.col("role") == "") | (role < 0), 3).otherwise(role)
    marked = rows.withColumn("_repeat", F.row_number().over(same)).withColumn("code", (_fault() * 4 + role).cast("tinyint"))
    return save(marked, "turns")


_PLAN = {name: pa.int64() for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string()}
_TURN = {"place": pa.int64(), "role": pa.string(), "text": pa.string()}
_DIGEST = {"repaired_sha256": pa.string()}
_LEGAL = [(0, 1), (1, 2), (2, 1)]


def _schema(df: DataFrame, columns: dict[str, pa.DataType]) -> str:
    """SQL types of conv_id, as in `df`, and `columns`."""
    types = {pa.int64(): "long", pa.string(): "string"}
    own = f"conv_id {df.schema['conv_id'].dataType.simpleString()}"
    return ", ".join([own, *(f"{name} {types[kind]}" for name, kind in columns.items())])


def _batch(like: pa.RecordBatch, columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    """Rows of (conv_id, *columns), conv_id having its type in `like`."""
    kinds = [like.schema.field("conv_id").type, *columns.values()]
    values = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["conv_id", *columns])


def _tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


class _Conversation:
    """What is gathered of one conversation while its turns stream by."""

    def __init__(self, conv_id):
        self.conv_id, self.codes = conv_id, bytearray()
        self.first = self.last = None
        self.distinct = 0

    def add(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

    def plan(self) -> tuple:
        codes = bytes(self.codes)
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        faults = [sum(codes.count(4 * fault + role) for role in range(4)) for fault in (_BLANK, _DUPLICATE, _TRUNCATED)]
        illegal = sum((a % 4, b % 4) not in _LEGAL for a, b in zip(codes, codes[1:]))
        return self.conv_id, gaps, *faults, illegal, *cheapest_edits(codes)


def plan_repairs(read: DataFrame) -> DataFrame:
    """One row per conversation of `read_turns`: faults, cost and letters of the cheapest edits.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate and truncated
    turns, illegal (neighbours that may not follow each other), cost, audit.
    """
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER).select("conv_id", "turn", "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, turn, code in _tuples(batch):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.plan())
                    current = _Conversation(conv_id)
                current.add(turn, code)
            yield _batch(batch, _PLAN, done)
        if current is not None:
            yield _batch(batch, _PLAN, [current.plan()])

    return save(ordered.mapInArrow(run, _schema(read, _PLAN)), "repairs")


def repaired_turns(read: DataFrame, plans: DataFrame) -> DataFrame:
    """The sound transcripts: conv_id, place (from 0), role and text, inserted turns with an empty text.

    Each conversation's edits travel as a row ahead of its turns, so both are
    read in one pass and no conversation is held in memory.  Rows of a
    conversation come in order and in one partition.
    """
    turns = read.select("conv_id", "turn", "role", "text", "_repeat", F.lit(1).alias("_kind"))
    edits = plans.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
        F.lit(0).alias("_repeat"), F.lit(0).alias("_kind"),
    )
    both = turns.unionByName(edits).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", "_kind", *_ORDER).select("conv_id", "role", "text", "_kind")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, written = "", 0, _START, 0
        for batch in batches:
            rows = []
            for conv_id, role, text, kind in _tuples(batch):
                if kind == 0:
                    audit, at, place, written = text, 0, _START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        place = _KEPT[_INITIALS.index(role[0]), place]
                    elif edit == "R":
                        place = _FOLLOWING[place]
                        role = _ROLES[place]
                    if edit != "D":
                        rows.append((conv_id, written, role, text))
                        written += 1
                while audit[at : at + 1] == "I":
                    place, at = _FOLLOWING[place], at + 1
                    rows.append((conv_id, written, _ROLES[place], ""))
                    written += 1
            yield _batch(batch, _TURN, rows)

    return ordered.mapInArrow(run, _schema(read, _TURN))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired transcript, written as `role:text` lines: conv_id, repaired_sha256.

    Takes the rows as `repaired_turns` gives them, in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in _tuples(batch):
                if place == 0:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _batch(batch, _DIGEST, done)
        if digest is not None:
            yield _batch(batch, _DIGEST, [(current, digest.hexdigest())])

    return repaired.mapInArrow(run, _schema(repaired, _DIGEST))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of `turns` (conv_id, turn, role, text; other columns are ignored).

    Returns one row per conversation with its faults and edits (`plan_repairs`)
    and the repaired turns (`repaired_turns`).  Turns are read by number, unnumbered
    ones first, equal numbers by role and text.  Rows without conv_id form one
    conversation; an empty table gives two empty ones.
    """
    read = read_turns(turns)
    plans = plan_repairs(read)
    return plans, repaired_turns(read, plans)
