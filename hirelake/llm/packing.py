"""Pack token pieces into fixed-length sequences: shortest pack first over the length histogram."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.store import save, with_positions
from hirelake.llm.tokens import encoder

Pattern = tuple[int, ...]
# Ids that a tokenizing task holds before it passes their pieces on.
_HELD_BYTES = 1 << 22


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False
) -> DataFrame:
    """Tokenize every text and cut it into pieces of at most `capacity` ids.

    Each text (null counts as empty) is followed by `end_id`; its pieces are
    full except the last.  Returns doc_id, start (ids of the document before
    the piece), length, ids_crc32 and doc_tokens, with the ids themselves as
    little-endian unsigned 32-bit integers in `ids` on demand.
    """
    end = int(end_id).to_bytes(4, "little")
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]
    fields += [("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]
    schema = pa.schema(fields + ([("ids", pa.binary())] if keep_ids else []))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = encoder(tokenizer, thrifty=True)  # other steps share the worker's memory
        step = 4 * capacity
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), text_encoder.encode_all(batch["text"]), strict=True):
                ids += end
                for a in range(0, len(ids), step):
                    piece = ids[a : a + step]
                    row = (doc_id, a // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, piece) if keep_ids else row)
                held += len(ids)
                if held >= _HELD_BYTES:
                    yield to_batch(rows)
                    rows, held = [], 0
            if rows:
                yield to_batch(rows)

    sql = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, sql)


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns of lengths and how many sequences follow each.

    Lengths are placed longest first, each into the open packs that are filled
    least; packs of one pattern are counted together, so the work depends on
    the number of distinct lengths only.
    """
    open_packs: dict[int, Counter[Pattern]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        moved: list[tuple[int, Pattern, int]] = []
        for filled in sorted(f for f in open_packs if f + length <= capacity):
            while left and open_packs[filled]:
                pattern, count = next(iter(open_packs[filled].items()))
                # put as many of this length into each pack as fit, or as are left
                times = min((capacity - filled) // length, max(1, left // count))
                used = min(count, left // times)
                open_packs[filled][pattern] -= used
                if not open_packs[filled][pattern]:
                    del open_packs[filled][pattern]
                moved.append((filled + times * length, pattern + (length,) * times, used))
                left -= times * used
            if not left:
                break
        if left:
            times = capacity // length
            if left >= times:
                moved.append((times * length, (length,) * times, left // times))
            if left % times:
                moved.append(((left % times) * length, (length,) * (left % times), 1))
        for filled, pattern, count in moved:
            open_packs.setdefault(filled, Counter())[pattern] += count
    return [(p, n) for filled in sorted(open_packs, reverse=True) for p, n in sorted(open_packs[filled].items())]


def _slots(packs: list[tuple[Pattern, int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: first rank, first sequence and offset of each slot of the patterns."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter[int] = Counter()
    first = 0
    for pattern, count in packs:
        offset = 0
        for length in pattern:
            found.setdefault(length, []).append((taken[length], first, offset))
            taken[length] += count
            offset += length
        first += count
    return {length: tuple(np.array(c, "i8") for c in zip(*rows)) for length, rows in found.items()}


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Give each piece its sequence_id and offset.

    `pieces` has a `length` from 1 to `capacity` and any other columns, which
    stay; `order` names columns that tell pieces apart.  The driver sees the
    length histogram only (at most `capacity` rows).  Equal lengths are told
    apart by their rank, and a rank finds its pattern by binary search.
    """
    ranked = with_positions(pieces, [F.col("length"), *order], "pieces", "_position")
    histogram = {int(r["length"]): int(r["n"]) for r in ranked.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(plan_packs(histogram, capacity))
    before, seen = {}, 0
    for length in sorted(histogram):
        before[length] = seen
        seen += histogram[length]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy(zero_copy_only=False)
            position = batch["_position"].to_numpy(zero_copy_only=False)
            sequence, offset = np.empty(len(length), "i8"), np.empty(len(length), "i8")
            for value in np.unique(length):
                at = np.flatnonzero(length == value)
                ranks, first, offsets = slots[int(value)]
                rank = position[at] - before[int(value)]
                slot = np.searchsorted(ranks, rank, side="right") - 1
                sequence[at] = first[slot] + rank - ranks[slot]
                offset[at] = offsets[slot]
            columns = {n: batch[n] for n in batch.schema.names if n != "_position"}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return ranked.mapInArrow(place, ", ".join([*kept, "sequence_id long", "offset long"]))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and pack all of it into sequences of `capacity` ids.

    One row per piece: where it comes from (doc_id, start, length, doc_tokens),
    a checksum of its ids and where it goes (sequence_id, offset).  A null or
    empty text is a piece of the end id alone; repeated rows are packed as
    often as they occur; an empty table gives no rows.  `keep_ids` adds the ids
    themselves.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, keep_ids)
    if not keep_ids:
        return pack(pieces, capacity)
    # ids are long, so they stay out of the sort and join their places at the end
    pieces = save(pieces.withColumn("_piece", F.monotonically_increasing_id()), "token_pieces")
    placed = save(pack(pieces.drop("ids"), capacity), "places")
    return placed.join(pieces.select("_piece", "ids"), "_piece").drop("_piece")
