"""Token ids on disk: canonical length-limited Huffman codes in independent blocks.

A token store is a folder of two Parquet tables.  `code` holds the code length
of every id, from which the canonical codes follow.  `blocks` holds the coded
documents in ascending doc_id order: per block the file part and the tokens
before it there, the documents' ids and token counts, the bit stream, and the
bit offset of every 256th token, from which decoding can start anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.store import save
from hirelake.llm.tokens import encoder

CODE_BITS = 16  # longest code, unless more than 65,536 ids are in use
BLOCK_TOKENS = 1 << 18  # a block is closed once it holds so many
CHECKPOINT_TOKENS = 256

_BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("checkpoints", pa.binary()),
        ("bits", pa.binary()),
    ]
)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Optimal code lengths of at most 16 bits, by package-merge; 0 for unused ids.

    A corpus that uses more ids than such codes can tell apart gets as many bits as it needs.
    """
    used = np.flatnonzero(counts)
    limit = max(CODE_BITS, (len(used) - 1).bit_length())
    lengths = np.zeros(len(counts), "u1")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    leaves = used[np.argsort(counts[used], kind="stable")]
    weights = counts[leaves].astype("i8")
    # per level, which of the merged items are leaves; packages are pairs of the level below
    levels, packages = [], np.empty(0, "i8")
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    take = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[leaves[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, id), each one more than the last, as Huffman's canonical form has them."""
    codes = np.zeros(len(lengths), "u4")
    code, last = 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    for length in range(1, int(lengths.max(initial=0)) + 1):
        ids = order[lengths[order] == length]
        code <<= length - last
        codes[ids] = code + np.arange(len(ids), dtype="u4")
        code, last = code + len(ids), length
    return codes


def encode_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of `ids` (big-endian 32-bit words) and its checkpoints."""
    size = lengths[ids].astype("i8")
    end = np.cumsum(size)
    start = end - size
    word = start >> 5
    # a code touches at most two words; codes never overlap, so adding them is joining them
    wide = codes[ids].astype("u8") << (64 - (start & 31) - size).astype("u8")
    total = int(end[-1]) // 32 + 2 if len(ids) else 1
    high = np.bincount(word, weights=(wide >> np.uint64(32)).astype("f8"), minlength=total)
    low = np.bincount(word + 1, weights=(wide & np.uint64(0xFFFFFFFF)).astype("f8"), minlength=total)
    words = high.astype("u8") + low[: len(high)].astype("u8")
    return words.astype(">u4").tobytes(), start[::CHECKPOINT_TOKENS].astype("<u4")


class Decoder:
    """Table-driven decoding: the next bits, as many as the longest code has, name the id and its code length."""

    def __init__(self, lengths: np.ndarray):
        self.bits = max(int(lengths.max(initial=0)), 1)
        codes = canonical_codes(lengths)
        self.ids = np.zeros(1 << self.bits, "u4")
        self.sizes = np.ones(1 << self.bits, "u1")
        used = np.flatnonzero(lengths)
        used = used[np.argsort(codes[used].astype("i8") << (self.bits - lengths[used].astype("i8")))]
        spans = 1 << (self.bits - lengths[used].astype("i8"))
        filled = int(spans.sum())
        self.ids[:filled] = np.repeat(used, spans)
        self.sizes[:filled] = np.repeat(lengths[used], spans)

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """All `count` ids of a block; the stretches between checkpoints advance side by side."""
        words = np.frombuffer(bits, ">u4").astype("u8")
        words = np.append(words, np.zeros(2, "u8"))
        at = checkpoints.astype("i8")
        out = np.empty((len(at), CHECKPOINT_TOKENS), "u4")
        last = len(words) - 2
        for k in range(CHECKPOINT_TOKENS):
            word = np.minimum(at >> 5, last)  # past the end of the last stretch, what is read is cut off below
            window = (words[word] << np.uint64(32)) | words[word + 1]
            value = ((window >> (64 - self.bits - (at & 31)).astype("u8")) & np.uint64((1 << self.bits) - 1)).astype("i8")
            out[:, k] = self.ids[value]
            at += self.sizes[value]
        return out.ravel()[:count]


def _tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per row: doc_id and all ids, the end id included, as 16-bit integers where they fit."""
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = encoder(tokenizer)
        kind = "<u2" if text_encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            ids = [np.frombuffer(i + end, "<u4").astype(kind).tobytes() for i in text_encoder.encode_all(batch["text"])]
            wide = pa.array([kind == "<u4"] * len(ids))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary()), wide], ["doc_id", "ids", "wide"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids binary, wide boolean"
    )


def _ids(value: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(value, "<u4" if wide else "<u2")


def _id_counts(tokenized: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, "i8")
        for batch in batches:
            for value, wide in zip(batch["ids"], batch["wide"], strict=True):
                found = np.bincount(_ids(value.as_py(), wide.as_py()))
                if len(found) > len(total):
                    total = np.append(total, np.zeros(len(found) - len(total), "i8"))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokenized.select("ids", "wide").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = {r["id"]: r["n"] for r in rows.collect()}
    counts = np.zeros(max(found, default=0) + 1, "i8")
    counts[list(found)] = list(found.values())
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> tuple[DataFrame, DataFrame]:
    """Tokenize `docs` (doc_id, text) and write a token store; returns its `blocks` and `code` tables.

    A null text is an empty one, that is its end id alone; rows that repeat a
    doc_id are all written, next to each other; an empty table gives no blocks.
    A block ends with the document that fills it, so none is cut.
    """
    tokenized = save(_tokenized(docs, tokenizer, end_id), "tokens")
    lengths = code_lengths(_id_counts(tokenized))
    codes = canonical_codes(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, size = None, 0, 0
        docs_in: list[int | None] = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            bits, checkpoints = encode_bits(np.concatenate(held).astype("i8"), codes, lengths)
            row = [part, before, docs_in, [len(ids) for ids in held], checkpoints.tobytes(), bits]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCKS, strict=True)], schema=_BLOCKS)

        for batch in batches:
            rows = (batch[c].to_pylist() for c in ("part", "doc_id", "ids", "wide"))
            for part, doc_id, value, wide in zip(*rows, strict=True):
                docs_in.append(doc_id)
                held.append(_ids(value, wide))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, size, docs_in, held = before + size, 0, [], []
        if docs_in:
            yield block()

    layout = "part int, before long, doc_ids array<long>, doc_tokens array<long>, checkpoints binary, bits binary"
    part = F.spark_partition_id().alias("part")
    ordered = tokenized.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select("*", part)
    written = save(ordered.mapInArrow(blocks, layout), "blocks")
    bits = [(i, int(n)) for i, n in enumerate(lengths) if n]
    return written, save(docs.sparkSession.createDataFrame(bits, "id int, bits int"), "code")


def read_token_files(blocks: DataFrame, code: DataFrame) -> DataFrame:
    """Decode a token store: doc_id, start (ids of all documents before it), n_tokens and ids per document.

    `ids` are little-endian unsigned 32-bit integers.
    """
    table = {r["id"]: r["bits"] for r in code.collect()}  # at most one row per id of the vocabulary
    lengths = np.zeros(max(table, default=0) + 1, "u1")
    lengths[list(table)] = list(table.values())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_tokens"], "i8")
                ends = np.cumsum(sizes)
                ids = decoder.decode(row["bits"], np.frombuffer(row["checkpoints"], "<u4"), int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["before"] + row["before_part"] + ends - sizes),
                        pa.array(sizes),
                        pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = blocks.groupBy("part").agg(F.sum(tokens).alias("n"))
    # one row per file, so the unpartitioned window and the broadcast stay small
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    return blocks.join(F.broadcast(parts), "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )
