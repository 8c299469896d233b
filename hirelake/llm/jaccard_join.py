"""All links between documents whose word n-grams overlap, found by MinHash banding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.blocks import CHUNK, overlap_counts, summarize
from hirelake.llm.shingles import band_keys, choose_bands, shingles, word_chunks
from hirelake.llm.store import save
from hirelake.operators.components import connected_components

ROWS = 7
RECALL = 0.995
# Words of 64 bits in the filter that spares other texts the shuffle: at most so many rows are broadcast.
FILTER_WORDS = 1 << 20


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per distinct text: the band keys of its n-grams, and none for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[np.ndarray] = []
            for _, words, bounds in word_chunks(batch["text"]):
                grams, starts = shingles(words, bounds, n)
                full = np.flatnonzero(np.diff(starts))
                own = np.full(len(bounds) - 1, None, object)
                if len(full):
                    found = band_keys(grams, np.append(starts[full], len(grams)), bands, rows)
                    own[full] = list(found.view("i8"))
                keys.extend(own)
            columns = {c: batch[c] for c in ("row", "doc_id", "text_key")}
            yield pa.RecordBatch.from_pydict(columns | {"bands": pa.array(keys, pa.list_(pa.int64()))})

    return docs.mapInArrow(run, "row long, doc_id long, text_key long, bands array<long>")


def _verified(chunks: DataFrame, n: int, similarity: float) -> DataFrame:
    """Exact links within and between chunks: per row its id, links and the smallest id it reaches."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        side = table["_side"].to_numpy()
        copies = table["copies"].to_numpy()
        i, j = table["_i"][0].as_py(), table["_j"][0].as_py()
        sets = []
        for _, words, bounds in word_chunks(table["text"].combine_chunks()):
            grams, starts = shingles(words, bounds, n)
            sets.extend(np.unique(grams[a:b]) for a, b in zip(starts, starts[1:], strict=False))
        common = overlap_counts(sets)
        sizes = np.array([len(s) for s in sets], "f8")
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        if i != j:  # links inside either chunk belong to that chunk's own task
            linked &= side[:, None] != side[None, :]
        np.fill_diagonal(linked, False)
        links, root = summarize(linked, ids, copies)
        return pa.table({"id": ids, "links": links, "root": root})

    return chunks.groupBy("_i", "_j").applyInArrow(run, "id long, links long, root long")


def _blocks(shared: DataFrame, chunk: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """Split the texts of `shared` (id, band, key, first) into blocks of about `chunk` and name those to compare.

    Texts whose bands lead to the same smallest id are mostly copies of each
    other, so they share blocks.  Two blocks are compared only if a band holds
    texts of both, so texts that chains of chance links connect stay apart.

    Returns the block of each text (id, block) and the comparisons (_i, _j), `_i` <= `_j`.
    """
    homes = save(shared.groupBy("id").agg(F.min("first").alias("home")), "homes")
    parts = homes.groupBy("home").agg(F.ceil(F.count("*") / chunk).alias("parts"))
    block = F.struct("home", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
    blocks = save(homes.join(parts, "home").select("id", block.alias("block")), "blocks")
    held = shared.join(blocks, "id").select("band", "key", "block").distinct()
    held = save(held, "blocks_of_bands")
    several = held.groupBy("band", "key").count().where("count > 1").drop("count")
    held = held.join(several, ["band", "key"])
    across = held.select("band", "key", F.col("block").alias("_i")).join(
        held.select("band", "key", F.col("block").alias("_j")), ["band", "key"]
    )
    within = blocks.groupBy(F.col("block").alias("_i")).count().where("count > 1").select("_i", F.col("_i").alias("_j"))
    return blocks, save(across.where("_i < _j").select("_i", "_j").distinct().unionByName(within), "comparisons")


def _likely_members(rows: DataFrame, members: DataFrame, words: int = FILTER_WORDS, key: str = "text_key") -> DataFrame:
    """The rows whose hash `key` is one that `members` has, and a few others, by a Bloom filter of bounded size.

    Each hash sets three bits of one word.  Beyond about ten million members
    the filter lets more and more other rows through, but never loses one.
    """
    word = F.pmod(key, F.lit(words)).alias("_word")
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {k}) & 63 as int))") for k in (40, 46, 52)]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    table = members.groupBy(word).agg(F.bit_or(mask).alias("_bits"))
    found = rows.withColumn("_mask", mask).join(F.broadcast(table), word == F.col("_word"))
    return found.where(F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask")).select(rows.columns)


def jaccard_links(
    docs: DataFrame, n: int = 5, similarity: float = 0.8, rows: int = ROWS, recall: float = RECALL
) -> DataFrame:
    """Link documents of `docs` (doc_id, text) whose sets of word n-grams have this Jaccard similarity.

    Texts that share a band of MinHash values are candidates; every candidate
    pair is then compared on its full sets, block by block.  The number of bands follows from
    `rows`, the rows per band, and `recall`, the share of pairs at exactly the
    threshold to be found; nearer pairs are found more surely.

    Returns one row per input row: doc_id, n_links (other rows linked directly,
    exact copies included), class_id (the smallest doc_id that links lead to),
    kept (one row per class) and text_key (a hash of the text).  Texts are compared as they are, in words
    between white space; a text shorter than n words is one n-gram; null, empty
    and blank texts link with nothing; an empty table gives no rows.
    """
    bands = choose_bands(similarity, recall, rows)
    rowed = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        "text",
    )
    signed = save(_signatures(rowed, n, bands, rows), "signatures")
    # exact copies are one text with a count
    worded = signed.where("bands is not null")
    texts = worded.groupBy("text_key").agg(
        F.min("row").alias("id"),
        F.min_by("doc_id", "row").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("bands").alias("bands"),
    )
    texts = save(texts, "distinct_texts")
    keys = texts.select("id", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.min("id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    shared = save(shared.drop("_n"), "shared_bands")
    shared = save(keys.join(shared.withColumnRenamed("_first", "first"), ["band", "key"]), "shared_keys")
    blocks, comparisons = _blocks(shared)
    members = save(texts.drop("bands").join(blocks, "id"), "members")
    # read the texts of candidates again, one per distinct text
    firsts = docs.select(F.xxhash64("text").alias("text_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    firsts = _likely_members(firsts, members)
    same_row = (firsts["text_key"] == members["text_key"]) & firsts["doc_id"].eqNullSafe(members["doc_id"])
    full = firsts.join(members, same_row).select("id", "copies", "block", "text")
    if not worded.groupBy("text_key", "doc_id").count().where("count > 1").isEmpty():
        full = full.dropDuplicates(["id"])  # fully repeated rows of a representative count once
    sides = comparisons.select("*", F.col("_i").alias("block"), F.lit(0).alias("_side")).unionByName(
        comparisons.where("_i != _j").select("*", F.col("_j").alias("block"), F.lit(1).alias("_side"))
    )
    verified = save(_verified(full.join(sides, "block"), n, similarity), "links")

    links = verified.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.where("id != root").select("id", "root"))
    classes = classes.select(F.col("node").alias("id"), F.col("component").alias("_class"))
    facts = texts.select("text_key", "id", "copies").join(links, "id", "left").join(classes, "id", "left").select(
        "text_key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("_class", "id").alias("_class"),
    )
    facts = save(facts.where("n_links > 0"), "linked_texts")
    linked = save(signed.drop("bands").join(facts, "text_key"), "linked_rows")
    # the row with the smallest doc_id represents its class; a null id comes last
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    best = save(linked.groupBy("_class").agg(F.min(first).alias("_best")), "class_rows")
    placed = linked.join(best, "_class").select(
        "row", "n_links", F.col("_best.doc_id").alias("class_id"), (F.col("_best.row") == F.col("row")).alias("kept")
    )
    return signed.select("row", "doc_id", "text_key").join(placed, "row", "left").select(
        "doc_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
        "text_key",
    )
