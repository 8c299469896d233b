"""Exact duplicates by naming: equal texts, and only those, get the same integer name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.store import save

BLOCK_CHARS = 16_384
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: str) -> Column:
    """The text less its ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def _blocks(text: str, size: int) -> Column:
    """Fixed-size blocks of the text, the last one shorter; an empty text has one empty block."""
    last = F.greatest(F.lit(0), F.floor((F.length(text) - 1) / size).cast("int"))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col(text), i * size + 1, F.lit(size)))


def _keys(block: Column, bits: int) -> tuple[Column, Column]:
    """Two fingerprints of a block; the second serves where the first is not unique."""
    return F.shiftrightunsigned(F.xxhash64(block), 64 - bits), F.xxhash64(block, F.lit("spare"))


def _sorted_names(blocks: DataFrame, keys: list[str], name: str) -> DataFrame:
    """An integer per fingerprint, in sorted order of the blocks within each partition.

    The name is null where the smallest and the largest block differ, that is
    where a fingerprint stands for several blocks.
    """
    groups = blocks.groupBy(*keys).agg(F.min("block").alias("least"), F.max("block").alias("most"))
    ranked = groups.sortWithinPartitions("least").withColumn("name", F.monotonically_increasing_id())
    return save(ranked.select(*keys, F.when(F.col("least") == F.col("most"), F.col("name")).alias("name")), name)


def _name_blocks(texts: DataFrame, facts: DataFrame, size: int, bits: int) -> DataFrame:
    """The name of each block of each row: columns row, n (blocks of the row), i and name."""
    block = texts.select(F.explode(_blocks("_text", size)).alias("block"))
    key, spare = _keys(F.col("block"), bits)
    block = block.withColumn("key", key).withColumn("spare", spare)
    names = _sorted_names(block, ["key"], "block_names")
    found = facts.select("row", F.size("keys").alias("n"), F.posexplode("keys").alias("i", "k")).select(
        "row", "n", "i", "k.key", "k.spare"
    )
    shared = names.where("name is null").select("key")
    if shared.isEmpty():
        return found.join(names, "key").select("row", "n", "i", "name")
    more = _sorted_names(block.join(shared, "key"), ["key", "spare"], "spare_names")
    if not more.where("name is null").isEmpty():
        raise ArithmeticError("different blocks agree in both fingerprints; choose another block size")
    own = found.join(names.where("name is not null"), "key").select("row", "n", "i", (F.col("name") * 2).alias("name"))
    return own.unionByName(found.join(more, ["key", "spare"]).select("row", "n", "i", (F.col("name") * 2 + 1).alias("name")))


def _name_pairs(rows: DataFrame, level: int) -> DataFrame:
    """Names of adjacent pairs of names; a last name without a partner is paired with -1."""
    left = F.col("i") % 2 == 0
    pairs = rows.groupBy("row", "n", F.floor(F.col("i") / 2).cast("int").alias("i")).agg(
        F.max(F.when(left, F.col("name"))).alias("a"), F.coalesce(F.max(F.when(~left, F.col("name"))), F.lit(-1)).alias("b")
    )
    pairs = save(pairs, f"pairs_{level}")
    names = pairs.select("a", "b").distinct().sortWithinPartitions("a", "b")
    names = save(names.withColumn("name", F.monotonically_increasing_id()), f"pair_names_{level}")
    return save(pairs.join(names, ["a", "b"]).select("row", "n", "i", "name"), f"level_{level}")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS, fingerprint_bits: int = 64) -> DataFrame:
    """Group `docs` (doc_id, text) whose texts are equal but for ASCII white space.

    Blocks of fixed size are sorted into integer names, then adjacent pairs of
    names are named, until each text has one name; texts are equal exactly if
    their names and numbers of blocks agree.  `fingerprint_bits` shortens the
    keys by which blocks meet, for testing what happens when they collide.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256 (of the text without white space) and text_key (a hash of the
    text as it is).  The row with the longest
    original text stays, then the one with the smallest doc_id.  A null text
    equals an empty one; of fully repeated rows one is kept; an empty table
    gives no rows.
    """
    key = F.xxhash64("text").alias("text_key")
    texts = docs.select("doc_id", key, F.length("text").alias("_length"), without_white_space("text").alias("_text"))
    keys = F.transform(
        _blocks("_text", block_chars),
        lambda b: F.struct(*(k.alias(n) for k, n in zip(_keys(b, fingerprint_bits), ("key", "spare"), strict=True))),
    )
    facts = save(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_key",
            F.coalesce("_length", F.lit(0)).alias("length"),
            F.sha2("_text", 256).alias("text_sha256"),
            keys.alias("keys"),
        ),
        "texts",
    )
    rows = _name_blocks(texts, facts, block_chars, fingerprint_bits)
    longest, level = facts.agg(F.max(F.size("keys"))).first()[0] or 1, 0
    names = rows.where("n = 1").select("row", "n", "name")
    rows = rows.where("n > 1")
    while longest > 1:
        longest, level = (longest + 1) // 2, level + 1
        rows = _name_pairs(rows, level)
        names = names.unionByName(rows.where(F.col("n") <= 1 << level).select("row", "n", "name"))
        rows = rows.where(F.col("n") > 1 << level)
    named = save(facts.drop("keys").join(names, "row"), "named")
    # longest text first, then smallest doc_id (a null one last), then any of the repeated rows
    first = F.struct("length", F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("row"))
    groups = named.groupBy("n", "name").agg(
        F.count("*").alias("group_size"), F.max_by(F.struct("doc_id", "row"), first).alias("keep")
    )
    # only texts that occur more than once need the join
    groups = save(groups.where("group_size > 1"), "groups")
    return named.join(groups, ["n", "name"], "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
        "text_key",
    )
