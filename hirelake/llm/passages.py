"""Passages that repeat across documents: MinHash banding over paragraph-sized stretches of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.blocks import chunk_pairs
from hirelake.llm.jaccard_join import _likely_members
from hirelake.llm.shingles import mix, shingles, word_chunks
from hirelake.llm.store import save
from hirelake.operators.components import connected_components

MIN_WORDS = 50
PARAGRAPH_WORDS = 31
GRAM = 5
# Paragraphs are compared by shorter n-grams: one changed word costs a passage of 50 words
# a tenth of its five-word n-grams, and a paragraph of 31 words a tenth of its three-word ones.
SHORT_GRAM = 3
THIRDS = 3
# A band of more paragraphs is compared in chunks of about this many, two at a time.
CHUNK = 4096
BANDS = [f"near_{i}" for i in range(1 + THIRDS)]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) over each `width` values in a row, by doubling."""
    done, out = 1, values
    while done * 2 <= width:
        out = pick(out[:-done], out[done:])
        done *= 2
    rest = width - done
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def _chosen(grams: np.ndarray, whole_passage: np.ndarray, reach: int) -> np.ndarray:
    """Places whose n-gram hash is the smallest of some `reach` places in a row that start where `whole_passage` holds."""
    least = _sliding(grams, reach, np.minimum)
    least = np.where(whole_passage[: len(least)], least, 0)
    most = _sliding(np.concatenate([np.zeros(reach - 1, "u8"), least, np.zeros(reach - 1, "u8")]), reach, np.maximum)
    return np.flatnonzero(most == grams)


def _joined(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for several in this order."""
    key = np.zeros(len(hashes[0]), "u8")
    for values in hashes:
        key = mix(key * np.uint64(31) + values)
    return key


def _anchors(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of a chunk of at least `min_words` words, and where the anchors stand that begin and that end a paragraph."""
    reach = min_words - PARAGRAPH_WORDS + 1
    rest = PARAGRAPH_WORDS - GRAM
    # every text's n-grams, also those running into the next text, which no passage chooses
    grams, _ = shingles(words, np.array([0, len(words)]), GRAM)
    before = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    left = np.repeat(np.diff(bounds), np.diff(bounds)) - before  # words left in the text, this one included
    opening = _chosen(grams, left >= min_words, reach)
    closing = _chosen(grams, (before >= rest) & (left >= min_words - rest), reach)
    return grams, opening, closing


def _paragraphs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Paragraphs of the texts of a chunk: text, first word, hash of all words, band keys and anchor.

    A paragraph's anchor is the n-gram with the smallest hash among
    `min_words` - PARAGRAPH_WORDS + 1 places in a row.  It begins one paragraph
    and ends another.  In a stretch of `min_words` that two texts share but for
    one word, either the first places or the last are the same in both, so both
    choose the same anchor there, and its paragraph lies inside the stretch.

    A band key joins the MinHash values of stretches of eight words.  The first
    key leaves out the ends of the paragraph, each other one a third of the
    words beside the anchor: a changed word touches one third only, so one of
    these keys stays the same.
    """
    if len(words) < min_words:
        return (np.empty(0, "i8"),) * 2 + (np.empty(0, "u8"),) * (3 + THIRDS)
    grams, opening, closing = _anchors(words, bounds, min_words)
    short, _ = shingles(words, np.array([0, len(words)]), SHORT_GRAM)
    rest = PARAGRAPH_WORDS - GRAM
    at = np.concatenate([opening, closing - rest])
    anchor = grams[np.concatenate([opening, closing])]
    closes = np.repeat([False, True], [len(opening), len(closing)])
    whole = closes.astype("u8")
    for k in range(PARAGRAPH_WORDS):
        whole = whole * np.uint64(0x9E3779B97F4A7C15) + words[at + k]
    size = rest // THIRDS
    least = _sliding(mix(short), size - SHORT_GRAM + 1, np.minimum)
    # words beside the anchor: after it, or before it where it closes the paragraph
    thirds = [least[at + np.where(closes, 0, GRAM) + k * (size + 1)] for k in range(THIRDS)]
    near = _joined([least[at + SHORT_GRAM + k * size] for k in range(THIRDS)])
    sides = anchor + closes
    keys = [_joined([sides + np.uint64(2 * k), *thirds[:k], *thirds[k + 1 :]]) for k in range(THIRDS)]
    text = np.searchsorted(bounds, at, side="right") - 1
    return text, at - bounds[text], mix(whole), near, *keys, anchor


def _find_anchors(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in word_chunks(batch["text"]):
                if len(words) < min_words:
                    continue
                grams, opening, closing = _anchors(words, bounds, min_words)
                at = np.union1d(opening, closing)
                rows = batch["row"].take(pa.array(first + np.searchsorted(bounds, at, side="right") - 1))
                yield pa.RecordBatch.from_arrays([rows, pa.array(grams[at].view("i8"))], ["row", "anchor"])

    return docs.select("row", "text").mapInArrow(run, "row long, anchor long")


def _find_paragraphs(docs: DataFrame, min_words: int) -> DataFrame:
    hashes = ["whole", *BANDS, "anchor"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in word_chunks(batch["text"]):
                text, start, *found = _paragraphs(words, bounds, min_words)
                columns = {c: batch[c].take(pa.array(first + text)) for c in ("row", "doc_id", "text_key")}
                columns |= {"start": pa.array(start, pa.int32())}
                columns |= {c: pa.array(values.view("i8")) for c, values in zip(hashes, found, strict=True)}
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, "row long, doc_id long, text_key long, start int, " + ", ".join(f"{c} long" for c in hashes))


def _gram_sets(texts: DataFrame) -> DataFrame:
    """The paragraphs named in `chosen` (a list per text, with their starts and bands) and their n-grams: id, bands and grams."""
    width = PARAGRAPH_WORDS - SHORT_GRAM + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in word_chunks(batch["text"]):
                chosen = batch["chosen"].slice(first, len(bounds) - 1)
                text = np.repeat(np.arange(len(chosen)), pc.list_value_length(chosen).to_numpy())
                start, *kept = (pc.struct_field(chosen.flatten(), name) for name in ("start", "id", "bands"))
                short, _ = shingles(words, np.array([0, len(words)]), SHORT_GRAM)
                grams = short[(bounds[text] + start.to_numpy())[:, None] + np.arange(width)] >> np.uint64(32)
                edges = pa.array(np.arange(len(text) + 1) * width, pa.int32())
                grams = pa.ListArray.from_arrays(edges, pa.array(grams.ravel().astype("u4").view("i4")))
                yield pa.RecordBatch.from_arrays([*kept, grams], ["id", "bands", "grams"])

    return texts.select("text", "chosen").mapInArrow(run, "id long, bands array<long>, grams array<int>")


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest place that each place reaches, once places `a` are linked with places `b`, too."""
    while len(a):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _links_in_bands(members: DataFrame, similarity: float) -> DataFrame:
    """Compare the paragraphs of each band, many bands at a time: per linked one, its id and the smallest id it reaches.

    Two that are already connected through others of the band need no comparison.
    """
    width = PARAGRAPH_WORDS - SHORT_GRAM + 1

    def linked(table: pa.Table) -> pa.RecordBatch:
        near, ids = table["near"].to_numpy(), table["id"].to_numpy()
        grams = np.sort(table["grams"].combine_chunks().flatten().to_numpy().reshape(-1, width), axis=1)
        new = np.column_stack([np.ones(len(grams), bool), grams[:, 1:] != grams[:, :-1]])
        sizes = new.sum(axis=1)
        # an n-gram that only one of two sets has changes at most one bit, so many different bits rule a pair out
        bits = np.bitwise_xor.reduce(np.where(new, np.uint64(1) << (grams & 63).astype("u8"), np.uint64(0)), axis=1)
        most = (1 - similarity) / (1 + similarity)
        root = np.arange(len(ids))
        apart = 0
        # until the neighbours in every band are connected, or no band is longer
        while ((near[1:] == near[:-1]) & (root[1:] != root[:-1])).any():
            apart += 1
            same = near[apart:] == near[:-apart]
            if not same.any():
                break
            a = np.flatnonzero(same & (root[apart:] != root[:-apart]))
            a = a[np.bitwise_count(bits[a] ^ bits[a + apart]) <= most * (sizes[a] + sizes[a + apart]) + 1e-3]
            b = a + apart
            left, right, found = grams[a], grams[b], np.zeros((len(a), width), bool)
            for k in range(width):
                found |= left == right[:, k : k + 1]
            common = (found & new[a]).sum(axis=1)
            alike = common >= similarity * (sizes[a] + sizes[b] - common) - 1e-6
            root = _join_roots(root, a[alike], b[alike])
        moved = root != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["id", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            near = batch["near"].to_numpy()
            last = int(np.searchsorted(near, near[-1])) if len(near) else 0
            if last:  # the last band may go on in the next batch
                yield linked(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield linked(pa.Table.from_batches(held))

    return members.repartition("near").sortWithinPartitions("near", "id").mapInArrow(run, "id long, first long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = 0.8) -> DataFrame:
    """Passages of `docs` (doc_id, text) that also stand in another document.

    Each text is cut into overlapping paragraphs of 31 words at places that
    its own words choose.  Paragraphs with equal MinHash values in one of four
    bands meet; equal ones are copies, all others that meet are compared with
    each other by exact Jaccard similarity of their three-word n-grams.  Linked
    paragraphs form components, of which the first document's stays, and
    neighbouring paragraphs are joined into passages.

    Returns one row per passage: doc_id, start (words before it), n_words,
    kept (False: may be removed) and keep_id (the document where it stays).
    Words in both a kept passage and a removable one stand in an earlier
    document, too, so removing all that is not kept loses no text.
    Every shared stretch of `min_words` words is found, up to its outermost
    paragraphs, also if one of its words was replaced; with a word inserted or
    left out, 99 of 100 are.  Documents without repeated passages have no row.  Null, empty
    and shorter texts have no passages; rows that repeat a doc_id and text are
    copies of each other.
    """
    keyed = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        "text",
    )
    # only paragraphs whose anchor stands in another text, too, can have a counterpart
    anchors = _find_anchors(keyed, min_words).groupBy("anchor").agg(F.min("row").alias("a"), F.max("row").alias("b"))
    anchors = save(anchors.where("a < b").select("anchor"), "shared_anchors")
    units = _likely_members(_find_paragraphs(keyed, min_words), anchors, key="anchor").drop("anchor")
    units = save(units.withColumn("id", F.monotonically_increasing_id()), "paragraphs")

    # equal paragraphs need no further check, so one of each is compared with the others that it meets
    distinct = units.groupBy("whole").agg(F.min("id").alias("id"), *(F.min(key).alias(key) for key in BANDS))
    keys = save(distinct.select("id", F.explode(F.array(*BANDS)).alias("near")), "band_keys")
    # bands of the same paragraphs count once; exclusive ors of two hashes tell them apart
    place = F.xxhash64("id")
    members = [F.bit_xor(place).alias("a"), F.bit_xor(F.xxhash64(place)).alias("b")]
    sizes = keys.groupBy("near").agg(F.count("*").alias("_rows"), *members).where("_rows > 1")
    sizes = save(sizes.groupBy("_rows", "a", "b").agg(F.min("near").alias("near")).drop("a", "b"), "band_sizes")
    met = chunk_pairs(_likely_members(keys, sizes, key="near"), sizes, ["near"], "id", CHUNK)
    firsts = met.groupBy("id").agg(F.collect_list(F.xxhash64("near", "_i", "_j")).alias("bands"))
    firsts = save(firsts, "first_paragraphs")
    places = _likely_members(units.drop("row", *BANDS).withColumn("place", place), firsts.withColumn("place", place), key="place")
    places = save(places.drop("place").join(firsts, "id"), "places")
    key = F.xxhash64("doc_id", "text_key").alias("key")
    chosen = places.groupBy(key).agg(F.collect_list(F.struct("start", "id", "bands")).alias("chosen"))
    texts = keyed.drop("row")
    if not units.groupBy("doc_id", "text_key").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a < b").isEmpty():
        texts = texts.dropDuplicates(["doc_id", "text_key"])
    # a fixed number of partitions is not merged into fewer, whose texts would fill the memory of a task
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = save(_gram_sets(texts.select(key, "text").repartition(parts, "key").join(chosen, "key")), "gram_sets")
    members = sets.select("id", "grams", F.explode("bands").alias("near"))
    linked = connected_components(_links_in_bands(members, similarity))
    linked = linked.join(places.select(F.col("id").alias("node"), "whole"), "node").select("whole", "component")

    own = units.join(linked, "whole", "left")
    own = save(own.select("row", "doc_id", "start", F.coalesce("component", "whole").alias("class")), "classes")
    home = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    classes = own.groupBy("class").agg(F.min(home).alias("home"), F.min("row").alias("a"), F.max("row").alias("b"))
    classes = save(classes.where("a < b").select("class", "home"), "repeated_classes")
    found = own.join(classes, "class").select(
        "row", "doc_id", "start", (F.col("home.row") == F.col("row")).alias("kept"), F.col("home.doc_id").alias("keep_id")
    )
    in_text = Window.partitionBy("row", "kept").orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("start").over(in_text) + PARAGRAPH_WORDS, F.lit(True))
    joined = found.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(in_text))
    return joined.groupBy("row", "kept", "passage").agg(
        F.first("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        (F.max("start") + PARAGRAPH_WORDS - F.min("start")).alias("n_words"),
        F.min("keep_id").alias("keep_id"),
    ).select("doc_id", F.col("start").cast("long"), F.col("n_words").cast("long"), "kept", "keep_id")
