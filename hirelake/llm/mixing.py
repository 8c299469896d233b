"""Mix sources to target weights by dependent rounding of copy counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.store import save, with_positions
from hirelake.operators.sizing import broadcast_if_bounded

MAX_COPIES = 3
FAN_IN = 64
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str) -> Column:
    """Words separated by ASCII white space; a null text has none."""
    # runs of other characters become one character each, then only those are left
    marks = F.regexp_replace(F.regexp_replace(text, WORD, "x"), r"[\x20\x09-\x0D]+", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target size of each source of `sizes` (source, source_size).

    Sources in order of code points, null last, weigh 1, 2, 3, 1, ... and share
    the total size; a target stops at `max_copies` times its source's size, and
    what is left over is shared again by weight until no target is above.
    The table has one row per source, so its windows may be unpartitioned.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn(
        "cap", (F.col("source_size") * max_copies).cast("double")
    )
    # sources reach their caps in order of cap / weight; the rest share what is left
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    shared = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    shares = weighed.withColumn("share", shared)
    free = F.col("share") <= F.col("cap") / F.col("weight")
    level = F.min(F.when(free, F.struct(F.col("cap") / F.col("weight"), F.col("share").alias("share")))).over(everything)["share"]
    return shares.select(
        *sizes.columns, F.coalesce(F.least("cap", F.col("weight") * level), F.col("cap")).alias("target")
    )


# Folds documents into decided ones and one that may still be open.  The carried
# document c and the next one x exchange words until one of them has a whole
# number of copies.  If `up` words can move to c and `down` words from it, c gains
# with probability down / (up + down), so the expected copies of both stay the same.
_FOLD = """
aggregate(
  slice(docs, 2, size(docs)),
  named_struct('c', docs[0], 'done', filter(docs, d -> false)),
  (acc, x) -> named_struct(
    'c', if({settled_c}, x, if({c_first}, {x_after}, {c_after})),
    'done', concat(acc.done, array(if({settled_c}, acc.c, if({c_first}, {c_whole}, {x_whole}))))
  )
)
"""


def _draw(seed: int | str, *positions: str) -> str:
    """A number from 0 to 1 (less than 1) that depends on the positions and the seed only."""
    return f"(pmod(xxhash64({', '.join(positions)}, {seed}), 1000000007) / 1000000007D)"


def _fold(seed: int | str) -> Column:
    """Fold the column `docs`; `seed` is a number or names a column."""
    c, x = "acc.c", "x"
    up = f"least((1 - {c}.p) * {c}.size, {x}.p * {x}.size)"  # words that can move from x to c
    down = f"least({c}.p * {c}.size, (1 - {x}.p) * {x}.size)"  # and from c to x
    rise = f"({_draw(seed, f'{c}.position', f'{x}.position')} * ({up} + {down}) < {down})"

    def doc(d: str, p: str) -> str:
        return f"named_struct('position', {d}.position, 'doc_id', {d}.doc_id, 'text_key', {d}.text_key, 'size', {d}.size, 'p', cast({p} as double))"

    # which of the two becomes whole, for either direction
    c_first = f"if({rise}, (1 - {c}.p) * {c}.size <= {x}.p * {x}.size, {c}.p * {c}.size <= (1 - {x}.p) * {x}.size)"
    return F.expr(
        _FOLD.format(
            settled_c=f"{c}.p <= 0 or {c}.p >= 1",
            c_first=c_first,
            c_whole=doc(c, f"if({rise}, 1, 0)"),
            x_whole=doc(x, f"if({rise}, 0, 1)"),
            x_after=doc(x, f"greatest(0, least(1, {x}.p + if({rise}, -{up}, {down}) / {x}.size))"),
            c_after=doc(c, f"greatest(0, least(1, {c}.p + if({rise}, {up}, -{down}) / {c}.size))"),
        )
    )


def _round_together(level: DataFrame, seed: int, fan_in: int, name: str) -> tuple[DataFrame, DataFrame]:
    """Round the fractions `d.p` of `level` (source, position, d) in a reduction tree.

    Returns the decided documents and, per source, the one left open (both source and d).
    """
    step, done = 0, None
    level = level.select("source", F.floor(F.col("position") / fan_in).alias("g"), "d")
    while True:
        step += 1
        groups = level.groupBy("source", "g").agg(F.sort_array(F.collect_list("d")).alias("docs"))  # at most fan_in each
        folded = save(groups.select("source", "g", _fold(seed).alias("f")), f"{name}_{step}")
        decided = folded.select("source", F.explode("f.done").alias("d"))
        done = decided if done is None else done.unionByName(decided)
        if folded.groupBy("source").count().where("count > 1").isEmpty():
            return done, folded.select("source", F.col("f.c").alias("d"))
        level = folded.select("source", F.floor(F.col("g") / fan_in).alias("g"), F.col("f.c").alias("d"))


def mix_sources(docs: DataFrame, max_copies: int = MAX_COPIES, seed: int = 17, fan_in: int = FAN_IN) -> DataFrame:
    """How often the mix takes each row of `docs` (doc_id, text, source).

    Every document gets the whole part of its source's copy rate (target over
    size).  The fractions are rounded together: in groups of `fan_in` documents
    of like size, pairs exchange words until one has a whole count; the one
    document left open in each group goes on to the next level of a reduction
    tree, and the last of a source is drawn by its fraction.

    Documents longer than their source's average are settled first, and the
    shorter ones make up for what the draw of the last long one added or took.
    So a source misses its target by less than one document of average length,
    unless a single text outweighs what its short ones can make up for, and over
    all seeds each document is taken as often as its source's rate says.

    Returns doc_id, size (words), source_size, target, copies (0 to
    `max_copies`) and text_key (a hash of the text), one row per input row; equal input gives equal output.
    Documents without words are never taken; null is a source of its own; an
    empty table gives no rows.
    """
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source", n_words("text").alias("size"))
    placed = save(with_positions(sizes, ["source", F.desc("size"), "doc_id"], "sizes"), "positions")
    average = F.avg(F.nullif("size", F.lit(0))).alias("average")
    targets = placed.groupBy("source").agg(F.sum("size").alias("source_size"), average)
    targets = save(source_targets(targets, max_copies), "targets")
    n_sources = targets.count()
    rates = targets.withColumn("rate", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))

    def rated(rows: DataFrame, rates: DataFrame) -> DataFrame:
        rates = broadcast_if_bounded(rates.withColumnRenamed("source", "_source"), n_sources)
        return rows.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    whole = F.floor(F.col("rate") + 1e-9)
    fraction = F.greatest(F.lit(0.0), F.col("rate") - whole)
    member = F.struct("position", "doc_id", "text_key", "size", fraction.alias("p"))
    is_long = F.col("size") > F.col("average")

    def taken(done: DataFrame, last: DataFrame, rates: DataFrame) -> DataFrame:
        extra = F.when(F.col("d.p") >= 0.5, 1).otherwise(0)
        return rated(done.unionByName(last), rates).select("d.*", "source_size", "target", (whole + extra).cast("int").alias("copies"))

    drawn = F.col("d").withField("p", F.expr(f"if({_draw(seed, 'd.position')} < d.p, 1D, 0D)"))
    worded = rated(placed.where("size > 0"), rates)
    done, last = _round_together(worded.where(is_long).select("source", "position", member.alias("d")), seed, fan_in, "long")
    settled = save(last.select("source", drawn.alias("d"), F.col("d.p").alias("p")), "last_long")
    long = taken(done, settled.select("source", "d"), rates)

    # The short documents' rate moves by what the draw changed.  Where they are too few to
    # make up for either outcome, both are made up for in part, so the expected rate stays.
    short = save(worded.where(~is_long).groupBy("source").agg(F.sum("size").alias("short_size")), "short_sizes")
    moved = rates.join(settled.select(F.col("source").alias("_s"), "d", "p"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    moved = moved.join(short.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    up = F.col("p") * F.col("d.size") / F.col("short_size")  # the rate's rise if the long document is left out
    down = (1 - F.col("p")) * F.col("d.size") / F.col("short_size")  # and its fall if it is taken
    part = F.least(F.lit(1.0), F.col("rate") / F.nullif(down, F.lit(0.0)), (max_copies - F.col("rate")) / F.nullif(up, F.lit(0.0)))
    shift = F.when((F.col("p") > 0) & (F.col("p") < 1), part * F.when(F.col("d.p") == 1, -down).otherwise(up))
    moved = save(moved.select("source", "source_size", "average", "target", (F.col("rate") + F.coalesce(shift, F.lit(0.0))).alias("rate")), "short_rates")
    rest = rated(placed.where("size > 0"), moved).where(~is_long)
    done, last = _round_together(rest.select("source", "position", member.alias("d")), seed, fan_in, "short")
    columns = ["doc_id", "size", "source_size", "target", "copies", "text_key"]
    blank = rated(placed.where("size = 0"), rates).withColumn("copies", F.lit(0))
    short_taken = taken(done, last.select("source", drawn.alias("d")), moved)
    return long.select(columns).unionByName(short_taken.select(columns)).unionByName(blank.select(columns))
