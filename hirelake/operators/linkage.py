"""Job ids that probably stand for one role, with match weights learned from the data.

Two jobs with the same title words, first opened at most a month apart, are a
candidate pair.  How often each attribute agrees among true matches and among
other pairs is fitted by expectation maximisation (Fellegi and Sunter's model of
record linkage), which only needs to know how many pairs show each pattern of
agreement.  Those counts come from groups of jobs with equal values, so no pair
is built for them; pairs are only built where their pattern speaks for a match.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.similarity import title_words
from hirelake.session import state_root

ATTRIBUTES = ["company_name", "department", "location", "internal_job_id"]
COMPARISONS = [*ATTRIBUTES, "opened_close"]
WINDOW_DAYS, CLOSE_DAYS = 30, 7

_SETS = range(1 << len(ATTRIBUTES))  # sets of attributes, as bits
_AGREES, _DIFFERS, _MISSING = 1, 0, -1


def linkage_records(jobs: DataFrame) -> DataFrame:
    """The jobs that can have candidates: their day, which attributes are present, and hashes of words and attributes.

    Values are only compared for equality, so 64-bit hashes stand for them in all shuffles.
    """
    words = F.array_join(F.array_sort(title_words(F.col("title"))), " ")
    present = sum((F.col(a).isNotNull().cast("int") * (1 << i) for i, a in enumerate(ATTRIBUTES)), F.lit(0))
    hashes = [F.when(F.col(a).isNotNull(), F.xxhash64(a)).alias(a) for a in ATTRIBUTES]
    rows = jobs.where((words != "") & F.col("first_opened").isNotNull())
    records = rows.select("job_id", F.xxhash64(words).alias("words"), F.unix_date("first_opened").alias("day"), *hashes, present.alias("present"))
    # most requisitions stand for one job, which then agrees with no other on it
    requisition = Window.partitionBy("words", F.coalesce("internal_job_id", F.xxhash64("job_id")))
    alone = F.col("internal_job_id").isNotNull() & (F.count(F.lit(1)).over(requisition) == 1)
    return records.withColumn("agreeable", F.col("present") - F.when(alone, 1 << ATTRIBUTES.index("internal_job_id")).otherwise(0))


def _keyed(records: DataFrame, sets: list[int]) -> DataFrame:
    """Each record once per set of attributes that it can agree on, with a key of its words and their values."""
    chosen = records.withColumn("set", F.explode(F.array(*[F.lit(s).cast("byte") for s in sets])))
    chosen = chosen.where(F.col("set").bitwiseAND(F.col("agreeable")) == F.col("set"))
    values = [F.when(F.col("set").bitwiseAND(1 << i) != 0, F.col(a)) for i, a in enumerate(ATTRIBUTES)]
    return chosen.withColumn("key", F.xxhash64("words", *values))


def pattern_counts(records: DataFrame) -> dict[tuple[int, ...], int]:
    """How many candidate pairs show each pattern: agrees (1), differs (0) or missing (-1) per comparison.

    Jobs are counted by day within equal values of every set of attributes, and
    days are paired instead of jobs, each with the month that follows it.  A title
    carried by a large share of all jobs thus gives at most a month of neighbours
    for each of its days.  Pairs that agree on exactly a set follow from those that
    agree on at least its supersets.
    """
    rows = _keyed(records, list(_SETS)).select("set", "key", "day", F.col("present").cast("byte").alias("present"))
    groups = rows.repartition("set", "key").groupBy(*rows.columns)  # one shuffle for the counts and for the months
    month = Window.partitionBy("set", "key").orderBy("day").rangeBetween(0, WINDOW_DAYS)
    days = groups.agg(F.count(F.lit(1)).alias("jobs")).withColumn("b", F.collect_list(F.struct("day", "present", "jobs")).over(month))
    pairs = days.where((F.size("b") > 1) | (F.col("jobs") > 1)).withColumn("b", F.explode("b"))
    order_a, order_b = F.struct("day", "present"), F.struct("b.day", "b.present")
    within = (F.col("jobs") * (F.col("jobs") - 1) / 2).cast("long")
    number = F.when(order_a == order_b, within).otherwise(F.col("jobs") * F.col("b.jobs"))
    close = (F.col("b.day") - F.col("day") <= CLOSE_DAYS).alias("close")
    comparable = F.col("present").bitwiseAND(F.col("b.present")).alias("comparable")
    pairs = pairs.where(order_a <= order_b)
    at_least = defaultdict(int)
    # a few thousand rows at most: sets, presence and closeness
    for r in pairs.groupBy("set", comparable, close).agg(F.sum(number).alias("pairs")).collect():
        at_least[r["comparable"], r["close"], r["set"]] = r["pairs"]
    counts = {}
    for comparable, close, agreeing in product(_SETS, (False, True), _SETS):
        if agreeing & ~comparable:
            continue
        wider = (s for s in _SETS if s & agreeing == agreeing and not s & ~comparable)
        number = sum((-1) ** (s ^ agreeing).bit_count() * at_least[comparable, close, s] for s in wider)
        if number:
            counts[_pattern(comparable, agreeing, close)] = number
    return counts


def _pattern(comparable: int, agreeing: int, close: bool) -> tuple[int, ...]:
    states = [(_AGREES if agreeing >> i & 1 else _DIFFERS) if comparable >> i & 1 else _MISSING for i in range(len(ATTRIBUTES))]
    return (*states, _AGREES if close else _DIFFERS)


@dataclass
class LinkageModel:
    """The share of matches among candidates, and how often each comparison agrees in either class."""

    share: float
    matches: np.ndarray
    others: np.ndarray

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        """The chance of a match, for rows of comparison results."""

        def likelihood(chances: np.ndarray) -> np.ndarray:
            return np.where(patterns == _AGREES, chances, np.where(patterns == _DIFFERS, 1 - chances, 1.0)).prod(axis=1)

        match, other = self.share * likelihood(self.matches), (1 - self.share) * likelihood(self.others)
        return np.divide(match, match + other, out=np.zeros(len(patterns)), where=match + other > 0)


def fit_linkage(counts: dict[tuple[int, ...], int], tolerance: float = 1e-9) -> LinkageModel:
    """Fit to the number of pairs per pattern, until no chance moves by more than `tolerance`.

    A comparison that no pair allows keeps its first guess.
    """
    size = len(COMPARISONS)
    model = LinkageModel(0.1, np.full(size, 0.9), np.full(size, 0.1))
    if not counts:
        return model
    patterns, weights = np.array(list(counts)), np.array(list(counts.values()), float)

    def agreement(weight: np.ndarray, before: np.ndarray) -> np.ndarray:
        compared = weight @ (patterns != _MISSING)
        return np.divide(weight @ (patterns == _AGREES), compared, out=before.copy(), where=compared > 0)

    while True:
        match = weights * model.probability(patterns)
        new = LinkageModel(
            match.sum() / weights.sum(), agreement(match, model.matches), agreement(weights - match, model.others)
        )
        moved = max(abs(new.share - model.share), *np.abs(new.matches - model.matches), *np.abs(new.others - model.others))
        model = new
        if moved <= tolerance:
            return model


def model_table(spark, model: LinkageModel) -> DataFrame:
    """The fitted chances for review: one row per comparison, and one for the share of matches."""
    rows = [(c, float(m), float(o)) for c, m, o in zip(COMPARISONS, model.matches, model.others)]
    rows.append(("all candidates", float(model.share), float(1 - model.share)))
    return spark.createDataFrame(rows, "comparison string, among_matches double, among_others double")


def probable_matches(records: DataFrame, model: LinkageModel, least: float = 0.5) -> DataFrame:
    """Candidate pairs whose chance of being a match is at least `least`.

    Pairs are joined on attributes that every such pattern needs to agree on,
    not on the title alone.  A pair that meets on several sets is kept in the first.
    """
    all_patterns = [_pattern(c, a, close) for c, a, close in product(_SETS, _SETS, (False, True)) if not a & ~c]
    chances = dict(zip(all_patterns, model.probability(np.array(all_patterns)).tolist()))
    needed = {sum(1 << i for i in range(len(ATTRIBUTES)) if p[i] == _AGREES) for p, chance in chances.items() if chance >= least}
    minimal = sorted(s for s in needed if not any(o != s and o & s == o for o in needed))
    if not minimal:
        return records.sparkSession.createDataFrame([], "job_id_a long, job_id_b long, match_probability double")
    rows = _keyed(records, minimal).select("set", "key", "words", "job_id", "day", *ATTRIBUTES)
    # two days at most a month apart lie in one bucket or in neighbouring ones: the earlier job goes to both
    bucket = F.floor(F.col("day") / WINDOW_DAYS).cast("int")
    a = rows.select("set", "key", F.explode(F.array(bucket, bucket + 1)).alias("bucket"), *[F.col(c).alias(f"a_{c}") for c in rows.columns[2:]])
    b = rows.select("set", "key", bucket.alias("bucket"), *[F.col(c).alias(f"b_{c}") for c in rows.columns[2:]])
    earlier = F.struct("a_day", "a_job_id") < F.struct("b_day", "b_job_id")
    near = (F.col("b_day") - F.col("a_day") <= WINDOW_DAYS) & (F.col("a_words") == F.col("b_words"))
    pairs = a.join(b, ["set", "key", "bucket"]).where(earlier & near & (F.col("a_job_id") != F.col("b_job_id")))
    agrees = [F.col(f"a_{a}") == F.col(f"b_{a}") for a in ATTRIBUTES]
    agreeing = sum((F.coalesce(e, F.lit(False)).cast("int") * (1 << i) for i, e in enumerate(agrees)), F.lit(0))
    comparable = sum((e.isNotNull().cast("int") * (1 << i) for i, e in enumerate(agrees)), F.lit(0))
    close = (F.abs(F.col("a_day") - F.col("b_day")) <= CLOSE_DAYS).cast("int")
    first = F.coalesce(*[F.when(F.col("agreeing").bitwiseAND(s) == s, F.lit(s)) for s in minimal])
    width = len(_SETS)
    table = [chances.get(_pattern(c, a, close), 0.0) if not a & ~c else 0.0 for c, a, close in product(_SETS, _SETS, (False, True))]
    place = (F.col("comparable") * width + F.col("agreeing")) * 2 + F.col("close")
    return (
        pairs.select("set", "a_job_id", "b_job_id", agreeing.alias("agreeing"), comparable.alias("comparable"), close.alias("close"))
        .where(F.col("set") == first)
        .select(
            F.least("a_job_id", "b_job_id").alias("job_id_a"),
            F.greatest("a_job_id", "b_job_id").alias("job_id_b"),
            F.get(F.array(*[F.lit(v) for v in table]), place).alias("match_probability"),
        )
        .where(F.col("match_probability") >= least)
    )


def link_job_records(jobs: DataFrame) -> tuple[DataFrame, LinkageModel]:
    """Probable matches among `jobs` (rows of `job_master_records`), and the model that found them."""
    state_root(jobs.sparkSession)
    records = linkage_records(jobs).checkpoint()  # read for the counts and for the pairs
    model = fit_linkage(pattern_counts(records))
    return probable_matches(records, model), model
