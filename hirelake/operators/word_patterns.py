"""Word combinations that recur in job titles, to name role families."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.similarity import title_words
from hirelake.session import state_root


def title_word_patterns(clean: DataFrame, min_share: str | float = "0.02") -> DataFrame:
    """Sets of title words that at least `min_share` of the titled postings contain, less those a larger set explains.

    A set is left out when a larger one stands in exactly the same postings.
    Returns words (in binary order, joined by spaces), word_count and postings.

    Frequent sets are mined by parallel FP-growth.  One word more can only keep or
    lower a set's count, so a set needs comparing with the sets one word larger only.
    """
    share, scale = Decimal(str(min_share)).as_integer_ratio()
    if not 0 < share <= scale:
        raise ValueError("min_share must be above 0 and at most 1")
    state_root(clean.sparkSession)
    titles = clean.where(F.col("title").isNotNull()).select(title_words(F.col("title")).alias("items")).checkpoint()
    total = titles.count()
    if not total:
        return clean.sparkSession.createDataFrame([], "words string, word_count int, postings long")
    least = -(-total * share // scale)
    # a little less than the exact share, which a rounded product could miss by one
    mined = FPGrowth(minSupport=(least - 0.5) / total).fit(titles).freqItemsets
    sets = mined.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"), F.col("freq").alias("postings")).checkpoint()
    smaller = sets.select(F.explode("items").alias("left_out"), "items", "postings").select(
        F.array_remove("items", F.col("left_out")).alias("items"), "postings"
    )
    return sets.join(smaller, ["items", "postings"], "left_anti").select(
        F.array_join("items", " ").alias("words"), F.size("items").alias("word_count"), "postings"
    )
