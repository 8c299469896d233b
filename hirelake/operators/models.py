"""Learned fill-ins: department from title, and expected days to fill.

The department model is a Spark ML naive Bayes pipeline: Spark aggregates the
per-class word counts, and only the fitted table (classes x hashed words, a
fixed size) reaches the driver.  The fill-time model is an additive model of
shrunken group means fitted with plain aggregations and joins, a handful of
passes over the data however large it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.sizing import broadcast_if_bounded
from hirelake.schema import CANONICAL_DEPARTMENTS
from hirelake.session import state_root

# Width of the hashed word features of titles.
TITLE_FEATURES = 1 << 14
_WORDS = r"[\p{L}\p{N}]+"


def _title_tokens(input_col: str = "title", output_col: str = "words") -> RegexTokenizer:
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=_WORDS, gaps=False, toLowercase=True)


def department_from_title(clean: DataFrame, departments=CANONICAL_DEPARTMENTS) -> DataFrame:
    """A canonical department for every distinct non-NULL title.

    Titles seen with canonical departments take their most frequent one (ties
    to the alphabetically first); every other title is classified by a
    multinomial naive Bayes model over its words, trained on all labelled rows.
    The result is deterministic for a given input; with no labelled row at
    all, every title gets the first canonical department.
    """
    state_root(clean.sparkSession)
    # one row per title and department; the postings are read for it once
    seen = (
        clean.where(F.col("title").isNotNull())
        .groupBy("title", "department")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    labelled = seen.where(F.col("department").isin(list(departments)))
    label_index = F.array_position(F.array(*[F.lit(d) for d in departments]), F.col("department")) - 1
    training = labelled.select("title", label_index.cast("double").alias("label"), F.col("n").cast("double").alias("n"))
    pipeline = Pipeline(
        stages=[
            _title_tokens(),
            HashingTF(inputCol="words", outputCol="features", numFeatures=TITLE_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", weightCol="n", smoothing=1.0, modelType="multinomial"),
        ]
    )
    titles = seen.select("title").distinct()
    if training.isEmpty():
        # nothing to learn from: every title gets the first canonical department
        return titles.select("title", F.lit(departments[0]).alias("predicted_department"))
    model = pipeline.fit(training)

    best = Window.partitionBy("title").orderBy(F.desc("n"), F.asc("department"))
    majority = (
        labelled.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") == 1)
        .select("title", F.col("department").alias("seen_department"))
    )
    predicted = model.transform(titles).select(
        "title",
        F.element_at(F.array(*[F.lit(d) for d in departments]), F.col("prediction").cast("int") + 1).alias("model_department"),
    )
    return predicted.join(majority, "title", "left").select(
        "title", F.coalesce("seen_department", "model_department").alias("predicted_department")
    )


# Category used for a missing department, location, company or title.
MISSING_CATEGORY = "(missing)"
# Factors of the fill-time model, fitted in this order.
FILL_TIME_FACTORS = ["department", "location", "company_name", "title_key"]
# Prior strength: a level seen n times keeps n / (n + PRIOR_ROWS) of its raw effect.
PRIOR_ROWS = 20.0


def _factor_columns(frame: DataFrame) -> DataFrame:
    missing = F.lit(MISSING_CATEGORY)
    return frame.select(
        "*",
        F.coalesce(F.col("department"), missing).alias("f_department"),
        F.coalesce(F.col("location"), missing).alias("f_location"),
        F.coalesce(F.col("company_name"), missing).alias("f_company_name"),
        F.coalesce(F.lower(F.col("title")), missing).alias("f_title_key"),
    )


@dataclass
class FillTimeModel:
    """Additive model of days to fill: overall mean plus one shrunken effect
    per level of each factor (department, location, company, title)."""

    mean: float
    effects: dict[str, DataFrame]

    def predict(self, rows: DataFrame) -> DataFrame:
        """`rows` plus `predicted_days_to_fill` (never below 0); unseen levels add 0."""
        out = _factor_columns(rows).withColumn("_pred", F.lit(self.mean))
        for factor in FILL_TIME_FACTORS:
            effect = self.effects[factor].withColumnRenamed("effect", "_effect")
            out = out.join(effect, f"f_{factor}", "left").withColumn(
                "_pred", F.col("_pred") + F.coalesce(F.col("_effect"), F.lit(0.0))
            ).drop("_effect")
        return out.select(*rows.columns, F.greatest(F.col("_pred"), F.lit(0.0)).alias("predicted_days_to_fill"))


def fit_time_to_fill(closed: DataFrame, prior_rows: float = PRIOR_ROWS) -> FillTimeModel:
    """Fit the additive model by one backfitting pass: each factor's levels take
    the shrunken mean of what the earlier factors left unexplained.

    The postings are read once and summed up per combination of factors, so a
    department or company with a large share of all rows is combined before
    any shuffle.  Effect tables have one row per level; those of a checked
    size are broadcast.
    """
    state_root(closed.sparkSession)
    keys = [f"f_{f}" for f in FILL_TIME_FACTORS]
    cells = (
        _factor_columns(closed)
        .groupBy(*keys)
        .agg(F.sum("days_to_fill").cast("double").alias("total"), F.count("days_to_fill").alias("n"))
        .checkpoint()
    )
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    # `total` becomes the sum of what is left to explain
    residual = cells.withColumn("total", F.col("total") - F.col("n") * F.lit(mean))
    effects: dict[str, DataFrame] = {}
    for key, factor in zip(keys, FILL_TIME_FACTORS, strict=True):
        effect = residual.groupBy(key).agg((F.sum("total") / (F.sum("n") + F.lit(prior_rows))).alias("effect")).checkpoint()
        effects[factor] = broadcast_if_bounded(effect, effect.count())
        residual = residual.join(effects[factor], key).withColumn("total", F.col("total") - F.col("n") * F.col("effect"))
        residual = residual.drop("effect")
    return FillTimeModel(float(mean), effects)


def predict_days_to_fill(model: FillTimeModel, rows: DataFrame) -> DataFrame:
    """`rows` plus `predicted_days_to_fill` (never below 0)."""
    return model.predict(rows)


def closed_postings(clean: DataFrame) -> DataFrame:
    """Clean postings with both dates, closed on or after opening, with days_to_fill."""
    return clean.where(
        F.col("open_date").isNotNull() & F.col("close_date").isNotNull() & (F.col("close_date") >= F.col("open_date"))
    ).withColumn("days_to_fill", F.datediff("close_date", "open_date"))


def time_to_fill_forecast(clean: DataFrame, archive: DataFrame) -> DataFrame:
    """Expected days to fill and close date for every never-closed posting of `clean`.

    Learns from the closed postings of `archive` (clean rows, too).  A posting
    without an open date gets its expected days but no close date; with no
    closed posting to learn from, every forecast is 0 days.
    """
    model = fit_time_to_fill(closed_postings(archive))
    scored = predict_days_to_fill(model, clean.where(F.col("close_date").isNull()).drop("close_date"))
    days = F.round("predicted_days_to_fill").cast("int")
    return scored.withColumn("predicted_close_date", F.date_add("open_date", days))
