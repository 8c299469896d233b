"""When each company's hiring changed pace: its monthly openings cut into steady stretches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def steady_stretches(openings: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series of counts into stretches (first, after last) of least total cost.

    A stretch of L months with S openings costs 2 ln N - 2 S ln(S / L): twice the
    surprise of its counts at a steady rate, less what no cut can change, and a
    price for each cut that grows with the length N of the series.  Ties go to fewer
    stretches, then to earlier cuts.  Dynamic programming from the last month
    back: the best cut of what follows does not depend on how it was reached.
    """
    n = len(openings)
    sums = np.concatenate([[0.0], np.cumsum(openings)])
    price = 2 * np.log(n)
    cost, stretches, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        opened = sums[ends] - sums[start]
        rate = np.where(opened > 0, opened / (ends - start), 1.0)
        total = price - 2 * opened * np.log(rate) + cost[ends]
        # sums of logarithms that should be equal differ in their last digits
        equal = np.flatnonzero(total <= total.min() + 1e-9 * (1 + np.abs(total).max()))
        best = equal[np.argmin(stretches[ends[equal]])]
        cost[start], following[start] = total[best], ends[best]
        stretches[start] = 1 + stretches[ends[best]]
    cuts, at = [], 0
    while at < n:
        cuts.append((at, int(following[at])))
        at = cuts[-1][1]
    return cuts


def _company_stretches(months: pd.DataFrame) -> pd.DataFrame:
    numbers = months["month"].to_numpy()
    first = numbers.min()
    openings = np.zeros(numbers.max() - first + 1)
    openings[numbers - first] = months["openings"]
    rows = [(months["company_name"].iloc[0], first + a, first + b - 1, openings[a:b].mean()) for a, b in steady_stretches(openings)]
    return pd.DataFrame(rows, columns=["company_name", "first", "last", "monthly_openings"])


def opening_change_points(rows: DataFrame) -> DataFrame:
    """Stretches of steady hiring per company: start_month, end_month and monthly_openings.

    Counts the distinct jobs opened per company and month, over rows with a
    company, job_id and open date; repeated rows change nothing.  Only those
    counts, one per calendar month at most, meet in a company's task.
    """
    known = rows.where(F.col("company_name").isNotNull() & F.col("job_id").isNotNull() & F.col("open_date").isNotNull())
    month = (F.year("open_date") * 12 + F.month("open_date") - 1).alias("month")
    counts = known.groupBy("company_name", month).agg(F.count_distinct("job_id").alias("openings"))
    found = counts.groupBy("company_name").applyInPandas(
        _company_stretches, "company_name string, first int, last int, monthly_openings double"
    )

    def day(number: str):
        return F.make_date(F.floor(F.col(number) / 12).cast("int"), F.col(number) % 12 + 1, F.lit(1))

    return found.select("company_name", day("first").alias("start_month"), day("last").alias("end_month"), "monthly_openings")
