"""The chance that a recently active user stays away for the coming week.

A user's recent days fit into one integer, a bit for each day, which one aggregation collects. The
last week serves as the example: for users active in the weeks before it, it is known who came.
Habits change with the seasons of the app, so older weeks would teach less. Users with the same
habits are counted together, so the model is fitted to a table of habits, whose size depends on the
number of days looked at and not on the number of users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.dates import as_date, to_day, trailing_window

WEEKS_SEEN = 4  # a user's habits are read from so many weeks
WEEK = 0b1111111
# Weight of one made-up example of each outcome for every habit: small against any real user, and
# enough for a model where the history holds one outcome only.
PRIOR = 0.01


def _habits(days: Column) -> dict[str, Column]:
    """What the model knows of a user: active days in each week back, and how long ago the last."""
    weeks = {
        f"week_{w}": F.bit_count(F.shiftright(days, 7 * w).bitwiseAND(F.lit(WEEK)))
        for w in range(WEEKS_SEEN)
    }
    lowest_bit = days.bitwiseAND(-days)
    return weeks | {"away": F.round(F.log2(lowest_bit.cast("double"))).cast("int")}


def _features() -> dict[str, Column]:
    """Numbers of the habits; the first days of absence and of activity tell more than later ones."""
    counts = [F.col(f"week_{w}") for w in range(WEEKS_SEEN)]
    total = sum(counts[1:], counts[0])
    return {
        **{f"active_{w}": F.log1p(count) for w, count in enumerate(counts)},
        "weeks_active": sum((F.signum(c) for c in counts[1:]), F.signum(counts[0])),
        "log_total": F.log(total),
        "log_away": F.log1p("away"),
        "away_by_total": F.log1p("away") * F.log(total),
    }


def churn_risk(feed: DataFrame, messages: DataFrame, as_of: dt.date) -> DataFrame:
    """``user_id, last_active, churn_risk`` of users active in the four weeks before ``as_of``.

    ``churn_risk`` estimates the chance of no row in either table from ``as_of`` on for a week. Only
    rows of the five weeks before ``as_of`` are read.
    """
    as_of = as_date(as_of)
    span = 7 * (WEEKS_SEEN + 1)
    ago = F.datediff(F.lit(as_of), to_day("time")) - 1
    recent = [trailing_window(table, as_of, span).select("user_id", "time") for table in (feed, messages)]
    users = (
        recent[0]
        .unionByName(recent[1])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), ago)).alias("days"))
    )
    seen = F.lit((1 << 7 * WEEKS_SEEN) - 1)

    week_before = F.shiftright("days", 7).bitwiseAND(seen)
    stayed_away = F.col("days").bitwiseAND(F.lit(WEEK)) == 0
    habits = list(_habits(F.col("known")))
    examples = (
        users.select(week_before.alias("known"), stayed_away.alias("stayed_away"))
        .where("known != 0")
        .select(*[c.alias(name) for name, c in _habits(F.col("known")).items()], "stayed_away")
        .groupBy(*habits)
        .agg(F.count_if("stayed_away").alias("away_users"), F.count("*").alias("all_users"))
    )
    always = examples.sparkSession.range(1).select(  # so that a first week's users get a model
        *[F.lit(int(h == "week_0")).alias(h) for h in habits],
        F.lit(0).cast("bigint").alias("away_users"),
        F.lit(0).cast("bigint").alias("all_users"),
    )
    outcomes = [
        F.struct(F.lit(label).alias("label"), (users_of + PRIOR).alias("weight"))
        for label, users_of in (
            (1.0, F.col("away_users")),
            (0.0, F.col("all_users") - F.col("away_users")),
        )
    ]
    assembler = VectorAssembler(inputCols=list(_features()), outputCol="features")
    table = examples.unionByName(always).select("*", F.inline(F.array(*outcomes)))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(
        assembler.transform(table.withColumns(_features()))
    )

    current = users.withColumn("known", F.col("days").bitwiseAND(seen)).where("known != 0")
    scored = model.transform(
        assembler.transform(current.withColumns(_habits(F.col("known"))).withColumns(_features()))
    )
    return scored.select(
        "user_id",
        F.date_sub(F.lit(as_of), F.col("away") + 1).alias("last_active"),
        vector_to_array("probability")[1].alias("churn_risk"),
    )
