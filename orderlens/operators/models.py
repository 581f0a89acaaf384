"""Learned analyses: churn risk, a revenue forecast and customer segments.

Features are Spark aggregates over the facts and the models are Spark ML
estimators, so training runs as distributed aggregations (the driver only
holds coefficients or cluster centres).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import minus_days, month_label
from orderlens.operators.churn import as_of
from orderlens.operators.views import PERSON, TS, monthly_totals
from orderlens.session import checkpoint_dir

FEATURES = ("log_recency", "log_frequency", "log_monetary", "log_tenure")


def person_totals(facts: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """First and last purchase, number of orders and spend of each person, from orders up to ``cutoff`` if given."""
    past = facts if cutoff is None else facts.filter(F.col(TS) <= cutoff)
    return past.groupBy(PERSON).agg(
        F.max(TS).alias("last"), F.min(TS).alias("first"),
        F.count("order_id").alias("frequency"), F.sum("order_value").cast("double").alias("monetary"),
    )


def features_at(totals: DataFrame, cutoff: Column) -> DataFrame:
    """Recency, frequency, spend and tenure as of ``cutoff``, from each person's totals up to then."""
    day = cutoff.cast("date")
    return totals.select(
        PERSON,
        F.log1p(F.datediff(day, F.col("last").cast("date"))).alias("log_recency"),
        F.log1p("frequency").alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("log_monetary"),
        F.log1p(F.datediff(day, F.col("first").cast("date"))).alias("log_tenure"),
    )


def person_features(facts: DataFrame, cutoff: Column) -> DataFrame:
    """Recency, frequency, spend and tenure of each person from orders up to ``cutoff``."""
    return features_at(person_totals(facts, cutoff), cutoff)


def churn_risk_scores(facts: DataFrame, days: int = 90) -> DataFrame:
    """Probability that each buyer places no order in the ``days`` after the cutoff.

    The cutoff is ``as_of - days``.  The model learns only from orders up to
    the cutoff: features as of ``cutoff - days`` and, as label, whether the
    person ordered between that point and the cutoff.  It then scores every
    person's features as of the cutoff.

    The facts are joined once and kept, and so are the rows to learn from, since
    fitting passes over them many times.
    """
    checkpoint_dir(facts.sparkSession)
    facts = facts.select(PERSON, "order_id", TS, "order_value").checkpoint()
    cutoff = minus_days(as_of(facts), days)
    train_at = minus_days(cutoff, days)
    train = person_features(facts, train_at)
    came_back = (
        facts.filter((F.col(TS) > train_at) & (F.col(TS) <= cutoff)).select(PERSON).distinct()
        .withColumn("returned", F.lit(1.0))
    )
    train = train.join(came_back, PERSON, "left").withColumn(
        "label", F.when(F.col("returned").isNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    ).checkpoint()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]).fit(train)
    scored = model.transform(person_features(facts, cutoff))
    return scored.select(PERSON, vector_to_array("probability")[1].alias("churn_probability"))


def customer_value_forecast(facts: DataFrame, days: int = 90) -> DataFrame:
    """What each buyer is expected to spend in the ``days`` days after the cutoff, ``as_of - days``.

    The chance to come back times the spend of those who do, both learned from recency,
    frequency, spend and tenure, and scaled so that the forecasts for the people learned
    from add up to what they really spent.  Like the churn model it uses only orders up
    to the cutoff, by looking back from ``days`` days before it.  If nobody came back in
    that time, there is nothing to learn and all forecasts are 0.
    """
    checkpoint_dir(facts.sparkSession)
    cutoff = minus_days(as_of(facts), days)
    train_at = minus_days(cutoff, days)
    later = facts.filter((F.col(TS) > train_at) & (F.col(TS) <= cutoff)).groupBy(PERSON)
    spent = later.agg(F.sum("order_value").cast("double").alias("spent"))
    # Fitting passes over the rows many times.
    known = person_features(facts, train_at).join(spent, PERSON, "left").fillna(0.0, ["spent"]).checkpoint()
    known = known.withColumns({"returned": (F.col("spent") > 0).cast("double"), "log_spent": F.log1p("spent")})
    people = person_features(facts, cutoff)
    returned = known.where("returned = 1")
    if returned.isEmpty():
        return people.select(PERSON, F.lit(0.0).alias("expected_spend"))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    chance = LogisticRegression(labelCol="returned", regParam=0.001, predictionCol="returns").fit(features.transform(known))
    amount = LinearRegression(labelCol="log_spent", regParam=0.1, predictionCol="amount").fit(features.transform(returned))
    forecast = PipelineModel([features, chance, amount])
    value = vector_to_array("probability")[1] * F.exp("amount")
    scale = forecast.transform(known).agg(F.sum("spent") / F.sum(value)).scalar()
    return forecast.transform(people).select(PERSON, (value * scale).alias("expected_spend"))


def monthly_revenue_forecast(facts: DataFrame, horizon: int = 3) -> DataFrame:
    """Delivered revenue forecast for the ``horizon`` months after the last one.

    A linear trend in the month index plus a month-of-year effect, fitted with a
    ridge penalty that also settles series too short to tell the two apart.  The
    monthly series has one row per month whatever the data size.
    """
    m = monthly_totals(facts).select("month", F.col("monthly_spent").cast("double").alias("revenue"))
    first = m.agg(F.min("month")).scalar()
    last = m.agg(F.max("month")).scalar()

    def design(df: DataFrame) -> DataFrame:
        t = (F.year("month") * 12 + F.month("month") - F.year(first) * 12 - F.month(first)).cast("double")
        return df.select(
            "*", t.alias("t"), *[(F.month("month") == k).cast("double").alias(f"m{k}") for k in range(2, 13)]
        )

    inputs = ["t"] + [f"m{k}" for k in range(2, 13)]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.01),
    ]).fit(design(m))
    ahead = m.sparkSession.range(1, horizon + 1).select(F.add_months(last, F.col("id").cast("int")).alias("month"))
    out = model.transform(design(ahead))
    return out.select(
        month_label("month").alias("order_month"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"),
    ).orderBy("order_month")


def customer_segments(facts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of buyers on standardised log recency, frequency and spend.

    The totals per person are kept, since clustering passes over them many times.
    """
    checkpoint_dir(facts.sparkSession)
    people = person_totals(facts).checkpoint()
    feats = features_at(people, as_of(people, "last"))
    cols = ["log_recency", "log_frequency", "log_monetary"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ]).fit(feats)
    out = model.transform(feats)
    return out.select(
        PERSON,
        F.col("segment").cast("int").alias("segment"),
        F.round(F.expm1("log_recency")).cast("int").alias("recency_days"),
        F.round(F.expm1("log_frequency")).cast("long").alias("frequency"),
        F.expm1("log_monetary").alias("monetary"),
    )

