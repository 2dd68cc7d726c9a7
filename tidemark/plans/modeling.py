"""Account features and the models built on them: churn propensity, segments, MRR forecast.

Training and scoring run on Spark ML, so the data never leaves the cluster;
features are per-account aggregates joined one row per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MRR_TYPE, month_start
from tidemark.plans.metrics import UNKNOWN_COUNTRY, account_country, paying_months, revenue_in
from tidemark.settings import cut_lineage


def account_features(
    changes: DataFrame, fct_invoice: DataFrame, fct_subscription: DataFrame, stg_accounts: DataFrame, as_of: dt.date
) -> DataFrame:
    """One row per non-null account of the account-month fact, describing it at the run date.

    ``changes`` holds the fact's rows for the first month of each run of constant revenue.
    """
    run_month = as_of.replace(day=1)
    three_back = F.add_months(F.lit(run_month), -3)
    zero = F.lit(0).cast(MRR_TYPE)
    revenue = changes.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.coalesce(revenue_in(F.lit(run_month)), zero).alias("mrr_now"),
        F.coalesce(revenue_in(three_back), zero).alias("mrr_3m_ago"),
        paying_months().alias("paying_months"),
    )
    recent = fct_invoice.filter(
        F.col("account_id").isNotNull()
        & F.col("invoice_date").between(F.date_sub(F.lit(as_of), 90), F.lit(as_of))
    )
    payments = recent.groupBy("account_id").agg(
        F.count_distinct(F.when(F.col("is_failed"), F.col("invoice_id"))).alias("failed_90d"),
        F.count_distinct(F.when(F.col("invoice_status") == "paid", F.col("invoice_id"))).alias("paid_90d"),
    )
    plans = fct_subscription.filter(F.col("is_active")).groupBy("account_id").agg(
        F.count_distinct("plan_name").alias("active_plans")
    )
    joined = (
        revenue.join(payments, "account_id", "left")
        .join(plans, "account_id", "left")
        .join(account_country(stg_accounts), "account_id", "left")
    )
    return joined.select(
        "account_id", "mrr_now", "mrr_3m_ago", "paying_months",
        F.coalesce(F.col("failed_90d"), F.lit(0)).cast("long").alias("failed_90d"),
        F.coalesce(F.col("paid_90d"), F.lit(0)).cast("long").alias("paid_90d"),
        F.coalesce(F.col("active_plans"), F.lit(0)).cast("long").alias("active_plans"),
        F.coalesce(F.col("country_code"), F.lit(UNKNOWN_COUNTRY)).alias("country_code"),
    )


# --- churn propensity ------------------------------------------------------------------

CHURN_FEATURES = ["log_mrr", "mrr_change_ratio", "paying_streak", "paying_months_so_far", "failed_invoices"]


def _paying_runs(fct_mrr: DataFrame, fct_invoice: DataFrame) -> DataFrame:
    """Per paying run of months with constant revenue: what its months' features follow from.

    ``run_months`` of a fact row says for how many months it stands, 1 if the column is
    missing.  Windows hold an account's runs, and failures are kept as one map per account
    from month to count, so neither grows with accounts times months.
    """
    failures = fct_invoice.filter(F.col("is_failed") & F.col("account_id").isNotNull() & F.col("invoice_date").isNotNull()).groupBy(
        "account_id", month_start(F.col("invoice_date")).alias("_month")
    ).agg(F.count(F.lit(1)).alias("_failed")).groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_month", "_failed"))).alias("failures")
    )
    w = Window.partitionBy("account_id").orderBy("month_start")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    months, paying = F.col("run_months"), F.col("current_mrr") > 0
    so_far = lambda count: F.coalesce(F.sum(count).over(before), F.lit(0))
    runs = fct_mrr if "run_months" in fct_mrr.columns else fct_mrr.withColumn("run_months", F.lit(1))
    placed = runs.filter(F.col("account_id").isNotNull()).select(
        "account_id", "month_start", "current_mrr", "previous_mrr", "run_months",
        F.lead("current_mrr").over(w).alias("next_mrr"),
        so_far(months).alias("months_before"),
        so_far(F.when(paying, months).otherwise(0)).alias("paying_before"),
    )
    # A streak counts from the last month without revenue on, or from the first month.
    last_gap = F.max(F.when(~paying, F.col("months_before") + months - 1)).over(before)
    streaks = placed.withColumn("streak_before", F.col("months_before") - F.coalesce(last_gap, F.lit(0)))
    return streaks.filter(paying).join(failures, "account_id", "left")


def _monthly_history(runs: DataFrame) -> DataFrame:
    """Per paying account-month: features known at that month end and whether the account churned the month after."""
    last = F.add_months("month_start", F.col("run_months") - 1)
    months = F.posexplode(F.sequence(F.col("month_start"), last, F.expr("INTERVAL 1 MONTH"))).alias("_k", "_month")
    k, cur, prev = F.col("_k"), F.col("current_mrr"), F.col("previous_mrr")
    return runs.select("*", months).select(
        "account_id", F.col("_month").alias("month_start"), "current_mrr",
        F.log1p(F.greatest(cur.cast("double"), F.lit(0.0))).alias("log_mrr"),
        F.when((k == 0) & (prev > 0), (cur - prev).cast("double") / prev.cast("double")).otherwise(0.0).alias("mrr_change_ratio"),
        (F.col("streak_before") + k + 1).cast("double").alias("paying_streak"),
        (F.col("paying_before") + k + 1).cast("double").alias("paying_months_so_far"),
        F.coalesce(F.col("failures")[F.col("_month")], F.lit(0)).cast("double").alias("failed_invoices"),
        F.when(k < F.col("run_months") - 1, 0.0)
        .when(F.col("next_mrr") <= 0, 1.0).when(F.col("next_mrr") > 0, 0.0).alias("label"),
    )


def churn_propensity(fct_mrr: DataFrame, fct_invoice: DataFrame, as_of: dt.date, reg_param: float = 0.01) -> DataFrame:
    """Train on every past paying account-month, score each account paying in the run month.

    ``fct_mrr`` holds the account-month fact, or only its rows for the first month of each
    run of constant revenue, with the run's length as ``run_months``.  Returns account_id,
    month_start, current_mrr and churn_probability (the model's probability that the account
    pays nothing next month).
    """
    # Training reads the history several times; the runs are few and are worked out once.
    history = _monthly_history(cut_lineage(_paying_runs(fct_mrr, fct_invoice), "churn_runs"))
    run_month = as_of.replace(day=1)
    train = history.filter(F.col("label").isNotNull() & (F.col("month_start") < F.lit(run_month)))
    score = history.filter(F.col("month_start") == F.lit(run_month))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select(
        "account_id", "month_start", "current_mrr",
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
    )


# --- segmentation ------------------------------------------------------------------------

SEGMENT_FEATURES = ["log_mrr_now", "growth_3m", "paying_months_d", "failure_share"]


def account_segments(features: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """K-means segments over revenue level, three-month growth, tenure and payment reliability."""
    prepared = features.select(
        "account_id", "mrr_now", "mrr_3m_ago", "paying_months", "failed_90d", "paid_90d",
        F.log1p(F.greatest(F.col("mrr_now").cast("double"), F.lit(0.0))).alias("log_mrr_now"),
        F.when(F.col("mrr_3m_ago") > 0, (F.col("mrr_now") - F.col("mrr_3m_ago")).cast("double")
               / F.col("mrr_3m_ago").cast("double"))
        .when(F.col("mrr_now") > 0, 1.0).otherwise(0.0).alias("growth_3m"),
        F.col("paying_months").cast("double").alias("paying_months_d"),
        F.when(F.col("failed_90d") + F.col("paid_90d") > 0,
               F.col("failed_90d") / (F.col("failed_90d") + F.col("paid_90d"))).otherwise(0.0).alias("failure_share"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "account_id", F.col("segment").cast("int").alias("segment"), "mrr_now",
        F.col("growth_3m").alias("mrr_growth_3m"), "paying_months", F.col("failure_share").alias("payment_failure_share"),
    )


# --- forecast ----------------------------------------------------------------------------

def mrr_forecast(bridge: DataFrame, as_of: dt.date, horizon: int = 12, lookback: int = 12) -> DataFrame:
    """Compound the trailing monthly net growth rate of total MRR over the next ``horizon`` months.

    The rate is the mean of (closing - opening) / opening over the
    ``lookback`` months ending at the run month; the band applies the
    rate plus or minus one standard deviation of those monthly rates.
    """
    run_month = as_of.replace(day=1)
    recent = bridge.filter(
        F.col("month_start").between(F.add_months(F.lit(run_month), -(lookback - 1)), F.lit(run_month))
        & (F.col("opening_mrr") > 0)
    )
    rate = ((F.col("closing_mrr") - F.col("opening_mrr")).cast("double") / F.col("opening_mrr").cast("double"))
    stats = recent.agg(F.avg(rate).alias("g"), F.coalesce(F.stddev_samp(rate), F.lit(0.0)).alias("s")).select(
        "g", "s", bridge.filter(F.col("month_start") == F.lit(run_month)).agg(
            F.max(F.col("closing_mrr").cast("double"))).scalar().alias("base"),
    )
    steps = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    k = F.col("months_ahead")
    return steps.select(
        F.add_months(F.lit(run_month), k).alias("month_start"),
        k.cast("int").alias("months_ahead"),
        (F.col("base") * F.pow(1 + F.col("g"), k)).alias("forecast_mrr"),
        (F.col("base") * F.pow(F.greatest(1 + F.col("g") - F.col("s"), F.lit(0.0)), k)).alias("forecast_low"),
        (F.col("base") * F.pow(1 + F.col("g") + F.col("s"), k)).alias("forecast_high"),
        F.col("g").alias("monthly_growth_rate"),
    ).orderBy("month_start")
