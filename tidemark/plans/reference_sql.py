"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is an independent, deliberately plain formulation of one query
-- range joins, ``count(DISTINCT ...)``, exact medians -- written against the
four raw tables registered as views under their own names.  The tests run
these in DuckDB over small tables and compare them with the Spark plans,
which compute the same results by different (scalable) means.  ``{as_of}``
stands for the run date.
"""

from __future__ import annotations

import datetime as dt

from tidemark.sources.schemas import RAW_SCHEMAS

# Staged tables and the subscription and invoice facts, shared as CTEs.
_STAGED = """
stg_accounts AS (
  SELECT account_id, account_name, upper(country) AS country_code,
         created_at AS account_created_at, lower(status) AS account_status
  FROM raw_accounts),
fct_subscription AS (
  SELECT subscription_id, account_id, lower(plan_name) AS plan_name,
         lower(plan_interval) AS plan_interval, plan_price,
         CASE WHEN lower(plan_interval) = 'monthly' THEN CAST(plan_price AS DECIMAL(18,6))
              WHEN lower(plan_interval) = 'annual' THEN CAST(round(plan_price / 12, 6) AS DECIMAL(18,6))
         END AS mrr_amount,
         start_date, end_date, cancelled_at,
         (end_date IS NULL AND cancelled_at IS NULL) AS is_active
  FROM raw_subscriptions),
stg_invoices AS (
  SELECT invoice_id, account_id, subscription_id, amount, upper(currency) AS currency,
         lower(status) AS invoice_status, invoice_date, paid_at, loaded_at
  FROM raw_invoices),
stg_rates AS (
  SELECT rate_date, upper(currency) AS currency, rate_to_usd FROM raw_exchange_rates),
invoice_usd AS (
  SELECT i.invoice_id, i.account_id, i.subscription_id, i.amount,
         CAST(CASE WHEN i.currency = 'USD' THEN CAST(i.amount AS DECIMAL(25,12))
                   ELSE CAST(i.amount AS DECIMAL(25,12)) * r.rate_to_usd END AS DECIMAL(25,12)) AS amount_usd,
         i.currency, i.invoice_status, i.invoice_date, i.paid_at,
         CASE WHEN i.currency IS NULL THEN NULL
              ELSE i.currency <> 'USD' AND r.found IS NULL END AS is_missing_fx_rate,
         i.loaded_at
  FROM stg_invoices i
  LEFT JOIN (SELECT *, TRUE AS found FROM stg_rates) r
    ON r.currency = i.currency AND r.rate_date = i.invoice_date AND i.currency <> 'USD'),
fct_invoice AS (
  SELECT invoice_id, account_id, subscription_id, amount, currency, amount_usd, invoice_status,
         invoice_date, paid_at, invoice_status = 'failed' AS is_failed
  FROM invoice_usd)"""

# Calendar, grid, monthly snapshot and movement fact.
_TIMELINE = """
bounds AS (
  SELECT CAST(date_trunc('month', min(start_date)) AS DATE) AS lo,
         CAST(date_trunc('month', DATE '{as_of}') AS DATE) AS hi
  FROM raw_subscriptions),
month_spine AS (
  SELECT CAST(ms AS DATE) AS month_start, CAST(last_day(ms) AS DATE) AS month_end
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) t(ms)
  WHERE lo <= hi),
account_months AS (
  SELECT a.account_id, s.month_start, s.month_end
  FROM (SELECT DISTINCT account_id FROM raw_subscriptions) a CROSS JOIN month_spine s),
covered AS (
  SELECT g.account_id, g.month_start, sum(f.mrr_amount) AS total,
         count(DISTINCT f.subscription_id) AS cnt
  FROM account_months g JOIN fct_subscription f
    ON f.account_id = g.account_id AND f.start_date <= g.month_end
   AND (f.end_date IS NULL OR f.end_date > g.month_end)
  GROUP BY 1, 2),
account_monthly_mrr AS (
  SELECT g.account_id, g.month_start, g.month_end,
         CAST(coalesce(c.total, 0) AS DECIMAL(18,6)) AS total_mrr,
         CAST(coalesce(c.cnt, 0) AS BIGINT) AS active_subscription_count
  FROM account_months g LEFT JOIN covered c
    ON c.account_id IS NOT DISTINCT FROM g.account_id AND c.month_start = g.month_start),
movement AS (
  SELECT account_id, month_start, month_end, total_mrr AS cur,
         CAST(coalesce(lag(total_mrr) OVER w, 0) AS DECIMAL(18,6)) AS prev,
         coalesce(max(total_mrr) OVER (PARTITION BY account_id ORDER BY month_start
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) > 0, FALSE) AS earlier
  FROM account_monthly_mrr
  WINDOW w AS (PARTITION BY account_id ORDER BY month_start)),
fct_account_monthly_mrr AS (
  SELECT account_id, month_start, month_end, cur AS current_mrr, prev AS previous_mrr,
         CAST(cur - prev AS DECIMAL(18,6)) AS mrr_change,
         CASE WHEN cur > 0 AND prev = 0 AND NOT earlier THEN 'new'
              WHEN cur > 0 AND prev = 0 AND earlier THEN 'reactivated'
              WHEN prev > 0 AND cur > prev THEN 'expansion'
              WHEN cur > 0 AND cur < prev THEN 'contraction'
              WHEN cur = 0 AND prev > 0 THEN 'churned'
              WHEN prev > 0 AND cur = prev THEN 'retained'
              ELSE 'no_activity' END AS mrr_movement_category
  FROM movement)"""

_PRELUDE = "WITH" + _STAGED + "," + _TIMELINE + "\n"

REFERENCE_SQL: dict[str, str] = {}


def _register(name: str, body: str) -> str:
    REFERENCE_SQL[name] = _PRELUDE + body
    return REFERENCE_SQL[name]


def reference_sql(name: str, as_of: dt.date) -> str:
    """The reference SQL of ``name`` with the run date filled in."""
    return REFERENCE_SQL[name].replace("{as_of}", as_of.isoformat())


# --- marts and building blocks -------------------------------------------------
DIM_ACCOUNT = _register("dim_account", "SELECT * FROM stg_accounts")
FCT_SUBSCRIPTION = _register("fct_subscription", "SELECT * FROM fct_subscription")
INVOICE_USD = _register(
    "invoice_usd",
    "SELECT invoice_id, account_id, subscription_id, amount, amount_usd, currency, invoice_status,"
    " invoice_date, paid_at, is_missing_fx_rate FROM invoice_usd",
)
FCT_INVOICE = _register("fct_invoice", "SELECT * FROM fct_invoice")
MONTH_SPINE = _register("month_spine", "SELECT * FROM month_spine")
ACCOUNT_MONTHS = _register("account_months", "SELECT * FROM account_months")
ACCOUNT_MONTHLY_MRR = _register("account_monthly_mrr", "SELECT * FROM account_monthly_mrr")
FCT_ACCOUNT_MONTHLY_MRR = _register("fct_account_monthly_mrr", "SELECT * FROM fct_account_monthly_mrr")


def _pct(num: str, den: str) -> str:
    """100 * num / den rounded half away from zero to 2 places, exactly, as DECIMAL(18,2)."""
    n = f"CAST(round(({num}) * 1000000) AS HUGEINT)"
    d = f"CAST(round(({den}) * 1000000) AS HUGEINT)"
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({d}) * "
        f"((20000 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END"
    )


def _dec(expr: str, p: int = 18, s: int = 6) -> str:
    return f"CAST({expr} AS DECIMAL({p},{s}))"


_MOVING = "('new', 'reactivated', 'expansion', 'contraction', 'churned')"

# --- reports -------------------------------------------------------------------------
CURRENT_MRR_BY_PLAN = _register("current_mrr_by_plan", f"""
SELECT plan_name, {_dec('sum(mrr_amount)')} AS mrr, count(*) AS active_subscription_count
FROM fct_subscription WHERE is_active GROUP BY plan_name""")

CURRENT_MRR_WITH_TOTAL = _register("current_mrr_with_total", f"""
SELECT plan_name, {_dec('sum(mrr_amount)')} AS mrr, count(*) AS active_subscription_count
FROM fct_subscription WHERE is_active GROUP BY plan_name
UNION ALL
SELECT 'TOTAL', {_dec('sum(mrr_amount)')}, count(*) FROM fct_subscription WHERE is_active HAVING count(*) > 0""")

ACCOUNT_CURRENT_MRR = _register("account_current_mrr", f"""
SELECT account_id, {_dec('coalesce(sum(mrr_amount) FILTER (WHERE is_active), 0)')} AS current_mrr,
       count(*) FILTER (WHERE is_active) AS active_subscription_count, count(*) AS subscription_count
FROM fct_subscription GROUP BY account_id""")

TOP_ACCOUNTS_BY_MRR = _register("top_accounts_by_mrr", f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY current_mrr DESC, account_id) AS INTEGER) AS rank, account_id, current_mrr
  FROM (SELECT account_id, {_dec('coalesce(sum(mrr_amount) FILTER (WHERE is_active), 0)')} AS current_mrr
        FROM fct_subscription WHERE account_id IS NOT NULL GROUP BY account_id))
WHERE rank <= 100""")

MRR_MOVEMENT_BY_MONTH = _register("mrr_movement_by_month", f"""
SELECT month_start, mrr_movement_category, {_dec('sum(mrr_change)')} AS mrr_amount
FROM fct_account_monthly_mrr WHERE mrr_movement_category IN {_MOVING} GROUP BY 1, 2
UNION ALL
SELECT month_start, 'net_mrr_change', {_dec('sum(mrr_change)')}
FROM fct_account_monthly_mrr WHERE mrr_movement_category IN {_MOVING} GROUP BY 1""")

MRR_RETENTION_RATE = _register("mrr_retention_rate", f"""
SELECT month_start, r AS retained_mrr_this_month, t AS total_mrr_last_month, {_pct('r', 't')} AS mrr_retention_rate_pct
FROM (SELECT month_start,
             {_dec('coalesce(sum(current_mrr) FILTER (WHERE previous_mrr > 0), 0)')} AS r,
             {_dec('coalesce(sum(previous_mrr), 0)')} AS t
      FROM fct_account_monthly_mrr GROUP BY month_start)""")

_FAILED_ACCOUNTS = f"""
failed_accounts AS (
  SELECT f.account_id, {_dec('coalesce(a.m, 0)')} AS current_mrr, coalesce(a.n, 0) > 0 AS has_active_subscription
  FROM (SELECT DISTINCT account_id FROM fct_invoice
        WHERE invoice_status = 'failed' AND invoice_date >= CAST(DATE '{{as_of}}' - INTERVAL 3 MONTH AS DATE)) f
  LEFT JOIN (SELECT account_id, sum(mrr_amount) AS m, count(*) AS n FROM fct_subscription WHERE is_active GROUP BY 1) a
    ON a.account_id = f.account_id)"""

FAILED_INVOICE_ACCOUNTS = _register("failed_invoice_accounts", f", {_FAILED_ACCOUNTS}\nSELECT * FROM failed_accounts")
REFERENCE_SQL["failed_invoice_accounts"] = REFERENCE_SQL["failed_invoice_accounts"].replace("\n, \n", ",\n", 1)

FAILED_INVOICE_SUMMARY = _register("failed_invoice_summary", f", {_FAILED_ACCOUNTS}\n" + f"""
SELECT count(*) AS account_count, count(*) FILTER (WHERE has_active_subscription) AS active_account_count,
       {_dec('coalesce(sum(current_mrr), 0)')} AS current_mrr
FROM failed_accounts""")

SUBSCRIPTION_CLOSURE_PROFILE = _register("subscription_closure_profile", """
SELECT end_date IS NOT NULL AS has_end_date, cancelled_at IS NOT NULL AS has_cancelled_at, count(*) AS subscription_count
FROM raw_subscriptions GROUP BY 1, 2""")

_PERIODS = """
periods AS (
  SELECT account_id, subscription_id, start_date, end_date, coalesce(end_date, DATE '9999-12-31') AS e
  FROM raw_subscriptions
  WHERE account_id IS NOT NULL AND start_date IS NOT NULL AND (end_date IS NULL OR end_date > start_date))"""

OVERLAPPING_SUBSCRIPTIONS = _register("overlapping_subscriptions", f", {_PERIODS}\n" + """
SELECT DISTINCT a.account_id FROM periods a JOIN periods b
  ON a.account_id = b.account_id AND a.subscription_id <> b.subscription_id
 AND a.start_date < b.e AND b.start_date < a.e""")

ACCOUNT_ACTIVITY_ISLANDS = _register("account_activity_islands", f", {_PERIODS}," + """
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY account_id ORDER BY start_date, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_e
  FROM periods),
numbered AS (
  SELECT *, sum(CASE WHEN prev_e IS NULL OR start_date > prev_e THEN 1 ELSE 0 END)
            OVER (PARTITION BY account_id ORDER BY start_date, e ROWS UNBOUNDED PRECEDING) AS isl
  FROM ordered)
SELECT account_id, min(start_date) AS island_start,
       CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS island_end,
       count(DISTINCT subscription_id) AS subscription_count
FROM numbered GROUP BY account_id, isl""")

_LATEST_SUBS = """
latest_subscriptions AS (
  SELECT * FROM raw_subscriptions
  QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY loaded_at DESC) = 1),
sub_pairs AS (
  SELECT account_id, subscription_id AS from_id, lower(plan_name) AS from_plan, start_date AS from_start,
         end_date AS from_end,
         CASE WHEN lower(plan_interval) = 'monthly' THEN CAST(plan_price AS DECIMAL(18,6))
              WHEN lower(plan_interval) = 'annual' THEN CAST(round(plan_price / 12, 6) AS DECIMAL(18,6)) END AS from_mrr,
         lead(subscription_id) OVER w AS to_id, lead(lower(plan_name)) OVER w AS to_plan,
         lead(start_date) OVER w AS to_start,
         lead(CASE WHEN lower(plan_interval) = 'monthly' THEN CAST(plan_price AS DECIMAL(18,6))
                   WHEN lower(plan_interval) = 'annual' THEN CAST(round(plan_price / 12, 6) AS DECIMAL(18,6)) END)
           OVER w AS to_mrr
  FROM latest_subscriptions
  WHERE account_id IS NOT NULL AND start_date IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY start_date, subscription_id))"""

SUBSCRIPTION_LATEST_MERGE = _register("subscription_latest_merge", f", {_LATEST_SUBS}\nSELECT * FROM latest_subscriptions")

PLAN_TRANSITION_MATRIX = _register("plan_transition_matrix", f", {_LATEST_SUBS}\n" + """
SELECT from_plan, to_plan, count(*) AS transition_count, count(DISTINCT account_id) AS account_count
FROM sub_pairs WHERE to_id IS NOT NULL GROUP BY 1, 2""")

SUBSCRIPTION_CHANGE_EVENTS = _register("subscription_change_events", f", {_LATEST_SUBS}\n" + """
SELECT account_id, from_id AS from_subscription_id, to_id AS to_subscription_id,
       CASE WHEN from_mrr IS NULL OR to_mrr IS NULL THEN NULL WHEN to_mrr > from_mrr THEN 'upgrade'
            WHEN to_mrr < from_mrr THEN 'downgrade' ELSE 'lateral' END AS change_type,
       CASE WHEN from_end IS NULL OR from_end > to_start THEN 'overlap'
            WHEN from_end = to_start THEN 'back_to_back' ELSE 'gap' END AS link_type,
       CASE WHEN from_end IS NOT NULL AND from_end < to_start THEN CAST(to_start - from_end AS INTEGER) END AS gap_days
FROM sub_pairs WHERE to_id IS NOT NULL""")

# --- monthly metrics ---------------------------------------------------------------------
_BRIDGE = f"""
bridge AS (
  SELECT month_start,
    {_dec('coalesce(sum(previous_mrr), 0)')} AS opening_mrr,
    {_dec("coalesce(sum(mrr_change) FILTER (WHERE mrr_movement_category = 'new'), 0)")} AS new_mrr,
    {_dec("coalesce(sum(mrr_change) FILTER (WHERE mrr_movement_category = 'reactivated'), 0)")} AS reactivated_mrr,
    {_dec("coalesce(sum(mrr_change) FILTER (WHERE mrr_movement_category = 'expansion'), 0)")} AS expansion_mrr,
    {_dec("coalesce(sum(mrr_change) FILTER (WHERE mrr_movement_category = 'contraction'), 0)")} AS contraction_mrr,
    {_dec("coalesce(sum(mrr_change) FILTER (WHERE mrr_movement_category = 'churned'), 0)")} AS churned_mrr,
    {_dec("coalesce(sum(mrr_change) FILTER (WHERE mrr_movement_category IN ('retained', 'no_activity')), 0)")} AS other_change,
    {_dec('coalesce(sum(current_mrr), 0)')} AS closing_mrr
  FROM fct_account_monthly_mrr GROUP BY month_start)"""

MRR_BRIDGE = _register("mrr_bridge", f", {_BRIDGE}\nSELECT * FROM bridge")

QUICK_RATIO_BY_MONTH = _register("quick_ratio_by_month", f", {_BRIDGE}\n" + f"""
SELECT month_start, g AS gained_mrr, l AS lost_mrr,
       CASE WHEN l = 0 THEN NULL ELSE CAST(g AS DOUBLE) / CAST(l AS DOUBLE) END AS quick_ratio
FROM (SELECT month_start, {_dec('new_mrr + reactivated_mrr + expansion_mrr')} AS g,
             {_dec('-(contraction_mrr + churned_mrr)')} AS l FROM bridge)""")

LOGO_CHURN_BY_MONTH = _register("logo_churn_by_month", """
SELECT month_start, accounts_start, new_accounts, reactivated_accounts, churned_accounts, accounts_end,
       CASE WHEN accounts_start = 0 THEN NULL ELSE churned_accounts / accounts_start END AS churn_rate
FROM (SELECT month_start,
        count(*) FILTER (WHERE previous_mrr > 0) AS accounts_start,
        count(*) FILTER (WHERE mrr_movement_category = 'new') AS new_accounts,
        count(*) FILTER (WHERE mrr_movement_category = 'reactivated') AS reactivated_accounts,
        count(*) FILTER (WHERE mrr_movement_category = 'churned') AS churned_accounts,
        count(*) FILTER (WHERE current_mrr > 0) AS accounts_end
      FROM fct_account_monthly_mrr GROUP BY month_start)""")

GROSS_MRR_RETENTION = _register("gross_mrr_retention", f"""
SELECT month_start, k AS kept_mrr, o AS opening_mrr, {_pct('k', 'o')} AS gross_retention_pct
FROM (SELECT month_start,
        {_dec('coalesce(sum(least(current_mrr, previous_mrr)) FILTER (WHERE previous_mrr > 0), 0)')} AS k,
        {_dec('coalesce(sum(previous_mrr) FILTER (WHERE previous_mrr > 0), 0)')} AS o
      FROM fct_account_monthly_mrr GROUP BY month_start)""")

ANNUAL_NET_RETENTION = _register("annual_net_retention", f"""
SELECT month_start, b AS base_mrr, r AS retained_mrr, {_pct('r', 'b')} AS net_retention_pct
FROM (SELECT n.month_start,
        {_dec('coalesce(sum(o.current_mrr) FILTER (WHERE o.current_mrr > 0), 0)')} AS b,
        {_dec('coalesce(sum(n.current_mrr) FILTER (WHERE o.current_mrr > 0), 0)')} AS r
      FROM fct_account_monthly_mrr n JOIN fct_account_monthly_mrr o
        ON o.account_id IS NOT DISTINCT FROM n.account_id
       AND o.month_start = CAST(n.month_start - INTERVAL 12 MONTH AS DATE)
      GROUP BY n.month_start)""")

COHORT_MRR_RETENTION = _register("cohort_mrr_retention", f"""
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, f.month_start) AS INTEGER) AS months_since,
       count(*) AS cohort_accounts, count(*) FILTER (WHERE f.current_mrr > 0) AS paying_accounts,
       {_dec('coalesce(sum(f.current_mrr) FILTER (WHERE f.current_mrr > 0), 0)')} AS mrr
FROM (SELECT account_id, min(month_start) AS cohort_month FROM fct_account_monthly_mrr
      WHERE current_mrr > 0 GROUP BY account_id) c
JOIN fct_account_monthly_mrr f ON f.account_id IS NOT DISTINCT FROM c.account_id AND f.month_start >= c.cohort_month
GROUP BY 1, 2""")

ARPA_BY_MONTH = _register("arpa_by_month", f"""
SELECT month_start, n AS paying_accounts, m AS paying_mrr,
       CASE WHEN n = 0 THEN NULL ELSE CAST(m AS DOUBLE) / CAST(n AS DOUBLE) END AS arpa
FROM (SELECT month_start, count(*) FILTER (WHERE current_mrr > 0) AS n,
             {_dec('coalesce(sum(current_mrr) FILTER (WHERE current_mrr > 0), 0)')} AS m
      FROM fct_account_monthly_mrr GROUP BY month_start)""")

ACCOUNT_TENURE = _register("account_tenure", f"""
SELECT account_id,
       min(month_start) FILTER (WHERE current_mrr > 0) AS first_paying_month,
       max(month_start) FILTER (WHERE current_mrr > 0) AS last_paying_month,
       count(*) FILTER (WHERE current_mrr > 0) AS paying_months,
       count(*) FILTER (WHERE mrr_movement_category = 'churned') AS churn_count,
       count(*) FILTER (WHERE mrr_movement_category = 'reactivated') AS reactivation_count,
       {_dec("max(current_mrr) FILTER (WHERE month_start = CAST(date_trunc('month', DATE '{as_of}') AS DATE))")} AS current_mrr
FROM fct_account_monthly_mrr GROUP BY account_id""")

MRR_BY_COUNTRY_MONTH = _register("mrr_by_country_month", f"""
SELECT f.month_start, coalesce(c.country_code, 'UNKNOWN') AS country_code,
       {_dec('coalesce(sum(f.current_mrr), 0)')} AS mrr, count(*) FILTER (WHERE f.current_mrr > 0) AS paying_accounts
FROM fct_account_monthly_mrr f
LEFT JOIN (SELECT account_id, min(upper(country)) AS country_code FROM raw_accounts GROUP BY account_id) c
  ON c.account_id = f.account_id
GROUP BY 1, 2""")

MRR_BY_PLAN_MONTH = _register("mrr_by_plan_month", f"""
SELECT s.month_start, f.plan_name, {_dec('coalesce(sum(f.mrr_amount), 0)')} AS mrr,
       count(DISTINCT f.subscription_id) AS subscription_count
FROM month_spine s JOIN fct_subscription f
  ON f.account_id IS NOT NULL AND f.start_date <= s.month_end AND (f.end_date IS NULL OR f.end_date > s.month_end)
GROUP BY 1, 2""")

DAILY_TOTAL_MRR = _register("daily_total_mrr", f"""
SELECT d.day, {_dec('coalesce(sum(f.mrr_amount), 0)')} AS mrr, count(DISTINCT f.subscription_id) AS subscription_count
FROM (SELECT CAST(t.day AS DATE) AS day FROM bounds,
        generate_series(CAST(lo AS TIMESTAMP), CAST(DATE '{{as_of}}' AS TIMESTAMP), INTERVAL 1 DAY) t(day)
      WHERE lo <= hi) d
LEFT JOIN fct_subscription f
  ON f.account_id IS NOT NULL AND f.start_date <= d.day AND (f.end_date IS NULL OR f.end_date > d.day)
GROUP BY d.day""")

REVENUE_AT_RISK_BY_MONTH = _register("revenue_at_risk_by_month", f""",
failed AS (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS m FROM fct_invoice
           WHERE is_failed AND account_id IS NOT NULL AND invoice_date IS NOT NULL)
SELECT a.m AS month_start, a.failed_accounts, a.failed_invoices, a.failed_usd, r.at_risk_mrr
FROM (SELECT m, count(DISTINCT account_id) AS failed_accounts, count(*) AS failed_invoices,
             {_dec('coalesce(sum(amount_usd), 0)', 38, 12)} AS failed_usd FROM failed GROUP BY m) a
JOIN (SELECT x.m, {_dec('coalesce(sum(f.current_mrr), 0)')} AS at_risk_mrr
      FROM (SELECT DISTINCT account_id, m FROM failed) x
      LEFT JOIN fct_account_monthly_mrr f ON f.account_id = x.account_id AND f.month_start = x.m
      GROUP BY x.m) r ON r.m = a.m""")
REFERENCE_SQL["revenue_at_risk_by_month"] = REFERENCE_SQL["revenue_at_risk_by_month"].replace(")\n,\nfailed", "),\nfailed")

BILLED_VS_MRR_BY_ACCOUNT_MONTH = _register("billed_vs_mrr_by_account_month", f""",
inv AS (SELECT account_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month_start, amount_usd
        FROM fct_invoice WHERE account_id IS NOT NULL AND invoice_date IS NOT NULL
          AND CAST(date_trunc('month', invoice_date) AS DATE) IN (SELECT month_start FROM month_spine)),
pairs AS (SELECT account_id, month_start FROM fct_account_monthly_mrr WHERE current_mrr <> 0
          UNION SELECT account_id, month_start FROM inv)
SELECT p.account_id, p.month_start, {_dec('coalesce(f.current_mrr, 0)')} AS current_mrr,
       {_dec('coalesce(b.billed, 0)', 38, 12)} AS billed_usd,
       {_dec('coalesce(b.billed, 0) - coalesce(f.current_mrr, 0)', 38, 12)} AS difference
FROM pairs p
LEFT JOIN fct_account_monthly_mrr f ON f.account_id = p.account_id AND f.month_start = p.month_start
LEFT JOIN (SELECT account_id, month_start, sum(amount_usd) AS billed FROM inv GROUP BY 1, 2) b
  ON b.account_id = p.account_id AND b.month_start = p.month_start""")
REFERENCE_SQL["billed_vs_mrr_by_account_month"] = REFERENCE_SQL["billed_vs_mrr_by_account_month"].replace(")\n,\ninv", "),\ninv")

ACCOUNT_STATUS_MISMATCH = _register("account_status_mismatch", f"""
SELECT * FROM (
  SELECT p.account_id, p.account_status, {_dec('coalesce(m.current_mrr, 0)')} AS current_mrr,
         CASE WHEN p.account_status = 'cancelled' AND coalesce(m.current_mrr, 0) > 0 THEN 'cancelled_but_paying'
              WHEN p.account_status = 'active' AND coalesce(m.n, 0) = 0 THEN 'active_without_subscription' END AS mismatch
  FROM (SELECT DISTINCT account_id, account_status FROM stg_accounts) p
  LEFT JOIN (SELECT account_id, sum(mrr_amount) FILTER (WHERE is_active) AS current_mrr,
                    count(*) FILTER (WHERE is_active) AS n
             FROM fct_subscription WHERE account_id IS NOT NULL GROUP BY 1) m ON m.account_id = p.account_id)
WHERE mismatch IS NOT NULL""")

MARKOV_ACTIVE_PROJECTION = _register("markov_active_projection", """,
run AS (SELECT CAST(date_trunc('month', DATE '{as_of}') AS DATE) AS m),
rates AS (
  SELECT CAST(count(*) FILTER (WHERE previous_mrr > 0 AND current_mrr > 0) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE previous_mrr > 0), 0) AS p_stay,
         CAST(count(*) FILTER (WHERE NOT previous_mrr > 0 AND current_mrr > 0) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE NOT previous_mrr > 0), 0) AS p_join
  FROM fct_account_monthly_mrr, run
  WHERE month_start BETWEEN CAST(run.m - INTERVAL 11 MONTH AS DATE) AND run.m),
start AS (
  SELECT CAST(count(*) FILTER (WHERE current_mrr > 0) AS DOUBLE) AS paying0, CAST(count(*) AS DOUBLE) AS total
  FROM fct_account_monthly_mrr, run WHERE month_start = run.m),
proj(k, paying) AS (
  SELECT 0, paying0 FROM start
  UNION ALL
  SELECT k + 1, p_stay * paying + p_join * (total - paying) FROM proj, rates, start WHERE k < 12)
SELECT CAST(k AS INTEGER) AS months_ahead, paying AS expected_paying, total - paying AS expected_idle
FROM proj, start WHERE k >= 1""")
REFERENCE_SQL["markov_active_projection"] = REFERENCE_SQL["markov_active_projection"].replace("WITH", "WITH RECURSIVE", 1).replace(")\n,\nrun", "),\nrun")

# --- invoices and exchange rates -------------------------------------------------------------
BILLINGS_BY_MONTH_USD = _register("billings_by_month_usd", f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_start, invoice_status, count(*) AS invoice_count,
       {_dec('coalesce(sum(amount_usd), 0)', 38, 12)} AS amount_usd, count(*) FILTER (WHERE amount_usd IS NULL) AS unconverted_count
FROM fct_invoice GROUP BY 1, 2""")

MISSING_FX_RATES = _register("missing_fx_rates", """
SELECT currency, invoice_date, count(*) AS invoice_count FROM invoice_usd WHERE is_missing_fx_rate GROUP BY 1, 2""")

_USABLE_RATES = """
usable_rates AS (
  SELECT upper(currency) AS c, rate_date AS d, min(rate_to_usd) AS r FROM raw_exchange_rates
  WHERE rate_date IS NOT NULL AND currency IS NOT NULL AND rate_to_usd > 0 AND upper(currency) <> 'USD'
  GROUP BY 1, 2)"""

FX_RATE_DAILY_FILLED = _register("fx_rate_daily_filled", f", {_USABLE_RATES}," + """
days AS (SELECT c, CAST(t.day AS DATE) AS day
         FROM (SELECT c, min(d) AS lo, max(d) AS hi FROM usable_rates GROUP BY c) s,
              generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(day))
SELECT days.day AS rate_date, days.c AS currency, u.r AS rate_to_usd, u.d <> days.day AS is_filled
FROM days ASOF JOIN usable_rates u ON u.c = days.c AND days.day >= u.d""")

FX_ASOF_CONVERSION = _register("fx_asof_conversion", f", {_USABLE_RATES}," + """
inv AS (SELECT invoice_id, loaded_at, upper(currency) AS currency, invoice_date, amount FROM raw_invoices)
SELECT invoice_id, loaded_at, currency, invoice_date,
       CASE WHEN currency = 'USD' THEN NULL ELSE u.d END AS rate_date_used,
       CASE WHEN currency = 'USD' THEN CAST(1 AS DECIMAL(12,6)) ELSE u.r END AS rate_used,
       CAST(CASE WHEN currency = 'USD' THEN amount ELSE CAST(amount AS DECIMAL(25,12)) * u.r END AS DECIMAL(25,12)) AS amount_usd
FROM inv ASOF LEFT JOIN usable_rates u ON u.c = inv.currency AND inv.invoice_date >= u.d""")

INVOICE_AMOUNT_OUTLIERS = _register("invoice_amount_outliers", """,
rows AS (SELECT invoice_id, account_id, amount_usd FROM fct_invoice WHERE account_id IS NOT NULL AND amount_usd IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount_usd) AS rn,
                  count(*) OVER (PARTITION BY account_id) AS n FROM rows),
med AS (SELECT account_id, CAST(CASE WHEN count(*) = 2 THEN sum(amount_usd) * CAST(0.5 AS DECIMAL(2,1))
                                    ELSE sum(amount_usd) END AS DECIMAL(38,12)) AS account_median
        FROM (SELECT * FROM ranked WHERE n >= 5 AND rn IN ((n + 1) // 2, (n + 2) // 2))
        GROUP BY account_id),
dev AS (SELECT r.*, m.account_median, CAST(abs(r.amount_usd - m.account_median) AS DECIMAL(38,12)) AS d
        FROM rows r JOIN med m ON m.account_id = r.account_id),
dranked AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY d) AS rn,
                   count(*) OVER (PARTITION BY account_id) AS n FROM dev),
mad AS (SELECT account_id, CAST(CASE WHEN count(*) = 2 THEN sum(d) * CAST(0.5 AS DECIMAL(2,1))
                                    ELSE sum(d) END AS DECIMAL(38,12)) AS account_mad
        FROM (SELECT * FROM dranked WHERE rn IN ((n + 1) // 2, (n + 2) // 2)) GROUP BY account_id)
SELECT dev.invoice_id, dev.account_id, dev.amount_usd, dev.account_median, mad.account_mad
FROM dev JOIN mad ON mad.account_id = dev.account_id
WHERE mad.account_mad > 0 AND dev.d > mad.account_mad * 5""")

TOP_ACCOUNTS_BY_BILLINGS = _register("top_accounts_by_billings", f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY paid_usd DESC, account_id) AS INTEGER) AS rank, account_id, paid_usd, paid_invoices
  FROM (SELECT account_id, {_dec('sum(amount_usd)', 38, 12)} AS paid_usd, count(*) AS paid_invoices
        FROM fct_invoice WHERE invoice_status = 'paid' AND account_id IS NOT NULL AND amount_usd IS NOT NULL
        GROUP BY account_id))
WHERE rank <= 100""")

_LATEST_INVOICES = """
latest_invoices AS (
  SELECT * FROM raw_invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1)"""

INVOICE_INCREMENTAL_MERGE = _register("invoice_incremental_merge", f", {_LATEST_INVOICES}\nSELECT * FROM latest_invoices")

PAYMENT_LATENCY_STATS = _register("payment_latency_stats", f", {_LATEST_INVOICES}," + """
lat AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_start,
               CAST(epoch_us(paid_at) - epoch_us(CAST(invoice_date AS TIMESTAMP)) AS DOUBLE) / 86400000000.0 AS x
        FROM latest_invoices
        WHERE lower(status) = 'paid' AND invoice_date IS NOT NULL AND paid_at IS NOT NULL
          AND paid_at >= CAST(invoice_date AS TIMESTAMP)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY x) AS rn,
                  count(*) OVER (PARTITION BY month_start) AS n FROM lat)
SELECT month_start, count(*) AS paid_count, avg(x) AS mean_days,
       max(x) FILTER (WHERE rn = CAST(ceil(n * 0.5) AS BIGINT)) AS p50_days,
       max(x) FILTER (WHERE rn = CAST(ceil(n * 0.9) AS BIGINT)) AS p90_days, max(x) AS max_days
FROM ranked GROUP BY month_start""")

RECEIVABLES_AGING = _register("receivables_aging", f", {_LATEST_INVOICES}" + """
SELECT CASE WHEN age <= 30 THEN '0_30' WHEN age <= 60 THEN '31_60' WHEN age <= 90 THEN '61_90' ELSE '91_plus' END AS aging_bucket,
       s AS invoice_status, count(*) AS invoice_count, count(DISTINCT account_id) AS account_count
FROM (SELECT lower(status) AS s, DATE '{as_of}' - invoice_date AS age, account_id FROM latest_invoices
      WHERE lower(status) IN ('pending', 'failed') AND invoice_date <= DATE '{as_of}')
GROUP BY 1, 2""")

FAILED_PAYMENT_RATE_BY_MONTH = _register("failed_payment_rate_by_month", """
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS invoice_count,
       count(*) FILTER (WHERE f) AS failed_count, CAST(count(*) FILTER (WHERE f) AS DOUBLE) / count(*) AS failed_rate
FROM (SELECT invoice_id, arg_max_null(invoice_date, loaded_at) AS d, coalesce(bool_or(lower(status) = 'failed'), FALSE) AS f
      FROM raw_invoices GROUP BY invoice_id)
WHERE d IS NOT NULL GROUP BY 1""")

DUNNING_RECOVERY = _register("dunning_recovery", """
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS failed_invoices,
       count(*) FILTER (WHERE coalesce(last_paid > first_failed, FALSE)) AS recovered_invoices,
       CAST(count(*) FILTER (WHERE coalesce(last_paid > first_failed, FALSE)) AS DOUBLE) / count(*) AS recovery_rate
FROM (SELECT invoice_id,
             min(loaded_at) FILTER (WHERE lower(status) = 'failed' AND invoice_date IS NOT NULL) AS first_failed,
             arg_min(invoice_date, loaded_at) FILTER (WHERE lower(status) = 'failed' AND invoice_date IS NOT NULL) AS d,
             max(loaded_at) FILTER (WHERE lower(status) = 'paid') AS last_paid
      FROM raw_invoices GROUP BY invoice_id)
WHERE first_failed IS NOT NULL GROUP BY 1""")

LATE_INVOICE_REPORT = _register("late_invoice_report", """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_start,
       CASE WHEN dl < 86400000000 THEN 'under_1d' WHEN dl < 7 * 86400000000 THEN '1d_7d'
            WHEN dl < 30 * 86400000000 THEN '7d_30d' ELSE '30d_plus' END AS delay_bucket,
       count(*) AS invoice_count
FROM (SELECT invoice_date, epoch_us(loaded_at) - epoch_us(CAST(invoice_date AS TIMESTAMP)) AS dl
      FROM raw_invoices WHERE invoice_date IS NOT NULL)
GROUP BY 1, 2""")

DUPLICATE_INVOICE_REPORT = _register("duplicate_invoice_report", """
SELECT invoice_id, count(*) AS row_count, count(DISTINCT loaded_at) AS version_count,
       count(*) - count(DISTINCT loaded_at) AS exact_repeat_count, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, arg_max_null(status, loaded_at) AS latest_status
FROM raw_invoices GROUP BY invoice_id HAVING count(*) >= 2""")

SUBSCRIPTION_HISTORY_SCD2 = _register("subscription_history_scd2", """
SELECT subscription_id, account_id, plan_name, plan_interval, plan_price, start_date, end_date, cancelled_at,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM raw_subscriptions)
WINDOW w AS (PARTITION BY subscription_id ORDER BY loaded_at)""")

# --- data quality -------------------------------------------------------------------------
CHECK_NOT_NULL = _register("check_not_null", """,
nn(relation, column_name, failures) AS (
  SELECT 'stg_accounts', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM raw_accounts
  UNION ALL SELECT 'stg_subscriptions', 'subscription_id', count(*) FILTER (WHERE subscription_id IS NULL) FROM raw_subscriptions
  UNION ALL SELECT 'stg_subscriptions', 'plan_interval', count(*) FILTER (WHERE plan_interval IS NULL) FROM raw_subscriptions
  UNION ALL SELECT 'stg_subscriptions', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM raw_subscriptions
  UNION ALL SELECT 'stg_invoices', 'invoice_id', count(*) FILTER (WHERE invoice_id IS NULL) FROM raw_invoices
  UNION ALL SELECT 'stg_invoices', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM raw_invoices
  UNION ALL SELECT 'stg_invoices', 'subscription_id', count(*) FILTER (WHERE subscription_id IS NULL) FROM raw_invoices
  UNION ALL SELECT 'stg_invoices', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM raw_invoices
  UNION ALL SELECT 'stg_invoices', 'invoice_status', count(*) FILTER (WHERE status IS NULL) FROM raw_invoices
  UNION ALL SELECT 'stg_invoices', 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM raw_invoices
  UNION ALL SELECT 'stg_exchange_rates', 'rate_date', count(*) FILTER (WHERE rate_date IS NULL) FROM raw_exchange_rates
  UNION ALL SELECT 'stg_exchange_rates', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM raw_exchange_rates)
SELECT relation, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM nn""")

CHECK_UNIQUE = _register("check_unique", """
SELECT 'stg_accounts' AS relation, 'account_id' AS column_name, account_id AS value, count(*) AS occurrences
FROM raw_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) >= 2
UNION ALL SELECT 'stg_subscriptions', 'subscription_id', subscription_id, count(*)
FROM raw_subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) >= 2
UNION ALL SELECT 'stg_invoices', 'invoice_id', invoice_id, count(*)
FROM raw_invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) >= 2""")

CHECK_ACCEPTED_VALUES = _register("check_accepted_values", """
SELECT 'stg_accounts' AS relation, 'account_status' AS column_name, account_status AS value, count(*) AS occurrences
FROM stg_accounts WHERE account_status NOT IN ('active', 'cancelled', 'trial') GROUP BY 3
UNION ALL SELECT 'stg_subscriptions', 'plan_name', plan_name, count(*)
FROM fct_subscription WHERE plan_name NOT IN ('starter', 'pro', 'enterprise') GROUP BY 3
UNION ALL SELECT 'stg_subscriptions', 'plan_interval', plan_interval, count(*)
FROM fct_subscription WHERE plan_interval NOT IN ('monthly', 'annual') GROUP BY 3
UNION ALL SELECT 'stg_invoices', 'invoice_status', invoice_status, count(*)
FROM stg_invoices WHERE invoice_status NOT IN ('paid', 'pending', 'failed') GROUP BY 3""")

CHECK_RELATIONSHIPS = _register("check_relationships", """,
rel(relation, column_name, parent, failures) AS (
  SELECT 'stg_subscriptions', 'account_id', 'stg_accounts.account_id', count(*) FROM raw_subscriptions s
  WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = s.account_id)
  UNION ALL
  SELECT 'stg_invoices', 'account_id', 'stg_accounts.account_id', count(*) FROM raw_invoices i
  WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = i.account_id)
  UNION ALL
  SELECT 'stg_invoices', 'subscription_id', 'stg_subscriptions.subscription_id', count(*) FROM raw_invoices i
  WHERE subscription_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM raw_subscriptions s WHERE s.subscription_id = i.subscription_id))
SELECT relation, column_name, parent, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM rel""")

CHECK_ACCEPTED_RANGE = _register("check_accepted_range", """,
rng(relation, column_name, failures) AS (
  SELECT 'stg_subscriptions', 'plan_price', count(*) FILTER (WHERE plan_price <= 0) FROM raw_subscriptions
  UNION ALL SELECT 'stg_invoices', 'amount', count(*) FILTER (WHERE amount <= 0) FROM raw_invoices
  UNION ALL SELECT 'stg_exchange_rates', 'rate_to_usd', count(*) FILTER (WHERE rate_to_usd <= 0) FROM raw_exchange_rates
  UNION ALL SELECT 'fct_subscription', 'mrr_amount', count(*) FILTER (WHERE mrr_amount <= 0) FROM fct_subscription
  UNION ALL SELECT 'invoice_usd', 'amount_usd', count(*) FILTER (WHERE amount_usd <= 0) FROM invoice_usd
  UNION ALL SELECT 'account_monthly_mrr', 'total_mrr', count(*) FILTER (WHERE total_mrr < 0) FROM account_monthly_mrr)
SELECT relation, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM rng""")

CHECK_UNIQUE_COMBINATION = _register("check_unique_combination", """
SELECT rate_date, currency, count(*) AS occurrences FROM stg_rates GROUP BY 1, 2 HAVING count(*) >= 2""")

CHECK_MRR_RECONCILIATION = _register("check_mrr_reconciliation", """,
run AS (SELECT CAST(date_trunc('month', DATE '{as_of}') AS DATE) AS m),
sides AS (
  SELECT (SELECT CAST(coalesce(sum(current_mrr), 0) AS DECIMAL(18,6)) FROM fct_account_monthly_mrr, run
          WHERE month_start = run.m) AS fact_mrr,
         (SELECT CAST(coalesce(sum(mrr_amount), 0) AS DECIMAL(18,6)) FROM fct_subscription, run
          WHERE is_active OR end_date IS NULL OR end_date > last_day(run.m)) AS subscription_mrr)
SELECT fact_mrr, subscription_mrr,
       CASE WHEN abs(fact_mrr - subscription_mrr) <= abs(fact_mrr) * 0.001 THEN 'pass' ELSE 'warn' END AS status
FROM sides""")

INVOICE_VALIDATION_QUARANTINE = _register("invoice_validation_quarantine", """
SELECT invoice_id, loaded_at, reasons FROM (
  SELECT invoice_id, loaded_at, list_filter([
      CASE WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount' END,
      CASE WHEN status IS NULL OR lower(status) NOT IN ('paid', 'pending', 'failed') THEN 'bad_status' END,
      CASE WHEN account_id IS NULL THEN 'null_account_id' END,
      CASE WHEN currency IS NULL THEN 'null_currency' END,
      CASE WHEN invoice_date IS NULL THEN 'null_invoice_date' END,
      CASE WHEN subscription_id IS NULL THEN 'null_subscription_id' END,
      CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM raw_accounts WHERE account_id IS NOT NULL)
           THEN 'unknown_account' END,
      CASE WHEN subscription_id IS NOT NULL
            AND subscription_id NOT IN (SELECT subscription_id FROM raw_subscriptions WHERE subscription_id IS NOT NULL)
           THEN 'unknown_subscription' END], lambda x: x IS NOT NULL) AS reasons
  FROM raw_invoices)
WHERE len(reasons) > 0""")

SUBSCRIPTION_VALIDATION_QUARANTINE = _register("subscription_validation_quarantine", """
SELECT subscription_id, loaded_at, reasons FROM (
  SELECT subscription_id, loaded_at, list_filter([
      CASE WHEN plan_interval IS NULL OR lower(plan_interval) NOT IN ('monthly', 'annual') THEN 'bad_interval' END,
      CASE WHEN plan_name IS NULL OR lower(plan_name) NOT IN ('starter', 'pro', 'enterprise') THEN 'bad_plan_name' END,
      CASE WHEN plan_price IS NULL OR plan_price <= 0 THEN 'bad_price' END,
      CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL AND end_date <= start_date THEN 'end_not_after_start' END,
      CASE WHEN account_id IS NULL THEN 'null_account_id' END,
      CASE WHEN start_date IS NULL THEN 'null_start_date' END,
      CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM raw_accounts WHERE account_id IS NOT NULL)
           THEN 'unknown_account' END], lambda x: x IS NOT NULL) AS reasons
  FROM raw_subscriptions)
WHERE len(reasons) > 0""")

FULL_REFRESH = _register("full_refresh", """
SELECT 'dim_account' AS mart, count(*) AS row_count FROM raw_accounts
UNION ALL SELECT 'fct_subscription', count(*) FROM raw_subscriptions
UNION ALL SELECT 'fct_invoice', count(*) FROM invoice_usd
UNION ALL SELECT 'fct_account_monthly_mrr', count(*) FROM fct_account_monthly_mrr""")

# --- streams: their final results equal these batch statements --------------------------------
INVOICE_STREAM_TO_USD = _register("invoice_stream_to_usd", "SELECT * FROM invoice_usd")

DAILY_BILLINGS_STREAM = _register("daily_billings_stream", """
SELECT invoice_date, upper(currency) AS currency,
       count(*) FILTER (WHERE NOT late) AS invoice_count,
       CAST(sum(amount) FILTER (WHERE NOT late) AS DECIMAL(22,6)) AS amount_total,
       count(*) FILTER (WHERE late) AS late_count
FROM (SELECT *, loaded_at >= CAST(invoice_date AS TIMESTAMP) + INTERVAL 8 DAY AS late
      FROM raw_invoices WHERE invoice_date IS NOT NULL)
GROUP BY 1, 2""")

LIVE_MRR_BY_PLAN_STREAM = _register("live_mrr_by_plan_stream", f", {_LATEST_SUBS}" + """
SELECT lower(plan_name) AS plan_name,
       CAST(sum(CASE WHEN lower(plan_interval) = 'monthly' THEN CAST(plan_price AS DECIMAL(18,6))
                     WHEN lower(plan_interval) = 'annual' THEN CAST(round(plan_price / 12, 6) AS DECIMAL(18,6)) END)
            AS DECIMAL(18,6)) AS mrr,
       count(*) AS active_subscription_count
FROM latest_subscriptions WHERE end_date IS NULL AND cancelled_at IS NULL GROUP BY 1""")

FAILED_PAYMENT_ALERTS_STREAM = _register("failed_payment_alerts_stream", """,
firsts AS (SELECT account_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month_start, invoice_id,
                  min(loaded_at) AS t
           FROM raw_invoices
           WHERE lower(status) = 'failed' AND account_id IS NOT NULL AND invoice_date IS NOT NULL
           GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id, month_start ORDER BY t, invoice_id) AS rn,
                  count(*) OVER (PARTITION BY account_id, month_start) AS n FROM firsts)
SELECT account_id, month_start, n AS failed_count, t AS first_alert_at FROM ranked WHERE rn = 2""")

# --- features ---------------------------------------------------------------------------------
ACCOUNT_FEATURES = _register("account_features", """,
run AS (SELECT CAST(date_trunc('month', DATE '{as_of}') AS DATE) AS m),
rev AS (SELECT account_id,
          CAST(coalesce(max(current_mrr) FILTER (WHERE month_start = run.m), 0) AS DECIMAL(18,6)) AS mrr_now,
          CAST(coalesce(max(current_mrr) FILTER (WHERE month_start = CAST(run.m - INTERVAL 3 MONTH AS DATE)), 0)
               AS DECIMAL(18,6)) AS mrr_3m_ago,
          count(*) FILTER (WHERE current_mrr > 0) AS paying_months
        FROM fct_account_monthly_mrr, run WHERE account_id IS NOT NULL GROUP BY account_id),
pay AS (SELECT account_id, count(DISTINCT invoice_id) FILTER (WHERE is_failed) AS failed_90d,
               count(DISTINCT invoice_id) FILTER (WHERE invoice_status = 'paid') AS paid_90d
        FROM fct_invoice
        WHERE account_id IS NOT NULL AND invoice_date BETWEEN CAST(DATE '{as_of}' - INTERVAL 90 DAY AS DATE) AND DATE '{as_of}'
        GROUP BY account_id),
pl AS (SELECT account_id, count(DISTINCT plan_name) AS active_plans FROM fct_subscription WHERE is_active GROUP BY 1),
ctry AS (SELECT account_id, min(upper(country)) AS country_code FROM raw_accounts GROUP BY 1)
SELECT rev.account_id, mrr_now, mrr_3m_ago, paying_months, coalesce(failed_90d, 0) AS failed_90d,
       coalesce(paid_90d, 0) AS paid_90d, coalesce(active_plans, 0) AS active_plans,
       coalesce(ctry.country_code, 'UNKNOWN') AS country_code
FROM rev LEFT JOIN pay ON pay.account_id = rev.account_id LEFT JOIN pl ON pl.account_id = rev.account_id
LEFT JOIN ctry ON ctry.account_id = rev.account_id""")

# --- building blocks --------------------------------------------------------------------------
SOURCE_SCAN = _register("source_scan", "SELECT * FROM raw_invoices")
STG_ACCOUNTS = _register("stg_accounts", "SELECT * FROM stg_accounts")
INT_ACCOUNT = _register("int_account", "SELECT * FROM stg_accounts")
STG_SUBSCRIPTIONS = _register("stg_subscriptions", """
SELECT subscription_id, account_id, plan_name, plan_interval, plan_price, start_date, end_date, cancelled_at
FROM fct_subscription""")
SUBSCRIPTION_PRICED = _register("subscription_priced", "SELECT * FROM fct_subscription")
STG_INVOICES = _register("stg_invoices", """
SELECT invoice_id, account_id, subscription_id, amount, currency, invoice_status, invoice_date, paid_at FROM stg_invoices""")
STG_EXCHANGE_RATES = _register("stg_exchange_rates", "SELECT * FROM stg_rates")
MONTHLY_AMOUNT = _register("monthly_amount", "SELECT subscription_id, plan_interval, plan_price, mrr_amount FROM fct_subscription")
TO_USD = _register("to_usd", "SELECT invoice_id, currency, amount, amount_usd FROM invoice_usd")
MRR_MOVEMENT = _register("mrr_movement", """
SELECT f.*, a.active_subscription_count FROM fct_account_monthly_mrr f
JOIN account_monthly_mrr a ON a.account_id IS NOT DISTINCT FROM f.account_id AND a.month_start = f.month_start""")
PUBLISH_VIEWS = _register("publish_views", """
SELECT plan_name, count(*) AS subscriptions, CAST(sum(mrr_amount) AS DECIMAL(18,6)) AS mrr
FROM fct_subscription GROUP BY plan_name""")
CSV_EXPORT = _register("csv_export", """
SELECT plan_name, CAST(sum(mrr_amount) AS DECIMAL(18,6)) AS mrr, count(*) AS active_subscription_count
FROM fct_subscription WHERE is_active GROUP BY plan_name""")
PUBLISH_TABLES = _register("publish_tables", REFERENCE_SQL["full_refresh"][len(_PRELUDE):])

# --- recognition, restatement, lifetimes and profiles -------------------------------------------
_LATEST = """, latest_subscriptions AS (
  SELECT * FROM raw_subscriptions
  QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY loaded_at DESC) = 1),
latest_invoices AS (
  SELECT * FROM raw_invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1)
"""
# Days served by every annual invoice, with the daily share as a whole number of 10^-12 dollars.
REVENUE_RECOGNITION_SCHEDULE = _register("revenue_recognition_schedule", _LATEST + """,
annual AS (
  SELECT i.invoice_id, i.invoice_date,
         CAST(i.invoice_date + INTERVAL 1 YEAR AS DATE) - i.invoice_date AS days,
         CAST(min(CASE WHEN upper(i.currency) = 'USD' THEN CAST(i.amount AS DECIMAL(25,12))
                       ELSE CAST(CAST(i.amount AS DECIMAL(25,12)) * r.rate_to_usd AS DECIMAL(25,12)) END)
              * CAST(1000000000000 AS DECIMAL(13,0)) AS HUGEINT) AS units
  FROM latest_invoices i
  JOIN latest_subscriptions s ON s.subscription_id = i.subscription_id AND lower(s.plan_interval) = 'annual'
  LEFT JOIN stg_rates r ON r.currency = upper(i.currency) AND r.rate_date = i.invoice_date
  WHERE i.invoice_date IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT *, CAST(sign(units) AS HUGEINT) * ((2 * abs(units) + days) // (2 * days)) AS share FROM annual),
served AS (SELECT *, unnest(range(0, days)) AS k FROM shares)
SELECT invoice_date + CAST(k AS INTEGER) AS service_date, count(*) AS invoice_count,
       count(*) - count(share) AS unconverted_count,
       CAST(CAST(coalesce(sum(share), 0) AS DECIMAL(26,0)) * CAST('0.000000000001' AS DECIMAL(12,12)) AS DECIMAL(38,12)) AS recognized_usd,
       CAST(CAST(coalesce(sum(share * (days - 1 - k)), 0) AS DECIMAL(26,0)) * CAST('0.000000000001' AS DECIMAL(12,12)) AS DECIMAL(38,12)) AS deferred_usd
FROM served GROUP BY 1""")
MONTH_CLOSE_RESTATEMENT = _register("month_close_restatement", """,
closed AS (SELECT * FROM month_spine WHERE month_end < DATE '{as_of}'),
states AS (
  SELECT 'close' AS kind, month_start, month_end, month_end AS known FROM closed
  UNION ALL SELECT 'now', month_start, month_end, DATE '{as_of}' FROM closed),
known AS (
  SELECT t.kind, t.month_start, t.month_end, s.* FROM states t JOIN raw_subscriptions s ON CAST(s.loaded_at AS DATE) <= t.known
  QUALIFY row_number() OVER (PARTITION BY t.kind, t.month_start, s.subscription_id ORDER BY s.loaded_at DESC) = 1),
priced AS (
  SELECT kind, month_start, account_id,
         sum(CASE WHEN lower(plan_interval) = 'monthly' THEN CAST(plan_price AS DECIMAL(18,6))
                  WHEN lower(plan_interval) = 'annual' THEN CAST(round(plan_price / 12, 6) AS DECIMAL(18,6)) END) AS mrr
  FROM known WHERE account_id IS NOT NULL AND start_date <= month_end AND (end_date IS NULL OR end_date > month_end)
  GROUP BY ALL),
both_states AS (
  SELECT month_start, account_id, coalesce(sum(mrr) FILTER (WHERE kind = 'close'), 0) AS at_close,
         coalesce(sum(mrr) FILTER (WHERE kind = 'now'), 0) AS now
  FROM priced GROUP BY ALL)
SELECT c.month_start, CAST(coalesce(sum(at_close), 0) AS DECIMAL(18,6)) AS mrr_at_close,
       CAST(coalesce(sum(now), 0) AS DECIMAL(18,6)) AS mrr_now,
       CAST(coalesce(sum(now) - sum(at_close), 0) AS DECIMAL(18,6)) AS restatement,
       count(*) FILTER (WHERE at_close <> now) AS restated_accounts
FROM closed c LEFT JOIN both_states USING (month_start) GROUP BY 1""")
PLAN_SURVIVAL_CURVE = _register("plan_survival_curve", _LATEST + """,
lives AS (
  SELECT lower(plan_name) AS plan_name, coalesce(end_date <= DATE '{as_of}', FALSE) AS has_ended,
         datediff('month', start_date, CASE WHEN end_date <= DATE '{as_of}' THEN end_date ELSE DATE '{as_of}' END) AS life
  FROM latest_subscriptions
  WHERE start_date <= DATE '{as_of}' AND (end_date IS NULL OR end_date > start_date)),
months AS (SELECT plan_name, unnest(range(0, max(life) + 1)) AS m FROM lives GROUP BY 1),
counts AS (
  SELECT months.plan_name, m, count(*) FILTER (WHERE life >= m) AS at_risk, count(*) FILTER (WHERE has_ended AND life = m) AS ended
  FROM months JOIN lives ON lives.plan_name IS NOT DISTINCT FROM months.plan_name GROUP BY ALL)
SELECT plan_name, CAST(m AS INTEGER) AS months_since_start, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY plan_name ORDER BY m) AS survival_rate
FROM counts""")
UNBILLED_PERIODS = _register("unbilled_periods", _LATEST + """,
plans AS (
  SELECT *, CASE lower(plan_interval) WHEN 'monthly' THEN 1 WHEN 'annual' THEN 12 END AS step
  FROM latest_subscriptions WHERE start_date <= DATE '{as_of}'),
due AS (
  SELECT *, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS due_date
  FROM (SELECT *, unnest(range(0, datediff('month', start_date, DATE '{as_of}') + 1, step)) AS k FROM plans WHERE step IS NOT NULL))
SELECT subscription_id, due_date, account_id, plan_price AS unbilled_usd FROM due
WHERE due_date <= DATE '{as_of}' AND (end_date IS NULL OR due_date < end_date)
  AND NOT EXISTS (SELECT 1 FROM latest_invoices i WHERE i.subscription_id = due.subscription_id
                  AND date_trunc('month', i.invoice_date) = date_trunc('month', due.due_date))""")
INVOLUNTARY_CHURN_BY_MONTH = _register("involuntary_churn_by_month", _LATEST + """,
churned AS (
  SELECT *, EXISTS (SELECT 1 FROM latest_invoices i WHERE i.account_id = f.account_id AND lower(i.status) = 'failed'
                    AND i.invoice_date BETWEEN CAST(f.month_end - INTERVAL 3 MONTH AS DATE) AND f.month_end) AS failed
  FROM fct_account_monthly_mrr f WHERE mrr_movement_category = 'churned')
SELECT month_start, count(*) AS churned_accounts, count(*) FILTER (WHERE failed) AS involuntary_accounts,
       CAST(sum(previous_mrr) AS DECIMAL(18,6)) AS churned_mrr,
       CAST(coalesce(sum(previous_mrr) FILTER (WHERE failed), 0) AS DECIMAL(18,6)) AS involuntary_mrr
FROM churned GROUP BY 1""")

RECEIVABLES_ROLL_FORWARD = _register("receivables_roll_forward", _LATEST + f", {_USABLE_RATES}," + """
ledger AS (
  SELECT upper(currency) AS c, amount, invoice_date AS d,
         CASE WHEN lower(status) = 'paid' THEN greatest(coalesce(CAST(paid_at AS DATE), invoice_date), invoice_date) END AS settled
  FROM latest_invoices
  WHERE amount IS NOT NULL AND invoice_date <= DATE '{as_of}' AND lower(status) IN ('paid', 'pending', 'failed')),
known AS (SELECT * FROM ledger l WHERE c = 'USD' OR EXISTS (SELECT 1 FROM usable_rates u WHERE u.c = l.c AND u.d <= l.d)),
months AS (
  SELECT CAST(m AS DATE) AS month_start, least(last_day(m), DATE '{as_of}') AS closing
  FROM (SELECT unnest(generate_series((SELECT CAST(date_trunc('month', min(d)) AS TIMESTAMP) FROM ledger),
                                      date_trunc('month', CAST('{as_of}' AS TIMESTAMP)), INTERVAL 1 MONTH)) AS m)),
moves AS (
  SELECT 'invoiced' AS kind, CAST(date_trunc('month', d) AS DATE) AS month_start, d AS day, c, amount FROM known
  UNION ALL SELECT 'collected', CAST(date_trunc('month', settled) AS DATE), settled, c, amount FROM known WHERE settled <= DATE '{as_of}'
  UNION ALL SELECT 'open', month_start, closing, c, amount FROM months JOIN known ON d <= closing AND (settled IS NULL OR settled > closing)),
valued AS (
  SELECT kind, month_start,
         CAST(CASE WHEN m.c = 'USD' THEN amount ELSE CAST(amount AS DECIMAL(25,12)) * u.r END AS DECIMAL(25,12)) AS usd
  FROM moves m ASOF LEFT JOIN usable_rates u ON u.c = m.c AND m.day >= u.d),
sums AS (
  SELECT month_start, coalesce(sum(usd) FILTER (WHERE kind = 'invoiced'), 0) AS invoiced,
         coalesce(sum(usd) FILTER (WHERE kind = 'collected'), 0) AS collected, coalesce(sum(usd) FILTER (WHERE kind = 'open'), 0) AS closing
  FROM months LEFT JOIN valued USING (month_start) GROUP BY 1),
ledgers AS (SELECT *, coalesce(lag(closing) OVER (ORDER BY month_start), 0) AS opening FROM sums)
SELECT month_start, opening, invoiced, collected, closing - opening - invoiced + collected, closing,
       (SELECT count(*) FROM ledger WHERE date_trunc('month', d) = month_start)
       - (SELECT count(*) FROM known WHERE date_trunc('month', d) = month_start)
FROM ledgers""")
# Payments as whole numbers of 10^-12 dollars, so the value per account is rounded only once.
COHORT_LIFETIME_VALUE = _register("cohort_lifetime_value", _LATEST + """,
joined AS (
  SELECT account_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month
  FROM raw_accounts GROUP BY 1 HAVING CAST(min(created_at) AS DATE) <= DATE '{as_of}'),
payments AS (
  SELECT i.invoice_id, j.account_id, cohort_month, greatest(CAST(date_trunc('month', paid_at) AS DATE), cohort_month) AS paid_month,
         CAST(min(CASE WHEN upper(i.currency) = 'USD' THEN CAST(i.amount AS DECIMAL(25,12))
                       ELSE CAST(CAST(i.amount AS DECIMAL(25,12)) * r.rate_to_usd AS DECIMAL(25,12)) END)
              * CAST(1000000000000 AS DECIMAL(13,0)) AS HUGEINT) AS units
  FROM latest_invoices i JOIN joined j ON j.account_id = i.account_id
  LEFT JOIN stg_rates r ON r.currency = upper(i.currency) AND r.rate_date = i.invoice_date
  WHERE lower(status) = 'paid' AND CAST(paid_at AS DATE) <= DATE '{as_of}' GROUP BY ALL),
grid AS (
  SELECT cohort_month, accounts, unnest(range(0, datediff('month', cohort_month, DATE '{as_of}') + 1)) AS k
  FROM (SELECT cohort_month, count(*) AS accounts FROM joined GROUP BY 1)),
totals AS (
  SELECT g.cohort_month, k, accounts, count(DISTINCT account_id) AS payers, coalesce(sum(units), 0) AS units
  FROM grid g LEFT JOIN payments p ON p.cohort_month = g.cohort_month AND datediff('month', p.cohort_month, paid_month) <= k
  GROUP BY ALL)
SELECT cohort_month, CAST(k AS INTEGER), accounts, payers,
       CAST(CAST(units AS DECIMAL(26,0)) * CAST('0.000000000001' AS DECIMAL(12,12)) AS DECIMAL(38,12)),
       CAST(CAST(sign(units) * ((2 * abs(units) + accounts * 10000000000) // (2 * accounts * 10000000000)) AS DECIMAL(16,0))
            * CAST('0.01' AS DECIMAL(2,2)) AS DECIMAL(18,2))
FROM totals""")
REPAIR_BROKEN_KEYS = _register("repair_broken_keys", _LATEST + """,
account_keys AS (SELECT upper(trim(account_id, ' ')) AS folded, min(account_id) AS new_key
                 FROM raw_accounts GROUP BY 1 HAVING count(DISTINCT account_id) = 1),
plan_keys AS (SELECT upper(trim(subscription_id, ' ')) AS folded, min(subscription_id) AS new_key
              FROM raw_subscriptions GROUP BY 1 HAVING count(DISTINCT subscription_id) = 1),
plan_accounts AS (
  SELECT subscription_id, loaded_at, account_id AS old_key, k.new_key,
         NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = s.account_id) AS broken
  FROM raw_subscriptions s LEFT JOIN account_keys k ON k.folded = upper(trim(s.account_id, ' '))),
invoice_plans AS (
  SELECT i.*, k.new_key AS new_plan,
         NOT EXISTS (SELECT 1 FROM raw_subscriptions s WHERE s.subscription_id = i.subscription_id) AS broken_plan,
         NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = i.account_id) AS broken_account
  FROM raw_invoices i LEFT JOIN plan_keys k ON k.folded = upper(trim(i.subscription_id, ' '))),
owners AS (
  SELECT DISTINCT l.subscription_id, CASE WHEN broken THEN new_key ELSE old_key END AS owner
  FROM latest_subscriptions l JOIN plan_accounts p ON p.subscription_id = l.subscription_id AND p.loaded_at = l.loaded_at)
SELECT DISTINCT 'raw_subscriptions' AS relation, subscription_id AS row_id, loaded_at, 'account_id' AS column_name, old_key, new_key
FROM plan_accounts WHERE broken
UNION ALL SELECT DISTINCT 'raw_invoices', invoice_id, loaded_at, 'subscription_id', subscription_id, new_plan FROM invoice_plans WHERE broken_plan
UNION ALL SELECT DISTINCT 'raw_invoices', invoice_id, loaded_at, 'account_id', account_id, coalesce(k.new_key, o.owner)
FROM invoice_plans i LEFT JOIN account_keys k ON k.folded = upper(trim(i.account_id, ' '))
LEFT JOIN owners o ON o.subscription_id = CASE WHEN broken_plan THEN new_plan ELSE i.subscription_id END
WHERE broken_account""")


def _fact_of(rows: str) -> str:
    """Revenue per account and month of the given raw rows, over their own calendar."""
    return f"""(
  SELECT a.account_id, CAST(m.ms AS DATE) AS month_start, coalesce(sum(f.mrr_amount), 0) AS mrr
  FROM (SELECT DISTINCT account_id FROM raw_subscriptions WHERE {rows}) a
  CROSS JOIN (SELECT unnest(generate_series((SELECT CAST(date_trunc('month', min(start_date)) AS TIMESTAMP)
                                             FROM raw_subscriptions WHERE {rows}),
                                            date_trunc('month', CAST('{{as_of}}' AS TIMESTAMP)), INTERVAL 1 MONTH)) AS ms) m
  LEFT JOIN (SELECT account_id, start_date, end_date,
                    CASE WHEN lower(plan_interval) = 'monthly' THEN CAST(plan_price AS DECIMAL(18,6))
                         WHEN lower(plan_interval) = 'annual' THEN CAST(round(plan_price / 12, 6) AS DECIMAL(18,6)) END AS mrr_amount
             FROM raw_subscriptions WHERE {rows}) f
    ON f.account_id = a.account_id AND f.start_date <= last_day(m.ms) AND (f.end_date IS NULL OR f.end_date > last_day(m.ms))
  GROUP BY ALL)"""


INCREMENTAL_FACT_REFRESH = _register("incremental_fact_refresh", f"""
SELECT coalesce(n.account_id, o.account_id) AS account_id, coalesce(n.month_start, o.month_start) AS month_start,
       CAST(coalesce(o.mrr, 0) AS DECIMAL(18,6)) AS old_mrr, CAST(coalesce(n.mrr, 0) AS DECIMAL(18,6)) AS new_mrr
FROM {_fact_of("CAST(loaded_at AS DATE) < date_trunc('month', DATE '{as_of}' - INTERVAL 1 MONTH)")} o
FULL JOIN {_fact_of("CAST(loaded_at AS DATE) <= DATE '{as_of}'")} n
  ON n.account_id = o.account_id AND n.month_start = o.month_start
WHERE coalesce(o.mrr, 0) <> coalesce(n.mrr, 0)""")


def _profile(table: str, column: str, text: bool) -> str:
    padded = f"count(*) FILTER (WHERE starts_with({column}, ' ') OR ends_with({column}, ' '))" if text else "0"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count, {padded} AS padded_count FROM {table}"
    )


PROFILE_RAW_TABLES = _register("profile_raw_tables", " UNION ALL ".join(
    _profile(table, field.name, field.dataType.typeName() == "string")
    for table, schema in RAW_SCHEMAS.items() for field in schema
))
