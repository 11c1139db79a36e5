"""Report jobs over cleaned transactions, gold metrics, orders and the
customer dimension. The silver and gold rows are computed from the landed
transactions in the same plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import sqlparts
from ledgerflow.jobs.exercises import ORDERS_ENRICHED_SQL
from ledgerflow.jobs.workspace import fresh_schema
from ledgerflow.operators import currency, dimension, history, reports
from ledgerflow.operators.cleaning import clean_transactions
from ledgerflow.operators.relational import enrich_orders
from ledgerflow.operators.risk import gold_customer_rows
from ledgerflow.sources import tables
from ledgerflow.plans.incremental import merge_customer_dimension
from ledgerflow.session import ensure_checkpoint_dir

# Latest standardised version per customer id.
CUSTOMER_DIMENSION_LATEST_SQL = f"""
SELECT id, name, status, created_date, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, status ASC NULLS LAST,
                                                        name ASC NULLS LAST, created_date ASC NULLS LAST) AS rn
  FROM (SELECT id, NULLIF({sqlparts.collapse('name')}, '') AS name,
               NULLIF(lower({sqlparts.strip('status')}), '') AS status, created_date, updated_at
        FROM customers))
WHERE rn = 1"""

MONTHLY_CUSTOMER_SPEND_SQL = sqlparts.with_silver(
    """
SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS txn_count,
       count(amount) AS valued_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE transaction_type = 'error') AS failed_count
FROM silver WHERE transaction_date IS NOT NULL GROUP BY ALL"""
)
_IN_POUNDS = f"""
, rates AS (
  SELECT upper({sqlparts.strip('currency')}) AS currency, rate_date, rate_to_gbp FROM fx_rates
  WHERE {sqlparts.strip('currency')} <> '' AND rate_date IS NOT NULL AND rate_to_gbp > 0
  QUALIFY row_number() OVER (PARTITION BY upper({sqlparts.strip('currency')}), rate_date ORDER BY published_at DESC NULLS LAST, rate_id DESC) = 1),
in_pounds AS (
  SELECT transaction_id, customer_id, transaction_date, transaction_type, s.currency, amount,
         CASE WHEN s.currency <> 'GBP' THEN r.rate_date END AS rate_date,
         CAST(CASE WHEN s.currency = 'GBP' THEN amount ELSE round(amount * rate_to_gbp, 2) END AS DECIMAL(28,2)) AS amount_gbp
  FROM silver s ASOF LEFT JOIN rates r ON s.currency = r.currency AND s.transaction_date >= r.rate_date)"""
SILVER_AMOUNTS_GBP_SQL = sqlparts.with_silver(f"{_IN_POUNDS} SELECT * FROM in_pounds")
CUSTOMER_MONTHLY_CASH_FLOW_SQL = sqlparts.with_silver(
    f"""{_IN_POUNDS}, months AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         coalesce(sum(amount_gbp) FILTER (WHERE direction = 'credit'), 0) AS money_in,
         coalesce(sum(amount_gbp) FILTER (WHERE direction = 'debit'), 0) AS money_out,
         count(*) FILTER (WHERE direction IN ('credit', 'debit') AND amount_gbp IS NULL) AS unvalued_count
  FROM in_pounds LEFT JOIN txn_types ON transaction_type = type_code WHERE transaction_date IS NOT NULL GROUP BY ALL)
SELECT customer_id, month, money_in, money_out, money_in - money_out AS net_flow,
       sum(money_in - money_out) OVER (PARTITION BY customer_id ORDER BY month) AS running_net, unvalued_count
FROM months"""
)
DAILY_TYPE_TOTALS_SQL = sqlparts.with_silver(
    """
SELECT transaction_date, transaction_type, count(*) AS txn_count, count(amount) AS valued_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM silver WHERE transaction_date IS NOT NULL GROUP BY ALL"""
)
MERCHANT_TOTALS_SQL = sqlparts.with_silver(
    f"""
SELECT merchant_key, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, NULLIF(lower({sqlparts.collapse('merchant')}), '') AS merchant_key FROM silver)
WHERE merchant_key IS NOT NULL GROUP BY merchant_key"""
)
FAILURE_RATE_BY_CHANNEL_SQL = sqlparts.with_silver(
    """
SELECT channel, currency, count(*) AS txn_count, count(*) FILTER (WHERE transaction_type = 'error') AS failed_count,
       count(*) FILTER (WHERE transaction_type = 'error') / count(*) AS failure_share,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM silver GROUP BY ALL"""
)
CUSTOMER_ACTIVITY_SPAN_SQL = sqlparts.with_silver(
    """
SELECT customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT transaction_date) AS active_days,
       count(*) FILTER (WHERE transaction_date IS NULL) AS undated_count,
       CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS span_days
FROM silver GROUP BY customer_id"""
)
TOP_CUSTOMERS_BY_SPEND_SQL = sqlparts.with_gold(
    """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id ASC) AS INTEGER) AS spend_rank,
       customer_id, total_amount, transaction_count, risk_profile
FROM gold WHERE total_amount IS NOT NULL
ORDER BY total_amount DESC, customer_id ASC LIMIT 10"""
)
ORPHAN_TRANSACTIONS_SQL = sqlparts.with_silver(
    "SELECT * FROM silver s WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = s.customer_id)"
)
CUSTOMER_360_SQL = sqlparts.with_gold(
    f"""
, dim AS ({CUSTOMER_DIMENSION_LATEST_SQL}),
per_customer AS (SELECT customer_id, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(28,2)) AS order_total
                 FROM customer_orders GROUP BY customer_id)
SELECT d.id, d.name, d.status, coalesce(p.order_count, 0) AS order_count, p.order_total,
       coalesce(g.transaction_count, 0) AS transaction_count, g.total_amount, g.risk_profile
FROM dim d LEFT JOIN per_customer p ON p.customer_id = d.id LEFT JOIN gold g ON g.customer_id = d.id"""
)
RISK_BY_STATUS_SQL = sqlparts.with_gold(
    f"""
, dim AS ({CUSTOMER_DIMENSION_LATEST_SQL})
SELECT d.status, g.risk_profile, count(*) AS customer_count
FROM gold g LEFT JOIN dim d ON g.customer_id = d.id GROUP BY ALL"""
)
TIER_BY_STATUS_SQL = f"""
WITH dim AS ({CUSTOMER_DIMENSION_LATEST_SQL}), e AS ({ORDERS_ENRICHED_SQL})
SELECT d.status, e.spend_tier, count(*) AS order_count, CAST(sum(e.total_amount) AS DECIMAL(28,2)) AS total_amount
FROM e LEFT JOIN dim d ON e.customer_id = d.id GROUP BY ALL"""
LATE_ARRIVAL_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS row_count, count(d) AS dated_rows,
       count(*) FILTER (WHERE landed_at >= CAST(d + 3 AS TIMESTAMP)) AS late_rows,
       CAST(max(CAST(landed_at AS DATE) - d) AS INTEGER) AS max_delay_days,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (SELECT *, {sqlparts.iso_date('transaction_date')} AS d FROM txn_raw) GROUP BY source_file"""

TRANSACTION_RESENDS_SQL = f"""
WITH rows AS (
  SELECT {sqlparts.whole_number('transaction_id')} AS transaction_id,
         {sqlparts.whole_number('customer_id')} AS customer_id,
         {sqlparts.iso_date('transaction_date')} AS transaction_date,
         {sqlparts.amount('amount')} AS amount,
         NULLIF(lower({sqlparts.strip('transaction_type')}), '') AS transaction_type,
         NULLIF(lower({sqlparts.strip('channel')}), '') AS channel,
         NULLIF(upper({sqlparts.strip('currency')}), '') AS currency,
         NULLIF({sqlparts.strip('merchant')}, '') AS merchant,
         landed_at, source_file
  FROM txn_raw),
valid AS (SELECT * FROM rows
          WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND (amount IS NULL OR amount >= 0)),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at ASC NULLS LAST, {{rest}}) AS first_rn,
    row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC NULLS LAST, {{rest}}) AS last_rn,
    count(DISTINCT source_file) OVER (PARTITION BY transaction_id) AS landed_files
  FROM valid)
SELECT f.transaction_id, f.landed_files, f.landed_at AS first_landed_at, l.landed_at AS final_landed_at,
       f.amount AS first_amount, l.amount AS final_amount,
       f.transaction_date AS first_transaction_date, l.transaction_date AS final_transaction_date,
       f.customer_id AS first_customer_id, l.customer_id AS final_customer_id,
       f.amount IS DISTINCT FROM l.amount AS amount_changed,
       f.transaction_date IS DISTINCT FROM l.transaction_date AS date_changed,
       f.customer_id <> l.customer_id AS customer_changed
FROM ranked f JOIN ranked l ON f.transaction_id = l.transaction_id AND f.first_rn = 1 AND l.last_rn = 1
WHERE f.landed_files > 1""".replace(
    "{rest}",
    "transaction_date DESC NULLS LAST, amount DESC NULLS LAST, customer_id ASC NULLS LAST, "
    "transaction_type ASC NULLS LAST, channel ASC NULLS LAST, currency ASC NULLS LAST, merchant ASC NULLS LAST",
)


def transaction_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent transactions: first valid arrival against the silver survivor."""
    return reports.transaction_resends(tables.txn_raw(spark, data_dir))

REFERENCE_REUSE_SQL = f"""
SELECT reference, count(DISTINCT transaction_id) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
       count(*) AS row_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (SELECT NULLIF(upper({sqlparts.strip('reference')}), '') AS reference,
             {sqlparts.whole_number('transaction_id')} AS transaction_id,
             {sqlparts.whole_number('customer_id')} AS customer_id, landed_at
      FROM txn_raw)
WHERE reference IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY reference HAVING count(DISTINCT transaction_id) > 1"""

MERCHANT_CATEGORY_TOTALS_SQL = sqlparts.with_silver(
    f"""
SELECT category, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT merchant_key) AS merchant_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, string_split(merchant_key, ' ')[-1] AS category
      FROM (SELECT *, NULLIF(lower({sqlparts.collapse('merchant')}), '') AS merchant_key FROM silver)
      WHERE merchant_key IS NOT NULL)
GROUP BY category"""
)


def reference_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment references shared by more than one transaction id."""
    return reports.reference_reuse(tables.txn_raw(spark, data_dir))


def merchant_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, value, merchants and customers per merchant category."""
    return reports.merchant_category_totals(_silver(spark, data_dir))

RISK_LABEL_BY_MONTH_SQL = sqlparts.with_silver(
    """
, monthly AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS n,
         count(amount) AS v, count(*) FILTER (WHERE transaction_type = 'error') AS f, sum(amount) AS a
  FROM silver WHERE transaction_date IS NOT NULL GROUP BY ALL),
running AS (
  SELECT customer_id, month,
         CAST(sum(n) OVER w AS BIGINT) AS transaction_count, CAST(sum(v) OVER w AS BIGINT) AS valued_count,
         CAST(sum(f) OVER w AS BIGINT) AS failed_count, CAST(sum(a) OVER w AS DECIMAL(38,2)) AS total_amount
  FROM monthly
  WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, CASE WHEN 100 * failed_count >= 25 * transaction_count
                 OR 100 * (transaction_count - valued_count) >= 10 * transaction_count THEN 'High'
               WHEN 100 * failed_count >= 18 * transaction_count THEN 'Medium'
               ELSE 'Low' END AS risk_profile
FROM running"""
)


def risk_label_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's cumulative risk label at the end of every active month."""
    return reports.risk_label_by_month(_silver(spark, data_dir))

CUSTOMER_STATUS_HISTORY_SQL = f"""
WITH versions AS (
  SELECT DISTINCT id, updated_at, NULLIF(lower({sqlparts.strip('status')}), '') AS status FROM customers),
lagged AS (
  SELECT *, lag(status) OVER w AS prev_status, row_number() OVER w AS rn
  FROM versions
  WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, status ASC NULLS FIRST))
SELECT id, updated_at AS changed_at, CASE WHEN rn > 1 THEN prev_status END AS previous_status, status
FROM lagged WHERE rn = 1 OR prev_status IS DISTINCT FROM status"""


def customer_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a customer's standardised status, with its time."""
    ensure_checkpoint_dir(spark)
    return history.status_history(tables.customers(spark, data_dir))


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(tables.txn_raw(spark, data_dir))


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_customer_rows(_silver(spark, data_dir))


def customer_dimension_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer master, delivered in two batches (the second one
    twice), into a bucketed customer dimension table and return it: one
    latest standardised row per id."""
    customers = tables.customers(spark, data_dir)
    target = f"{fresh_schema(spark, 'dim')}.customer_dim"
    first, second = customers.randomSplit([0.5, 0.5], seed=17)
    for batch in (first, second, second):
        dim = merge_customer_dimension(spark, target, batch)
    return dim


def monthly_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, value and failures per customer and calendar month."""
    return reports.monthly_customer_spend(_silver(spark, data_dir))


def daily_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and value per transaction date and type."""
    return reports.daily_type_totals(_silver(spark, data_dir))


def merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, value and customers per merchant, name variants merged."""
    return reports.merchant_totals(_silver(spark, data_dir))


def failure_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed transactions per channel and currency."""
    return reports.failure_rate_by_channel(_silver(spark, data_dir))


def customer_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last transaction date, active days and undated rows per customer."""
    return reports.customer_activity_span(_silver(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the largest total transaction value, ranked."""
    return reports.top_customers(_gold(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions naming a customer number absent from the customer table."""
    return reports.orphan_rows(_silver(spark, data_dir), tables.customers(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known customer: latest profile, order totals and transaction risk."""
    return reports.customer_360(
        dimension.latest_versions(tables.customers(spark, data_dir)),
        tables.customer_orders(spark, data_dir),
        _gold(spark, data_dir),
    )


def risk_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold customers per standardised status and risk label."""
    return reports.risk_by_status(_gold(spark, data_dir), dimension.latest_versions(tables.customers(spark, data_dir)))


def tier_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and value per standardised customer status and spend tier."""
    return reports.tier_by_status(
        enrich_orders(tables.customer_orders(spark, data_dir)),
        dimension.latest_versions(tables.customers(spark, data_dir)),
    )


def late_arrival_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landing late, and how late, per landed file."""
    return reports.late_arrival_by_file(tables.txn_raw(spark, data_dir))


def silver_amounts_gbp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned transaction with its amount in pounds, at the rate of its day."""
    columns = ["transaction_id", "customer_id", "transaction_date", "transaction_type", "currency", "amount"]
    return currency.amounts_in_pounds(_silver(spark, data_dir).select(*columns), tables.fx_rates(spark, data_dir))


def customer_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in, money out and the running net per customer and month, in
    pounds, to judge whether a customer can afford credit."""
    return currency.monthly_cash_flow(silver_amounts_gbp(spark, data_dir), tables.txn_types(spark, data_dir))
