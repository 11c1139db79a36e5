"""SQL fragments (DuckDB dialect) used to state what jobs return.

The statements built from these run in an independent SQL engine over the
same input tables, registered as views under their table names, and serve as
executable specifications in the test suite.
"""

from __future__ import annotations

TAB = "chr(9)"


def strip(c: str) -> str:
    """Remove leading and trailing spaces and tabs."""
    return f"trim({c}, ' ' || {TAB})"


def collapse(c: str) -> str:
    """Strip, then turn inner runs of spaces and tabs into one space."""
    return f"regexp_replace({strip(c)}, '[ \\t]+', ' ', 'g')"


def whole_number(c: str) -> str:
    """Digits with an optional sign, after trimming, as BIGINT; else NULL."""
    return f"CASE WHEN regexp_full_match({strip(c)}, '[+-]?[0-9]+') THEN TRY_CAST({strip(c)} AS BIGINT) END"


def iso_date(c: str) -> str:
    """A YYYY-MM-DD date, after trimming; else NULL."""
    return f"CASE WHEN regexp_full_match({strip(c)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({strip(c)} AS DATE) END"


def amount(c: str) -> str:
    """Plain digits with an optional sign and point, after trimming, as DECIMAL(18,2); else NULL."""
    return (
        f"CASE WHEN regexp_full_match({strip(c)}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST({strip(c)} AS DECIMAL(18,2)) END"
    )


def half_up_mean(total: str, n: str, out: str = "DECIMAL(18,2)") -> str:
    """``total / n`` rounded half away from zero to cents, in exact integers."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    rounded = f"sign({cents}) * ((2 * abs({cents}) + ({n})) // (2 * ({n})))"
    return f"CAST(CASE WHEN ({n}) > 0 THEN CAST({rounded} AS DECIMAL(38,0)) * 0.01 END AS {out})"


# Parsed landed transactions: ids, date and amount typed; other columns as landed.
PARSED_TXN = f"""
SELECT {whole_number('transaction_id')} AS transaction_id,
       {whole_number('customer_id')} AS customer_id,
       {iso_date('transaction_date')} AS transaction_date,
       {amount('amount')} AS amount,
       transaction_time, transaction_type, merchant, reference, channel, currency,
       source_file, landed_at
FROM txn_raw"""

# One cleaned row per transaction id (silver).
SILVER = f"""
WITH parsed AS (
  SELECT {whole_number('transaction_id')} AS transaction_id,
         {whole_number('customer_id')} AS customer_id,
         {iso_date('transaction_date')} AS transaction_date,
         {amount('amount')} AS amount,
         NULLIF(lower({strip('transaction_type')}), '') AS transaction_type,
         NULLIF(lower({strip('channel')}), '') AS channel,
         NULLIF(upper({strip('currency')}), '') AS currency,
         NULLIF({strip('merchant')}, '') AS merchant,
         landed_at
  FROM txn_raw),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY landed_at DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
                    customer_id ASC NULLS LAST, transaction_type ASC NULLS LAST, channel ASC NULLS LAST,
                    currency ASC NULLS LAST, merchant ASC NULLS LAST) AS rn
  FROM parsed
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND (amount IS NULL OR amount >= 0))
SELECT transaction_id, customer_id, transaction_date, amount,
       coalesce(transaction_type, 'unknown') AS transaction_type, channel, currency, merchant, landed_at,
       amount IS NULL AS amount_missing, transaction_date IS NULL AS transaction_date_missing
FROM ranked WHERE rn = 1"""

# One row per customer with metrics and the risk label (gold), over ``silver``.
GOLD_FROM_SILVER = f"""
SELECT customer_id, transaction_count, valued_count, failed_count, total_amount,
       {half_up_mean('total_amount', 'valued_count')} AS avg_amount,
       CASE WHEN 100 * failed_count >= 25 * transaction_count
              OR 100 * (transaction_count - valued_count) >= 10 * transaction_count THEN 'High'
            WHEN 100 * failed_count >= 18 * transaction_count THEN 'Medium'
            ELSE 'Low' END AS risk_profile
FROM (SELECT customer_id, count(*) AS transaction_count, count(amount) AS valued_count,
             count(*) FILTER (WHERE transaction_type = 'error') AS failed_count,
             CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
      FROM silver GROUP BY customer_id) m"""

GOLD = f"WITH silver AS ({SILVER}) {GOLD_FROM_SILVER}"

RISK_SUMMARY = f"""
WITH silver AS ({SILVER}), gold AS ({GOLD_FROM_SILVER})
SELECT risk_profile, count(*) AS customer_count,
       CAST({half_up_mean('sum(avg_amount)', 'count(avg_amount)', 'DECIMAL(38,2)')} AS DOUBLE) AS avg_customer_amount,
       CAST({half_up_mean('sum(total_amount)', 'sum(valued_count)', 'DECIMAL(38,2)')} AS DOUBLE) AS avg_transaction_amount
FROM gold GROUP BY risk_profile"""


def with_silver(select: str) -> str:
    """A statement over the ``silver`` rows."""
    return f"WITH silver AS ({SILVER}) {select}"


def with_gold(select: str) -> str:
    """A statement over the ``silver`` and ``gold`` rows."""
    return f"WITH silver AS ({SILVER}), gold AS ({GOLD_FROM_SILVER}) {select}"
