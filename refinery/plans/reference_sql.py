"""DuckDB statements that state what the order queries return.

Each constant is a self-contained DuckDB query over tables registered as
views under their own names (``raw_orders``, ``web_orders``,
``daily_sales``). They are an independent statement of the expected results,
written in a different engine's SQL, and the test suite compares the Spark
jobs with them. Money is summed as DECIMAL(38,6) and means are rounded in
integer micro-units, which is exact for amounts with up to six decimals.
Instants are returned as plain UTC timestamps.
"""

from __future__ import annotations

# The accepted order-time grammar, anchored (same as the Spark parser's).
_P = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$"


def _parse(col: str) -> str:
    """DuckDB expression: order-time text to a plain UTC timestamp, NULL when invalid."""
    def g(i: int) -> str:
        return f"regexp_extract({col}, '{_P}', {i})"

    canonical = (
        f"{g(1)} || ' ' || coalesce(nullif({g(2)}, ''), '00:00:00') || '.' || rpad(left({g(3)}, 6), 6, '0') || "
        f"CASE WHEN {g(4)} IN ('', 'Z') THEN '+00:00' ELSE {g(4)} END"
    )
    return (
        f"(CASE WHEN regexp_matches({col}, '{_P}') "
        f"THEN try_strptime({canonical}, '%Y-%m-%d %H:%M:%S.%f%z') AT TIME ZONE 'UTC' END)"
    )


def _norm(col: str) -> str:
    return f"upper(trim({col}, ' '))"


def _valid_amount(col: str = "amount") -> str:
    return f"({col} > 0 AND NOT isinf({col}) AND NOT isnan({col}))"


def _money_sum(col: str = "amount") -> str:
    return f"CAST(round(sum(CAST({col} AS DECIMAL(38,6))), 2) AS DOUBLE)"


def _money_mean(col: str = "amount") -> str:
    micros = f"CAST(sum(CAST({col} AS DECIMAL(38,6))) * 1000000 AS HUGEINT)"
    return f"CAST((2 * {micros} + count({col}) * 10000) // (20000 * count({col})) AS DOUBLE) / 100"


_AT = "TIMESTAMP '2025-07-01 06:00:00'"

# Raw rows with the parsed instant and normalized codes.
_PARSED = f"""
parsed AS (
  SELECT order_id, order_ts, customer_id, {_norm('country')} AS country, amount,
         {_norm('status')} AS status, landed_at, source_file,
         {_parse('order_ts')} AS order_timestamp
  FROM raw_orders
)"""

_SILVER = f"""
{_PARSED},
valid AS (
  SELECT * FROM parsed
  WHERE order_timestamp IS NOT NULL AND customer_id IS NOT NULL
    AND {_valid_amount()} AND status IN ('COMPLETED', 'PENDING')
),
silver AS (
  SELECT order_id, order_timestamp, customer_id, country, amount, status,
         'run-0001' AS ingestion_run_id, {_AT} AS ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY order_timestamp DESC NULLS LAST, customer_id ASC NULLS LAST, country ASC NULLS LAST,
               amount ASC NULLS LAST, status ASC NULLS LAST) AS rn
    FROM valid)
  WHERE rn = 1
)"""

_GOLD = f"""
{_SILVER},
gold AS (
  SELECT CAST(order_timestamp AS DATE) AS order_date, country,
         count(order_id) AS order_count,
         {_money_sum()} AS revenue,
         {_money_mean()} AS average_order_value,
         {_AT} AS calculated_at
  FROM silver GROUP BY 1, 2
)"""

DAILY_SALES_PER_COUNTRY_SQL = f"WITH {_GOLD}\nSELECT * FROM gold"

SILVER_ORDERS_SQL = f"WITH {_SILVER}\nSELECT * FROM silver"

PARSED_ORDER_TIMES_SQL = f"SELECT order_id, order_ts, {_parse('order_ts')} AS order_timestamp FROM raw_orders"

UTC_ORDER_DATES_SQL = (
    f"SELECT order_id, order_timestamp, CAST(order_timestamp AS DATE) AS order_date "
    f"FROM (SELECT order_id, {_parse('order_ts')} AS order_timestamp FROM raw_orders)"
)

NORMALIZED_CODES_SQL = (
    f"SELECT order_id, order_ts, customer_id, {_norm('country')} AS country, amount, {_norm('status')} AS status, "
    f"landed_at AT TIME ZONE 'UTC' AS landed_at, source_file FROM raw_orders"
)

_RAW_COLS = (
    "order_id, order_ts, customer_id, country, amount, status, landed_at AT TIME ZONE 'UTC' AS landed_at, source_file"
)

RAW_ORDERS_WITH_LINEAGE_SQL = (
    f"SELECT {_RAW_COLS}, 'run-0001' AS ingestion_run_id, {_AT} AS ingested_at FROM raw_orders"
)

RAW_ORDERS_TYPED_SQL = f"SELECT {_RAW_COLS} FROM raw_orders"

SILVER_COLUMNS_PROJECTED_SQL = (
    f"SELECT order_id, {_parse('order_ts')} AS order_timestamp, customer_id, {_norm('country')} AS country, "
    f"amount, {_norm('status')} AS status, 'run-0001' AS ingestion_run_id, {_AT} AS ingested_at FROM raw_orders"
)

ORDERS_WITH_TIME_AND_CUSTOMER_SQL = (
    f"SELECT * FROM (SELECT {_RAW_COLS}, {_parse('order_ts')} AS order_timestamp FROM raw_orders) "
    f"WHERE order_timestamp IS NOT NULL AND customer_id IS NOT NULL"
)

ORDERS_WITH_POSITIVE_AMOUNT_SQL = f"SELECT {_RAW_COLS} FROM raw_orders WHERE amount > 0"

ORDERS_WITH_ALLOWED_STATUS_SQL = (
    f"SELECT order_id, order_ts, customer_id, country, amount, {_norm('status')} AS status, "
    f"landed_at AT TIME ZONE 'UTC' AS landed_at, source_file FROM raw_orders "
    f"WHERE {_norm('status')} IN ('COMPLETED', 'PENDING')"
)

ORDERS_MEETING_ALL_RULES_SQL = (
    f"SELECT * FROM (SELECT {_RAW_COLS}, {_parse('order_ts')} AS order_timestamp FROM raw_orders) "
    f"WHERE {_valid_amount()} AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL"
)

LATEST_ROW_PER_ORDER_ID_SQL = f"""
SELECT order_id, order_ts, customer_id, country, amount, status, landed_at, source_file, order_timestamp
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_timestamp DESC NULLS LAST, order_ts ASC NULLS LAST, customer_id ASC NULLS LAST,
             country ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST,
             landed_at ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
  FROM (SELECT {_RAW_COLS}, {_parse('order_ts')} AS order_timestamp FROM raw_orders))
WHERE rn = 1"""

DISTINCT_ORDERS_PER_COUNTRY_STATUS_SQL = (
    f"SELECT {_norm('country')} AS country, {_norm('status')} AS status, count(DISTINCT order_id) AS order_count "
    f"FROM raw_orders GROUP BY 1, 2"
)

REVENUE_PER_COUNTRY_SQL = (
    f"SELECT {_norm('country')} AS country, {_money_sum()} AS revenue, count(*) AS rows "
    f"FROM raw_orders WHERE {_valid_amount()} GROUP BY 1"
)

AVERAGE_ORDER_VALUE_PER_COUNTRY_SQL = (
    f"SELECT {_norm('country')} AS country, {_money_mean()} AS average_order_value "
    f"FROM raw_orders WHERE {_valid_amount()} GROUP BY 1"
)

COUNTRY_CODE_VARIANTS_SQL = (
    f"SELECT country, {_norm('country')} AS normalized, count(*) AS rows FROM raw_orders GROUP BY 1"
)

BRONZE_DEFECT_PROFILE_SQL = f"""
WITH p AS (
  SELECT order_id, {_parse('order_ts')} IS NULL AS bad_time, customer_id IS NULL AS null_customer,
         NOT coalesce({_valid_amount()}, false) AS bad_amount,
         NOT coalesce({_norm('status')} IN ('COMPLETED', 'PENDING'), false) AS bad_status
  FROM raw_orders)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE bad_time) AS bad_time,
       count(*) FILTER (WHERE null_customer) AS null_customer,
       count(*) FILTER (WHERE bad_amount) AS bad_amount,
       count(*) FILTER (WHERE bad_status) AS bad_status,
       count(*) FILTER (WHERE NOT (bad_time OR null_customer OR bad_amount OR bad_status)) AS passing_rows,
       (SELECT count(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids
FROM p"""

REJECTED_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT {_RAW_COLS},
         list_filter([
           CASE WHEN {_parse('order_ts')} IS NULL THEN 'time' END,
           CASE WHEN customer_id IS NULL THEN 'customer' END,
           CASE WHEN NOT coalesce({_valid_amount()}, false) THEN 'amount' END,
           CASE WHEN NOT coalesce({_norm('status')} IN ('COMPLETED', 'PENDING'), false) THEN 'status' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM raw_orders)
WHERE len(reasons) > 0"""

SILVER_CHECKS_SQL = f"""
WITH {_SILVER}
SELECT * FROM (
  SELECT 'not_empty' AS "check", CAST(count(*) AS DOUBLE) AS observed, CAST(NULL AS DOUBLE) AS expected,
         count(*) > 0 AS passed FROM silver
  UNION ALL
  SELECT 'null_order_id', CAST(count(*) FILTER (WHERE order_id IS NULL) AS DOUBLE), 0.0,
         count(*) FILTER (WHERE order_id IS NULL) = 0 FROM silver
  UNION ALL
  SELECT 'duplicate_order_id',
         CAST(count(*) - count(DISTINCT order_id) - count(*) FILTER (WHERE order_id IS NULL) AS DOUBLE), 0.0,
         count(*) - count(DISTINCT order_id) - count(*) FILTER (WHERE order_id IS NULL) = 0 FROM silver
  UNION ALL
  SELECT 'null_time', CAST(count(*) FILTER (WHERE order_timestamp IS NULL) AS DOUBLE), 0.0,
         count(*) FILTER (WHERE order_timestamp IS NULL) = 0 FROM silver
  UNION ALL
  SELECT 'non_positive_amount', CAST(count(*) FILTER (WHERE amount <= 0) AS DOUBLE), 0.0,
         count(*) FILTER (WHERE amount <= 0) = 0 FROM silver)"""

LAYER_RECONCILIATION_SQL = f"""
WITH {_GOLD}
SELECT (SELECT count(*) FROM raw_orders) AS bronze_rows,
       (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(*) FROM gold) AS gold_rows,
       (SELECT count(DISTINCT order_id) FROM silver) AS silver_orders,
       (SELECT CAST(sum(order_count) AS BIGINT) FROM gold) AS gold_orders,
       (SELECT {_money_sum()} FROM silver) AS silver_revenue,
       (SELECT CAST(round(sum(CAST(revenue AS DECIMAL(38,6))), 2) AS DOUBLE) FROM gold) AS gold_revenue"""

MONTHLY_SALES_PER_COUNTRY_SQL = f"""
WITH {_SILVER}
SELECT CAST(date_trunc('month', CAST(order_timestamp AS DATE)) AS DATE) AS order_month, country,
       count(order_id) AS order_count, {_money_sum()} AS revenue, {_money_mean()} AS average_order_value
FROM silver GROUP BY 1, 2"""

CUSTOMER_REVENUE_TOP_100_SQL = f"""
WITH {_SILVER}
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS position, customer_id, order_count, revenue
FROM (SELECT customer_id, count(order_id) AS order_count, {_money_sum()} AS revenue FROM silver GROUP BY 1)
QUALIFY position <= 100"""

COUNTRY_STATUS_REVENUE_SQL = f"""
WITH {_SILVER}
SELECT country, status, count(order_id) AS order_count, {_money_sum()} AS revenue FROM silver GROUP BY 1, 2"""

STATUS_MIX_PER_DAY_SQL = f"""
WITH {_PARSED}
SELECT CAST(order_timestamp AS DATE) AS order_date, status, count(*) AS records,
       count(DISTINCT order_id) AS orders
FROM parsed WHERE order_timestamp IS NOT NULL GROUP BY 1, 2"""

LANDING_FILE_AUDIT_SQL = f"""
WITH {_PARSED}
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE order_timestamp IS NOT NULL AND customer_id IS NOT NULL
                        AND {_valid_amount()} AND status IN ('COMPLETED', 'PENDING')) AS passing_rows,
       min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at, max(landed_at) AT TIME ZONE 'UTC' AS last_landed_at
FROM parsed GROUP BY 1"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {_PARSED}, d AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date, order_timestamp,
         (epoch_us(landed_at AT TIME ZONE 'UTC') - epoch_us(order_timestamp)) / 3600000000.0 AS delay_hours
  FROM parsed)
SELECT landing_date, count(*) AS records,
       count(*) FILTER (WHERE order_timestamp IS NULL) AS unparsed,
       count(*) FILTER (WHERE delay_hours > 24) AS late,
       max(delay_hours) AS max_delay_hours
FROM d GROUP BY 1"""

DUPLICATE_DELIVERIES_SQL = """
SELECT order_id, count(*) AS deliveries,
       count(DISTINCT (order_ts, customer_id, country, amount, status)) AS versions,
       count(DISTINCT source_file) AS files,
       min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at, max(landed_at) AT TIME ZONE 'UTC' AS last_landed_at
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

# Web orders: parse the time, keep finite positive amounts with a parsed time.
_WEB_CLEAN = f"""
web_clean AS (
  SELECT * FROM (SELECT order_id, order_ts, country, amount, {_parse('order_ts')} AS order_timestamp
                 FROM web_orders)
  WHERE {_valid_amount()} AND order_timestamp IS NOT NULL
)"""

WEB_ORDERS_CLEAN_SQL = f"WITH {_WEB_CLEAN}\nSELECT * FROM web_clean"

WEB_COUNTRY_SUMMARY_SQL = (
    f"WITH {_WEB_CLEAN}\nSELECT country, count(DISTINCT order_id) AS order_count, {_money_sum()} AS revenue "
    f"FROM web_clean GROUP BY 1"
)

WEB_EXPECTATION_FAILURES_SQL = f"""
WITH f AS (
  SELECT NOT coalesce({_valid_amount()}, false) AS bad_amount, {_parse('order_ts')} IS NULL AS bad_time
  FROM web_orders)
SELECT 'valid_amount' AS rule, count(*) FILTER (WHERE bad_amount) AS failed FROM f
UNION ALL SELECT 'valid_timestamp', count(*) FILTER (WHERE bad_time) FROM f
UNION ALL SELECT 'dropped', count(*) FILTER (WHERE bad_amount OR bad_time) FROM f
UNION ALL SELECT 'kept', count(*) FILTER (WHERE NOT (bad_amount OR bad_time)) FROM f"""

# Stored daily sales.
_DS_COLS = (
    "order_date, country, order_count, revenue, average_order_value, calculated_at AT TIME ZONE 'UTC' AS calculated_at"
)

DAILY_SALES_RULE_VIOLATIONS_SQL = """
SELECT 'non_positive_revenue' AS rule, count(*) FILTER (WHERE revenue <= 0) AS violations FROM daily_sales
UNION ALL SELECT 'zero_orders', count(*) FILTER (WHERE order_count = 0) FROM daily_sales
UNION ALL SELECT 'missing_country', count(*) FILTER (WHERE country IS NULL) FROM daily_sales
UNION ALL SELECT 'missing_revenue', count(*) FILTER (WHERE revenue IS NULL) FROM daily_sales"""

DAILY_SALES_NOT_EMPTY_SQL = """
SELECT 'not_empty' AS "check", CAST(count(*) AS DOUBLE) AS observed, CAST(NULL AS DOUBLE) AS expected,
       count(*) > 0 AS passed FROM daily_sales"""

DAILY_SALES_NO_BAD_REVENUE_SQL = """
SELECT 'no_bad_revenue' AS "check", CAST(count(*) FILTER (WHERE revenue <= 0) AS DOUBLE) AS observed,
       0.0 AS expected, count(*) FILTER (WHERE revenue <= 0) = 0 AS passed FROM daily_sales"""

_CONTROL = """
SELECT 'order_total' AS "check", CAST(coalesce(sum(order_count), 0) AS DOUBLE) AS observed, 3.0 AS expected,
       CAST(coalesce(sum(order_count), 0) AS DOUBLE) = 3.0 AS passed FROM daily_sales
UNION ALL
SELECT 'revenue_total', CAST(round(coalesce(sum(CAST(revenue AS DECIMAL(38,6))), 0), 2) AS DOUBLE), 175.0,
       CAST(round(coalesce(sum(CAST(revenue AS DECIMAL(38,6))), 0), 2) AS DOUBLE) = 175.0 FROM daily_sales"""

DAILY_SALES_CONTROL_TOTALS_SQL = _CONTROL

DAILY_SALES_GATE_SQL = f"""
{DAILY_SALES_NOT_EMPTY_SQL}
UNION ALL
{DAILY_SALES_NO_BAD_REVENUE_SQL}
UNION ALL
{_CONTROL}"""

DAILY_SALES_METRICS_SQL = """
SELECT count(*) AS row_count, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS order_count,
       CAST(round(coalesce(sum(CAST(revenue AS DECIMAL(38,6))), 0), 2) AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE revenue <= 0) AS invalid_revenue_rows
FROM daily_sales"""

DAILY_SALES_RESTAMPED_SQL = (
    f"SELECT order_date, country, order_count, revenue, average_order_value, {_AT} AS calculated_at FROM daily_sales"
)

_REPORT_ORDER = "revenue DESC NULLS LAST, country ASC NULLS FIRST, order_date ASC"

DAILY_SALES_IN_REPORT_ORDER_SQL = (
    f"SELECT {_DS_COLS}, row_number() OVER (ORDER BY {_REPORT_ORDER}) AS position FROM daily_sales"
)

DAILY_SALES_TOP_100_BY_REVENUE_SQL = f"{DAILY_SALES_IN_REPORT_ORDER_SQL} QUALIFY position <= 100"

DAILY_SALES_TOP_10_BY_ORDERS_SQL = (
    f"SELECT {_DS_COLS}, row_number() OVER (ORDER BY order_count DESC, revenue DESC NULLS LAST, "
    f"order_date ASC, country ASC NULLS FIRST) AS position FROM daily_sales QUALIFY position <= 10"
)

DAILY_SALES_STORED_SQL = f"SELECT {_DS_COLS} FROM daily_sales"

WEB_ORDERS_STORED_SQL = "SELECT order_id, order_ts, country, amount FROM web_orders"

GOLD_DRIFT_SQL = f"""
WITH {_GOLD},
versions AS (SELECT DISTINCT order_date, country, order_count, revenue, average_order_value FROM daily_sales),
stored AS (SELECT *, count(*) OVER (PARTITION BY order_date, country) > 1 AS conflicting FROM versions
           QUALIFY row_number() OVER (PARTITION BY order_date, country ORDER BY order_count NULLS FIRST,
                                      revenue NULLS FIRST, average_order_value NULLS FIRST) = 1),
j AS (
  SELECT coalesce(s.order_date, b.order_date) AS order_date, coalesce(s.country, b.country) AS country,
         s.order_count AS stored_order_count, s.revenue AS stored_revenue, s.average_order_value AS stored_average_order_value,
         b.order_count AS built_order_count, b.revenue AS built_revenue, b.average_order_value AS built_average_order_value,
         CASE WHEN s.conflicting THEN ['conflicting_rows'] ELSE [] END ||
         CASE WHEN b.order_date IS NULL THEN ['missing_in_build']
              WHEN s.order_date IS NULL THEN ['missing_in_stored']
              ELSE list_filter([
                CASE WHEN s.order_count IS DISTINCT FROM b.order_count THEN 'order_count' END,
                CASE WHEN s.revenue IS DISTINCT FROM b.revenue THEN 'revenue' END,
                CASE WHEN s.average_order_value IS DISTINCT FROM b.average_order_value THEN 'average_order_value' END
              ], lambda x: x IS NOT NULL) END AS drift
  FROM stored s FULL JOIN gold b ON s.order_date = b.order_date AND s.country IS NOT DISTINCT FROM b.country)
SELECT order_date, country, stored_order_count, stored_revenue, stored_average_order_value,
       built_order_count, built_revenue, built_average_order_value, drift
FROM j WHERE len(drift) > 0"""

WEB_CONFLICTING_ORDERS_SQL = f"""
WITH {_WEB_CLEAN}
SELECT country, order_id, count(*) AS deliveries, min(amount) AS min_amount, max(amount) AS max_amount
FROM web_clean WHERE order_id IS NOT NULL
GROUP BY 1, 2 HAVING min(amount) < max(amount)"""

LAYER_WRITE_AUDIT_SQL = f"""
WITH {_GOLD}
SELECT 'raw_orders' AS source, 'bronze_orders' AS target, 'run-0001' AS run_id,
       (SELECT count(*) FROM raw_orders) AS rows_written
UNION ALL SELECT 'bronze_orders', 'silver_orders', 'run-0001', (SELECT count(*) FROM silver)
UNION ALL SELECT 'silver_orders', 'gold_daily_sales', 'run-0001', (SELECT count(*) FROM gold)"""

RERUN_DIFFERENCES_SQL = f"""
WITH {_GOLD}
SELECT 'silver' AS layer, (SELECT count(*) FROM silver) AS rows_a, (SELECT count(*) FROM silver) AS rows_b,
       0 AS differing
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold), (SELECT count(*) FROM gold), 0"""

SILVER_WITH_ORDER_DATE_SQL = f"WITH {_SILVER}\nSELECT *, CAST(order_timestamp AS DATE) AS order_date FROM silver"

WEB_PUBLISHED_DATASETS_SQL = f"""
WITH {_WEB_CLEAN}
SELECT 'raw' AS dataset, (SELECT count(*) FROM web_orders) AS row_count,
       'Web orders as delivered, unchanged' AS description
UNION ALL SELECT 'clean', (SELECT count(*) FROM web_clean), 'Web orders that pass both rules'
UNION ALL SELECT 'summary', (SELECT count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) FROM web_clean),
                 'Distinct web orders and revenue per country as sent'"""

PUBLISHED_CLEAN_WEB_ORDERS_SQL = f"""
WITH {_WEB_CLEAN}
SELECT 'refinery_pub.clean_web_orders' AS table_name, 'Web orders that pass both rules' AS description,
       count(*) AS row_count FROM web_clean"""

# The order in which silver keeps one valid record per order id.
_KEPT_FIRST = (
    "order_timestamp DESC, customer_id ASC NULLS LAST, country ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST"
)

ORDER_STATES_SQL = f"""
WITH {_PARSED},
records AS (
  SELECT * FROM parsed WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id, order_timestamp
    ORDER BY landed_at DESC, customer_id ASC NULLS LAST, country ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST) = 1
),
states AS (
  SELECT *, row_number() OVER w AS nth,
         lag(customer_id) OVER w IS NOT DISTINCT FROM customer_id AND lag(country) OVER w IS NOT DISTINCT FROM country
           AND lag(amount) OVER w IS NOT DISTINCT FROM amount AND lag(status) OVER w IS NOT DISTINCT FROM status AS same
  FROM records WINDOW w AS (PARTITION BY order_id ORDER BY order_timestamp)
)
SELECT order_id, row_number() OVER w AS version, customer_id, country, amount, status,
       order_timestamp AS valid_from, lead(order_timestamp) OVER w AS valid_to
FROM states WHERE nth = 1 OR NOT same
WINDOW w AS (PARTITION BY order_id ORDER BY order_timestamp)"""

# Silver once for every month, from the records landed before its end.
RESTATED_MONTHS_SQL = f"""
WITH {_SILVER},
months AS (SELECT DISTINCT date_trunc('month', order_timestamp) AS m FROM valid),
snapshots AS (
  SELECT m, v.* FROM months JOIN valid v ON v.landed_at AT TIME ZONE 'UTC' < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, order_id ORDER BY {_KEPT_FIRST}) = 1
),
both_sides AS (
  SELECT m, country, order_id, amount, true AS at_close FROM snapshots WHERE date_trunc('month', order_timestamp) = m
  UNION ALL
  SELECT date_trunc('month', order_timestamp), country, order_id, amount, false FROM silver
)
SELECT CAST(m AS DATE) AS order_month, country,
       count(order_id) FILTER (at_close) AS orders_at_close, count(order_id) FILTER (NOT at_close) AS orders_now,
       coalesce(CAST(round(sum(CAST(amount AS DECIMAL(38,6))) FILTER (at_close), 2) AS DOUBLE), 0) AS revenue_at_close,
       coalesce(CAST(round(sum(CAST(amount AS DECIMAL(38,6))) FILTER (NOT at_close), 2) AS DOUBLE), 0) AS revenue_now
FROM both_sides
WHERE m + INTERVAL 1 MONTH <= (SELECT max(landed_at) AT TIME ZONE 'UTC' FROM raw_orders)
GROUP BY 1, 2"""

# Silver as of every record's landing day, compared with silver of the landing day before.
SILVER_CHANGES_SQL = f"""
WITH {_SILVER},
landed AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM valid),
days AS (SELECT DISTINCT order_id, day FROM landed),
as_of AS (
  SELECT d.day AS refresh_date, l.* FROM days d JOIN landed l ON l.order_id IS NOT DISTINCT FROM d.order_id AND l.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.order_id, d.day ORDER BY {_KEPT_FIRST}) = 1
),
compared AS (
  SELECT *, row_number() OVER w = 1 AS is_new,
         lag(row(order_timestamp, customer_id, country, amount, status)) OVER w
           IS NOT DISTINCT FROM row(order_timestamp, customer_id, country, amount, status) AS same
  FROM as_of WINDOW w AS (PARTITION BY order_id ORDER BY refresh_date)
)
SELECT refresh_date, order_id, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change,
       order_timestamp, customer_id, country, amount, status
FROM compared WHERE is_new OR NOT same"""

RETENTION_COHORTS_SQL = f"""
WITH {_SILVER},
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_timestamp) AS m FROM silver),
cohorts AS (SELECT customer_id, min(m) AS first_month FROM active GROUP BY 1)
SELECT CAST(first_month AS DATE) AS cohort_month, date_diff('month', first_month, m) AS month_offset,
       any_value(size) AS cohort_size, count(*) AS active_customers
FROM active JOIN cohorts USING (customer_id)
JOIN (SELECT first_month, count(*) AS size FROM cohorts GROUP BY 1) USING (first_month)
GROUP BY 1, 2"""

ACTIVE_CUSTOMERS_SQL = f"""
WITH {_SILVER},
visits AS (SELECT DISTINCT country, customer_id, CAST(order_timestamp AS DATE) AS d FROM silver),
seen AS (SELECT country, customer_id, d + CAST(later AS INTEGER) AS day FROM visits, range(0, 28) AS r(later))
SELECT day, country, count(DISTINCT customer_id) AS active_customers
FROM seen WHERE day <= (SELECT max(d) FROM visits) GROUP BY 1, 2"""

CHANNEL_SALES_SQL = f"""
WITH {_SILVER},
web AS (
  SELECT order_id, order_timestamp, country, amount
  FROM (SELECT order_id, {_parse('order_ts')} AS order_timestamp, {_norm('country')} AS country, amount FROM web_orders)
  WHERE order_timestamp IS NOT NULL AND {_valid_amount()}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp DESC, country ASC NULLS LAST, amount) = 1
),
orders AS (
  SELECT order_id, order_timestamp, country, amount, false AS web FROM silver
  UNION ALL SELECT order_id, order_timestamp, country, amount, true FROM web
)
SELECT CAST(order_timestamp AS DATE) AS order_date, country, count(order_id) AS order_count, {_money_sum()} AS revenue,
       count(order_id) FILTER (web) AS web_order_count,
       coalesce({_money_sum('CASE WHEN web THEN amount END')}, 0) AS web_revenue
FROM orders GROUP BY 1, 2"""

CANCELLED_SALES_SQL = f"""
WITH {_SILVER},
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM parsed p WHERE p.order_id = s.order_id AND p.status = 'CANCELLED'
                    AND p.order_timestamp >= s.order_timestamp) AS gone
  FROM silver s
)
SELECT CAST(order_timestamp AS DATE) AS order_date, country, count(order_id) AS order_count, {_money_sum()} AS revenue,
       count(order_id) FILTER (gone) AS cancelled_orders,
       coalesce({_money_sum('CASE WHEN gone THEN amount END')}, 0) AS cancelled_revenue
FROM marked GROUP BY 1, 2"""


# Daily sales from all records beside those without the deliveries of 6 o'clock in 2024.
GOLD_AFTER_RECALL_SQL = f"""
WITH {_SILVER},
remaining AS (
  SELECT * FROM valid
  WHERE NOT (source_file LIKE 'landing/orders/2024/%' AND source_file LIKE '%/06/batch-%')
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_KEPT_FIRST}) = 1
),
before AS (SELECT CAST(order_timestamp AS DATE) AS d, country AS c, count(order_id) AS n, {_money_sum()} AS r FROM silver GROUP BY 1, 2),
after AS (SELECT CAST(order_timestamp AS DATE) AS d, country AS c, count(order_id) AS n, {_money_sum()} AS r FROM remaining GROUP BY 1, 2)
SELECT coalesce(b.d, a.d) AS order_date, coalesce(b.c, a.c) AS country, b.n AS orders_before, a.n AS orders_after,
       b.r AS revenue_before, a.r AS revenue_after
FROM before b FULL JOIN after a ON a.d = b.d AND a.c IS NOT DISTINCT FROM b.c
WHERE b.n IS DISTINCT FROM a.n OR b.r IS DISTINCT FROM a.r"""


# Gold as of the end of 2023.
GOLD_OF_2023_SQL = DAILY_SALES_PER_COUNTRY_SQL.replace(
    "FROM raw_orders", "FROM raw_orders WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'"
).replace(_AT, "TIMESTAMP '2024-01-01 06:00:00'")

SILVER_WITHOUT_INACTIVE_IDS_SQL = f"""
WITH {_SILVER},
inactive AS (
  SELECT customer_id FROM raw_orders WHERE customer_id <> ''
  GROUP BY 1 HAVING max(landed_at) < TIMESTAMPTZ '2022-07-01 00:00:00+00'
)
SELECT order_id, order_timestamp, CASE WHEN customer_id IN (FROM inactive) THEN '' ELSE customer_id END AS customer_id,
       country, amount, status
FROM silver"""
