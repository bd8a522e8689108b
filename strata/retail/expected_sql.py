"""Reference SQL over the raw tables that defines the expected results of the retail queries."""

from __future__ import annotations

from strata.functions.expected_sql import (
    AS_OF,
    age,
    count_where,
    parse_iso_date,
    rounded,
)

_ATTRIBUTES = "product_name, category, subcategory, unit_price, cost_price"
_TOTAL_REVENUE = rounded("sum(revenue::DECIMAL(38, 8))", 2)


def _build_data_lines_sql(prefix: str) -> str:
    """Build SQL that splits the data lines of CSV files whose names start with ``prefix`` into ``fields``."""
    return f"""
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM retail_files WHERE file_name LIKE '{prefix}%.csv' AND line_no > 1 AND trim(line_text) <> ''"""


def _build_history_sql(change_condition: str) -> str:
    """Build SQL that derives all product versions by replaying the snapshots in order.

    ``change_condition`` compares the open version ``v`` with the snapshot row ``l``.
    """
    return f"""
WITH RECURSIVE snapshots AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS number,
        lead(extract_date) OVER (ORDER BY extract_date) AS valid_until
    FROM (SELECT DISTINCT extract_date FROM product_extracts)
), lines AS (
    SELECT product_id, number, extract_date AS opened, valid_until, struct_pack({_ATTRIBUTES}) AS product
    FROM product_extracts JOIN snapshots USING (extract_date) WHERE product_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id, number)
), open_versions AS (
    SELECT * FROM lines l
    WHERE NOT EXISTS (SELECT 1 FROM lines WHERE product_id = l.product_id AND number = l.number - 1)
    UNION ALL
    SELECT l.product_id, l.number, CASE WHEN {change_condition} THEN l.opened ELSE v.opened END, l.valid_until,
        CASE WHEN {change_condition} THEN l.product ELSE v.product END
    FROM open_versions v JOIN lines l ON l.product_id = v.product_id AND l.number = v.number + 1
)
SELECT sha256(opened || '|0|' || product_id)[:32] AS product_sk, product_id, product.*,
    CASE WHEN min(number) OVER version = 1 THEN DATE '2000-01-01' ELSE opened END AS effective_start_date,
    valid_until AS effective_end_date, valid_until IS NULL AS is_current
FROM open_versions WINDOW version AS (PARTITION BY product_id, opened) QUALIFY number = max(number) OVER version"""


LANDING_FILE_INVENTORY = f"""
SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, max(line_text) FILTER (line_no = 1) AS header,
    len(string_split(header, ','))::INT AS column_count,
    {count_where("line_no > 1 AND replace(line_text, ' ', '') <> ''")} AS data_rows,
    {count_where("line_no > 1 AND replace(line_text, ' ', '') <> '' AND replace(line_text, ',', '') <> ''")}
        AS non_empty_rows,
    data_rows > 0 AND non_empty_rows = 0 AS is_empty_export
FROM retail_files GROUP BY file_name"""

MALFORMED_LINES = f"""
SELECT file_name, line_no, line_text,
    CASE WHEN replace(line_text, ',', '') = '' THEN 'all_empty'
        WHEN len(fields) <> 7 THEN 'field_count'
        WHEN fields[1] IS NULL THEN 'missing_id'
        WHEN fields[5] IS NOT NULL AND {parse_iso_date("fields[5]")} IS NULL THEN 'bad_date'
        WHEN fields[7] IS NOT NULL AND {parse_iso_date("fields[7]")} IS NULL THEN 'bad_date' END AS reason
FROM ({_build_data_lines_sql("Customers")}) WHERE reason IS NOT NULL"""

BRONZE_CUSTOMERS = f"""
SELECT file_name AS source_file, fields[1] AS customer_id, fields[2] AS first_name, fields[3] AS last_name,
    fields[4] AS gender, {parse_iso_date("fields[5]")} AS birth_date, fields[6] AS city,
    {parse_iso_date("fields[7]")} AS join_date
FROM ({_build_data_lines_sql("Customers")})"""

BRONZE_STORES = f"""
SELECT fields[1] AS store_id, fields[2] AS store_name, fields[3] AS city, fields[4] AS region
FROM ({_build_data_lines_sql("Stores")})"""

SILVER_CUSTOMERS = f"""
SELECT * EXCLUDE (source_file), {age("birth_date")} AS age, ({AS_OF} - join_date)::INT AS tenure_days
FROM ({BRONZE_CUSTOMERS})"""

PRODUCT_HISTORY = _build_history_sql(
    " OR ".join(
        f"v.product.{name} <> l.product.{name}" for name in _ATTRIBUTES.split(", ")[1:]
    )
)
PRODUCT_HISTORY_NULL_SAFE = _build_history_sql("v.product IS DISTINCT FROM l.product")

PRODUCT_HISTORY_BACKFILL = f"""
SELECT * REPLACE (NULL::DATE AS effective_end_date, true AS is_current)
FROM ({PRODUCT_HISTORY}) WHERE effective_start_date = DATE '2000-01-01'"""

EXPORTED_PRODUCTS = f"""
SELECT nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name, nullif(category, '') AS category,
    nullif(subcategory, '') AS subcategory, unit_price, cost_price
FROM ({PRODUCT_HISTORY}) WHERE is_current"""

_VERSIONS_IN_SEQUENCE = f"""
SELECT *, lag(effective_end_date) OVER in_order AS previous_end, lead(effective_start_date) OVER in_order AS next_start
FROM ({PRODUCT_HISTORY}) WINDOW in_order AS (PARTITION BY product_id ORDER BY effective_start_date)"""

PRODUCT_HISTORY_AUDIT = f"""
WITH listed AS (
    SELECT DISTINCT product_id, true AS is_listed FROM product_extracts
    WHERE extract_date = (SELECT max(extract_date) FROM product_extracts)
)
SELECT product_id, count(*) AS version_count, {count_where("is_current")} AS current_version_count,
    min(effective_start_date) AS first_start_date, count(is_listed) > 0 AS in_latest_extract,
    {count_where("effective_start_date < previous_end")} AS overlap_count,
    coalesce(sum(effective_start_date - previous_end), 0)::BIGINT AS gap_days,
    overlap_count = 0 AND current_version_count = in_latest_extract::INT AS is_valid
FROM ({_VERSIONS_IN_SEQUENCE}) LEFT JOIN listed USING (product_id) GROUP BY product_id"""

_OPENED = "effective_start_date = extract_date"
_STILL_OPEN = "(is_current OR effective_end_date > extract_date)"

PRODUCT_MERGE_METRICS = f"""
SELECT extract_date, {count_where(f"{_STILL_OPEN} AND NOT {_OPENED}")} AS unchanged_count,
    {count_where(f"{_OPENED} AND previous_end = extract_date")} AS changed_count,
    {count_where(f"{_OPENED} AND previous_end IS NULL")} AS new_count,
    {count_where(f"{_OPENED} AND previous_end < extract_date")} AS reappeared_count,
    {count_where("effective_end_date = extract_date AND next_start IS DISTINCT FROM extract_date")}
        AS discontinued_count,
    count(product_id) AS total_rows, {count_where(_STILL_OPEN)} AS current_rows, 0::BIGINT AS rows_touched_on_repeat
FROM (SELECT DISTINCT extract_date FROM product_extracts)
LEFT JOIN ({_VERSIONS_IN_SEQUENCE}) ON effective_start_date <= extract_date
WHERE extract_date > (SELECT min(extract_date) FROM product_extracts) GROUP BY extract_date"""

_PRICED = f"""
SELECT *, quantity * unit_price * (1 - discount) AS revenue
FROM retail_transactions JOIN ({PRODUCT_HISTORY}) USING (product_id)
WHERE transaction_date >= effective_start_date AND (is_current OR transaction_date < effective_end_date)"""

TRANSACTIONS_POINT_IN_TIME = f"""
SELECT transaction_id, transaction_date, customer_id, product_id, store_id, quantity, discount AS discount_pct,
    payment_method, product_name, category, subcategory, unit_price AS price_at_time_of_sale,
    cost_price AS cost_at_time_of_sale, revenue
FROM ({_PRICED})"""

PRICED_ARRIVALS = f"""
SELECT transaction_id, transaction_date, product_id, effective_start_date, category, unit_price, revenue
FROM ({_PRICED})"""

TRANSACTIONS_UNPRICED = f"""
WITH history AS ({PRODUCT_HISTORY})
SELECT transaction_id, transaction_date, product_id, quantity,
    CASE WHEN transaction_date IS NULL THEN 'no_date' WHEN first_day IS NULL THEN 'unknown_product'
        WHEN transaction_date < first_day THEN 'before_first_version' ELSE 'not_listed' END AS reason
FROM retail_transactions t
LEFT JOIN (SELECT product_id, min(effective_start_date) AS first_day FROM history GROUP BY product_id)
    USING (product_id)
WHERE NOT EXISTS (
    SELECT 1 FROM history h WHERE h.product_id = t.product_id AND t.transaction_date >= effective_start_date
        AND (is_current OR t.transaction_date < effective_end_date)
)"""

PRICE_HISTORY_IMPACT = f"""
WITH changed AS (
    SELECT product_id, bool_or(is_current) AS is_listed, max(unit_price) FILTER (is_current) AS price_now
    FROM ({PRODUCT_HISTORY}) GROUP BY product_id HAVING bool_or(NOT is_current)
), sales AS (
    SELECT *, quantity::DECIMAL(20, 0) * (1 - discount::VARCHAR::DECIMAL(38, 10)) AS units,
        units * unit_price::VARCHAR::DECIMAL(38, 10) AS correct, units * price_now::VARCHAR::DECIMAL(38, 10) AS naive
    FROM ({_PRICED}) JOIN changed USING (product_id)
)
SELECT product_id, product_name, count(transaction_id) AS correct_transaction_count,
    round(sum(correct), 2)::DOUBLE AS correct_point_in_time_revenue,
    count(transaction_id) FILTER (is_listed) AS naive_transaction_count,
    round(sum(naive), 2)::DOUBLE AS naive_current_price_revenue,
    round(sum(correct) - coalesce(sum(naive), 0), 2)::DOUBLE AS revenue_discrepancy
FROM sales GROUP BY product_id, product_name"""

PRICE_IMPACT_LONG = f"""
WITH impact AS ({PRICE_HISTORY_IMPACT})
SELECT product_id, product_name, 'Correct (Point-in-Time)' AS metric_type, correct_point_in_time_revenue AS revenue,
    false AS is_no_data
FROM impact
UNION ALL
SELECT product_id, product_name, 'Naive (Current Price)', coalesce(naive_current_price_revenue, 0),
    naive_current_price_revenue IS NULL
FROM impact"""

REVENUE_BY_CATEGORY = f"""
SELECT category, count(*) AS transaction_count, sum(quantity)::BIGINT AS units_sold,
    {_TOTAL_REVENUE} AS total_revenue, {rounded("favg(revenue)", 2)} AS avg_transaction_revenue
FROM ({_PRICED}) GROUP BY category"""

CATEGORY_RESTATEMENT = f"""
SELECT sold.category, today.category AS current_category,
    CASE WHEN today.product_id IS NULL THEN 'discontinued'
        WHEN sold.category IS DISTINCT FROM today.category THEN 'reclassified' ELSE 'unchanged' END AS effect,
    count(*) AS transaction_count, {_TOTAL_REVENUE} AS total_revenue
FROM ({_PRICED}) sold LEFT JOIN ({PRODUCT_HISTORY}) today ON today.product_id = sold.product_id AND today.is_current
GROUP BY 1, 2, 3"""

REVENUE_BY_STORE = f"""
SELECT store_name, region, count(*) AS transaction_count, {_TOTAL_REVENUE} AS total_revenue
FROM ({_PRICED}) JOIN (SELECT DISTINCT store_id, store_name, region FROM ({BRONZE_STORES})) USING (store_id)
GROUP BY store_name, region"""

CUSTOMER_SPEND_SUMMARY = f"""
SELECT customer_id, city, age, count(transaction_id) AS total_transactions,
    {_TOTAL_REVENUE} AS total_spent, {rounded("favg(revenue)", 2)} AS avg_transaction_value
FROM (SELECT DISTINCT customer_id, city, age FROM ({SILVER_CUSTOMERS})) LEFT JOIN ({_PRICED}) USING (customer_id)
GROUP BY customer_id, city, age"""

TOP_CUSTOMERS = f"""
SELECT (row_number() OVER by_spend)::INT AS spend_rank, customer_id, city, total_transactions, total_spent
FROM ({CUSTOMER_SPEND_SUMMARY})
WINDOW by_spend AS (ORDER BY total_spent DESC NULLS LAST, customer_id NULLS LAST, city NULLS LAST, age NULLS LAST)
QUALIFY spend_rank <= 20"""

# Each delivery is merged as a separate snapshot under a placeholder date, which is then mapped back to the real one.
CORRECTED_PRODUCT_HISTORY = f"""
WITH delivered AS (FROM product_extracts UNION ALL BY NAME FROM product_corrections), staggered AS (
    SELECT *, DATE '2100-01-01' + (dense_rank() OVER (ORDER BY extract_date, delivery_no NULLS FIRST))::INT AS stand_in,
        dense_rank() OVER (PARTITION BY extract_date ORDER BY delivery_no NULLS FIRST) - 1 AS revision
    FROM delivered
), days AS (SELECT DISTINCT stand_in, extract_date, revision FROM staggered), history AS (
    WITH product_extracts AS (SELECT * REPLACE (stand_in AS extract_date) FROM staggered) FROM ({PRODUCT_HISTORY})
)
SELECT sha256(concat_ws('|', coalesce(opened.extract_date, (SELECT min(extract_date) FROM days)),
        coalesce(opened.revision, 0), product_id))[:32] AS product_sk,
    product_id, (row_number() OVER (PARTITION BY product_id ORDER BY history.effective_start_date))::INT AS version_no,
    {_ATTRIBUTES}, coalesce(opened.extract_date, history.effective_start_date) AS effective_start_date,
    closed.extract_date AS effective_end_date, is_current,
    coalesce(opened.extract_date = closed.extract_date, false) AS is_zero_length
FROM history LEFT JOIN days opened ON opened.stand_in = history.effective_start_date
LEFT JOIN days closed ON closed.stand_in = history.effective_end_date"""

_CORRECTED_SNAPSHOTS = """
FROM product_extracts ANTI JOIN product_corrections USING (extract_date)
UNION ALL BY NAME
(FROM product_corrections QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY extract_date))"""

RESTATED_SALES = f"""
WITH corrected AS ({_CORRECTED_SNAPSHOTS}), was AS ({PRODUCT_HISTORY}),
became AS (WITH product_extracts AS (FROM corrected) FROM ({PRODUCT_HISTORY}))
SELECT transaction_id, transaction_date, t.product_id,
    CASE WHEN was.product_id IS NULL THEN 'added' WHEN became.product_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    was.category AS category_before, became.category AS category_after,
    was.unit_price AS unit_price_before, became.unit_price AS unit_price_after,
    quantity * was.unit_price * (1 - discount) AS revenue_before,
    quantity * became.unit_price * (1 - discount) AS revenue_after
FROM retail_transactions t
LEFT JOIN was ON was.product_id = t.product_id AND transaction_date >= was.effective_start_date
    AND transaction_date < coalesce(was.effective_end_date, DATE 'infinity')
LEFT JOIN became ON became.product_id = t.product_id AND transaction_date >= became.effective_start_date
    AND transaction_date < coalesce(became.effective_end_date, DATE 'infinity')
WHERE (was.product_id, was.category, was.unit_price)
    IS DISTINCT FROM (became.product_id, became.category, became.unit_price)"""
