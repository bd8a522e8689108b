"""Reference SQL that computes the expected CRM query results from a table of record versions."""

from __future__ import annotations

from strata.functions.expected_sql import (
    count_where,
    month,
    percent_where,
    parse_iso_date,
    rounded,
    utc_time,
)

_LATEST = """
SELECT * FROM crm_records
QUALIFY row_number() OVER (PARTITION BY object_name, record_id ORDER BY system_modstamp DESC, run_no DESC) = 1"""

LIVE_RECORDS = f"SELECT * FROM ({_LATEST}) WHERE NOT is_deleted"

SILVER_OPPORTUNITIES = f"""
SELECT record_id AS opportunity_id, record_name AS opportunity_name, account_id, stage_name AS stage,
    stage_name IN ('Closed Won', 'Closed Lost') AS is_closed, stage_name = 'Closed Won' AS is_won, amount,
    {parse_iso_date("close_date")} AS close_date, lead_source, sales_rep, {utc_time("created_date")} AS created_at,
    {utc_time("system_modstamp")} AS last_modified_at
FROM ({LIVE_RECORDS}) WHERE object_name = 'Opportunity'"""

SILVER_OTHER_OBJECTS = f"""
WITH live AS (SELECT *, {utc_time("created_date")} AS created_at FROM ({LIVE_RECORDS}))
SELECT * EXCLUDE (created_at), created_at FROM (
    SELECT object_name, record_id, record_name, industry, created_at FROM live WHERE object_name = 'Account'
    UNION ALL BY NAME
    SELECT object_name, record_id, record_name, account_id, created_at FROM live WHERE object_name = 'Contact'
    UNION ALL BY NAME
    SELECT object_name, record_id, first_name, last_name, company, email, lead_status, lead_source, created_at
    FROM live WHERE object_name = 'Lead'
    UNION ALL BY NAME
    SELECT object_name, record_id, record_name, created_at FROM live WHERE object_name = 'Campaign'
)"""

ORPHAN_RECORDS = f"""
SELECT object_name, record_id, account_id,
    CASE WHEN account_id IS NULL THEN 'no_account_id'
        WHEN account_id IN (SELECT record_id FROM crm_records WHERE object_name = 'Account') THEN 'deleted_account'
        ELSE 'unknown_account' END AS reason
FROM ({LIVE_RECORDS}) child
WHERE object_name IN ('Opportunity', 'Contact')
    AND NOT EXISTS (SELECT 1 FROM ({LIVE_RECORDS}) WHERE object_name = 'Account' AND record_id = child.account_id)"""

MISSING_FIELD_BREAKDOWN = f"""
SELECT is_deleted, description, count(*) AS row_count, {count_where("lead_source IS NULL")} AS missing_source,
    {count_where("amount IS NULL")} AS missing_amount, count(DISTINCT record_id) AS distinct_records
FROM crm_records WHERE object_name = 'Opportunity' AND (lead_source IS NULL OR amount IS NULL)
GROUP BY is_deleted, description"""

VERSION_AUDIT = f"""
SELECT object_name, count(*) AS row_count, {count_where("is_deleted")} AS deleted_rows,
    count(*) - count(DISTINCT (record_id, run_no)) AS repeated_rows,
    count(DISTINCT (record_id, run_no)) - count(DISTINCT record_id) AS superseded_rows,
    count(DISTINCT record_id) FILTER (is_live IS NULL) AS dropped_records,
    count(DISTINCT record_id) FILTER (is_live) AS live_records,
    count(DISTINCT record_id) FILTER (is_live AND is_deleted) AS restored_records
FROM crm_records
LEFT JOIN (SELECT object_name, record_id, true AS is_live FROM ({LIVE_RECORDS})) USING (object_name, record_id)
GROUP BY object_name"""

LOAD_RECAP = f"""
WITH records AS (
    SELECT *, CASE object_name WHEN 'Opportunity' THEN stage_name WHEN 'Lead' THEN lead_status END AS record_state,
        {utc_time("created_date")} AS created_at
    FROM ({LIVE_RECORDS})
), counted AS (
    SELECT *, nullif(count(created_at) OVER (PARTITION BY object_name, record_state, {month("created_at")}), 0)
        AS in_month
    FROM records
)
SELECT object_name, record_state, count(*) AS record_count, count(sales_rep) AS with_sales_rep,
    {count_where("coalesce(lead_source, '') = ''")} AS without_lead_source, min(created_at) AS first_created_at,
    max(created_at) AS last_created_at, min(in_month) AS min_per_month, max(in_month) AS max_per_month
FROM counted GROUP BY object_name, record_state"""

DEAL_FUNNEL = f"""
SELECT stage,
    coalesce(list_position([
        'Prospecting', 'Qualification', 'Needs Analysis', 'Value Proposition', 'Id. Decision Makers',
        'Perception Analysis', 'Proposal/Price Quote', 'Negotiation/Review', 'Closed Won', 'Closed Lost'
    ], stage), 99) AS stage_order,
    CASE WHEN stage IN ('Closed Won', 'Closed Lost') THEN stage ELSE 'Open' END AS stage_type,
    count(*) AS opportunity_count, sum(amount) AS total_amount, {rounded("avg(amount)", 2)} AS avg_amount,
    {count_where("amount IS NULL")} AS opportunities_missing_amount
FROM ({SILVER_OPPORTUNITIES}) GROUP BY stage"""

DEAL_STAGE_MOVES = f"""
WITH entries AS (
    SELECT *, {utc_time("system_modstamp")}::DATE AS day FROM crm_records
    WHERE object_name = 'Opportunity' AND NOT is_deleted
    WINDOW deal AS (PARTITION BY record_id ORDER BY system_modstamp, run_no)
    QUALIFY row_number() OVER deal = 1 OR lag(stage_name) OVER deal IS DISTINCT FROM stage_name
), moves AS (
    SELECT lag(stage_name) OVER deal AS from_stage, stage_name AS to_stage, day - lag(day) OVER deal AS days
    FROM entries WINDOW deal AS (PARTITION BY record_id ORDER BY system_modstamp, run_no)
    QUALIFY row_number() OVER deal > 1
)
SELECT from_stage, to_stage, count(*) AS move_count, median(days)::DOUBLE AS median_days_in_stage
FROM moves GROUP BY from_stage, to_stage"""

_OUTCOME_AGGREGATES = f"""count(*) AS closed_count, {count_where("is_won")} AS won_count,
    {percent_where("is_won")} AS win_rate_pct, sum(CASE WHEN is_won THEN amount ELSE 0 END) AS won_amount"""

WIN_RATE_BY_LEAD_SOURCE = f"""
SELECT coalesce(lead_source, '(none)') AS lead_source, {_OUTCOME_AGGREGATES}
FROM ({SILVER_OPPORTUNITIES}) WHERE is_closed GROUP BY 1"""

REP_PERFORMANCE = f"""
SELECT sales_rep, {_OUTCOME_AGGREGATES}, {rounded("avg(amount) FILTER (is_won)", 2)} AS avg_won_deal_size
FROM ({SILVER_OPPORTUNITIES}) WHERE is_closed GROUP BY sales_rep"""

_CYCLE_AGGREGATES = f"""count(*) AS won_count, {rounded("avg(days)", 1)} AS avg_cycle_days,
    median(days)::DOUBLE AS median_cycle_days, min(days) AS min_cycle_days, max(days) AS max_cycle_days"""

DEAL_VELOCITY = f"""
WITH won AS (SELECT *, (close_date - created_at::DATE)::INT AS days FROM ({SILVER_OPPORTUNITIES}) WHERE is_won)
SELECT 'Overall' AS dimension, 'All' AS dimension_value, {_CYCLE_AGGREGATES} FROM won
UNION ALL SELECT 'Sales Rep', sales_rep, {_CYCLE_AGGREGATES} FROM won GROUP BY 2
UNION ALL SELECT 'Lead Source', coalesce(lead_source, '(none)'), {_CYCLE_AGGREGATES} FROM won GROUP BY 2"""

BOOKINGS_TREND = f"""
SELECT {month("close_date")} AS booking_month, count(*) AS deals_won, sum(amount) AS bookings_amount,
    {rounded("avg(amount)", 2)} AS avg_deal_size
FROM ({SILVER_OPPORTUNITIES}) WHERE is_won GROUP BY booking_month"""

INCOMPLETE_OPPORTUNITIES = """
SELECT record_id AS opportunity_id, run_no, is_deleted, lead_source, amount, description,
    is_deleted IS false AND rank() OVER (PARTITION BY record_id ORDER BY system_modstamp DESC, run_no DESC) = 1
        AS needs_repair
FROM crm_records WHERE object_name = 'Opportunity' QUALIFY lead_source IS NULL OR amount IS NULL"""

OPEN_DEAL_WATERFALL = """
WITH runs AS (SELECT DISTINCT run_no AS run FROM crm_records), states AS (
    SELECT run, record_id, coalesce(amount, 0)::DECIMAL(36, 8) AS value,
        CASE WHEN is_deleted IS NOT false THEN 'deleted' WHEN stage_name = 'Closed Won' THEN 'won'
            WHEN stage_name = 'Closed Lost' THEN 'lost' ELSE 'open' END AS status
    FROM crm_records JOIN runs ON run_no <= run WHERE object_name = 'Opportunity'
    QUALIFY row_number() OVER (PARTITION BY run, record_id ORDER BY system_modstamp DESC, run_no DESC) = 1
), steps AS (
    SELECT *, lag(status) OVER deal IS NOT DISTINCT FROM 'open' AS was_open, lag(value) OVER deal AS earlier
    FROM states WINDOW deal AS (PARTITION BY record_id ORDER BY run)
), moves AS (
    SELECT run, 'opening' AS movement, earlier AS amount FROM steps WHERE was_open
    UNION ALL SELECT run, 'entered', value FROM steps WHERE status = 'open' AND NOT was_open
    UNION ALL SELECT run, 'revalued', value - earlier FROM steps WHERE status = 'open' AND was_open AND value <> earlier
    UNION ALL SELECT run, status, -earlier FROM steps WHERE status <> 'open' AND was_open
    UNION ALL SELECT run, 'closing', value FROM steps WHERE status = 'open'
), lines AS (
    SELECT run, unnest(['opening', 'entered', 'revalued', 'won', 'lost', 'deleted', 'closing']) AS movement FROM runs
)
SELECT run AS run_no, movement, count(amount) AS deal_count, coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM lines LEFT JOIN moves USING (run, movement) GROUP BY run, movement"""
