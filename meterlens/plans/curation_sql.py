"""SQL equivalents of the curation job outputs."""

from meterlens.plans.shared_sql import (
    COHORT_CTE,
    CUSTOMERS_CTE,
    DELIVERED_CTE,
    LOCAL_DATE_EXPR,
    PLUGS_CTES,
    parse_id_sql,
    local,
)

PREPARE_DATASET_JOB = f"""
    WITH {PLUGS_CTES}, {CUSTOMERS_CTE},
    households AS (SELECT DISTINCT * FROM household_readings),
    heaters AS (
        FROM (SELECT DISTINCT * FROM heater_readings)
        QUALIFY count(*) OVER (PARTITION BY id) >= 1440),
    timers AS (
        FROM (SELECT DISTINCT * FROM timer_readings)
        QUALIFY count(*) OVER (PARTITION BY id) >= 1440),
    with_households AS (FROM customers WHERE customer_id IN (SELECT id FROM households)),
    with_heaters AS (FROM customers WHERE customer_id IN (SELECT id FROM heaters)),
    consumers AS (
        FROM customers
        WHERE customer_id IN (SELECT id FROM households UNION SELECT id FROM heaters)),
    kept_meters AS (
        FROM meter_links WHERE {parse_id_sql("cliente")} IN (SELECT customer_id FROM with_households)),
    kept_timers AS (FROM timer_links WHERE id IN (SELECT customer_id FROM with_heaters))
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_in,
               count(*) AS rows_kept, count(DISTINCT {key_col}) AS keys_kept FROM {curated_cte}"""
    for table, curated_cte, key_col in (
        ("household_readings", "households", "id"),
        ("heater_readings", "heaters", "id"),
        ("timer_readings", "timers", "id"),
        ("appliance_readings", "plugs", "meter_id"),
        ("customer_export", "consumers", "customer_id"),
        ("meter_links", "kept_meters", "medidor"),
        ("timer_links", "kept_timers", "id_nodo"),
    )
)

CURATE_METER_LINKS = f"""
    WITH {CUSTOMERS_CTE}
    SELECT *, CASE WHEN (customer_id IN (SELECT customer_id FROM customers)) IS NOT TRUE
                   THEN 'unknown_customer'
                   WHEN customer_id IN (SELECT id FROM household_readings) THEN 'kept'
                   ELSE 'no_consumption' END AS status
    FROM (SELECT {parse_id_sql("cliente")} AS customer_id, medidor AS meter_id FROM meter_links)"""

CURATE_TIMER_LINKS = f"""
    WITH {CUSTOMERS_CTE}
    SELECT *, CASE WHEN (id IN (SELECT customer_id FROM customers)) IS NOT TRUE
                   THEN 'unknown_customer'
                   WHEN id IN (SELECT id FROM heater_readings) THEN 'kept'
                   ELSE 'no_consumption' END AS status
    FROM timer_links"""

CUSTOMERS_WITH_CONSUMPTION = f"""
    WITH {CUSTOMERS_CTE}
    SELECT id AS customer_id, id IN (SELECT id FROM household_readings) AS in_household,
           id IN (SELECT id FROM heater_readings) AS in_heater,
           (SELECT count(*) FROM customers WHERE customers.customer_id = id) AS n_customer_rows
    FROM (SELECT id FROM household_readings UNION SELECT id FROM heater_readings)"""

SUBSET_OVERLAP_COUNTS = " UNION ALL ".join(
    f"""SELECT '{subset}' AS subset, count(*) AS n_ids, count(*) FILTER (shared) AS n_in,
               count(*) FILTER (NOT shared) AS n_out
        FROM (SELECT DISTINCT id, id IN (SELECT id FROM {other_subset}_readings) AS shared
              FROM {subset}_readings)"""
    for subset, other_subset in (("heater", "household"), ("household", "heater"))
)

EXTRACT_HEATER_COHORT = f"WITH {COHORT_CTE} SELECT datetime, id, value FROM cohort"

DEDUPE_MONTHLY_FILES = (
    "SELECT DISTINCT file_month, datetime, id, value FROM household_readings"
)

HOUSEHOLD_DELIVERY_UPSERT = f"""
    WITH {DELIVERED_CTE},
    winners AS (
        FROM delivered QUALIFY row_number() OVER (
            PARTITION BY id, datetime ORDER BY file_name DESC, line_no DESC) = 1),
    merged AS (
        SELECT id, datetime, value, false AS is_delivered
        FROM household_readings ANTI JOIN winners USING (id, datetime)
        UNION ALL SELECT id, datetime, value, true FROM winners)
    SELECT id, strftime({local()}, '%Y-%m') AS month, count(*) AS n_rows,
           count(*) FILTER (is_delivered) AS n_delivered, coalesce(sum(value), 0) AS kwh
    FROM merged GROUP BY 1, 2"""

DROP_SHORT_SERIES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, datetime, id, power, voltage FROM {source}_readings
        QUALIFY count(*) OVER (PARTITION BY id) >= 1440"""
    for source in ("heater", "timer")
)

APPLIANCE_TIME_TO_EPOCH = f"WITH {PLUGS_CTES} SELECT * FROM timed_plugs"

PUBLISHED_DATASET_ANALYSIS_JOB = f"""
    WITH {PLUGS_CTES}, {CUSTOMERS_CTE},
    households AS (SELECT DISTINCT * FROM household_readings),
    heaters AS (
        FROM (SELECT DISTINCT * FROM heater_readings)
        QUALIFY count(*) OVER (PARTITION BY id) >= 1440),
    published AS (
        SELECT customer_id, max(power) AS contract_w FROM customers
        WHERE customer_id IN (SELECT id FROM households UNION SELECT id FROM heaters) GROUP BY 1),
    complete AS (
        SELECT id FROM households WHERE value <= 1.13 GROUP BY id, {LOCAL_DATE_EXPR}
        HAVING count(*) > 91),
    owned AS (
        FROM plugs JOIN (SELECT DISTINCT meter_id, customer_id AS id FROM appliances)
        USING (meter_id))
    SELECT customer_id, contract_w,
           (SELECT count(*) FROM households WHERE id = customer_id) AS n_household,
           (SELECT count(*) FROM households WHERE id = customer_id
            AND file_month BETWEEN 201907 AND 201911
            AND id IN (SELECT id FROM heaters)) AS n_cohort,
           (SELECT count(*) FROM households WHERE id = customer_id
            AND value * 4 > contract_w / 1000) AS n_over_contract,
           (SELECT count(*) FROM complete WHERE id = customer_id) AS n_complete_days,
           (SELECT avg(power) FROM heaters WHERE id = customer_id) AS heater_w,
           (SELECT count(*) FROM owned WHERE id = customer_id) AS n_plug_rows,
           (SELECT max(datetime) FROM owned WHERE id = customer_id) AS last_plug_datetime
    FROM published"""
