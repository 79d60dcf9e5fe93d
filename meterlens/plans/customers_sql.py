"""SQL equivalents of the customer and area analyses."""

from meterlens.plans.shared_sql import (
    OUTLIER_BOUND_SUBQUERY,
    CAPPED_CTE,
    CENTROIDS_CTES,
    CONTRACTED_POWER_CTE,
    CUSTOMERS_CTE,
    LOCAL_DATE_EXPR,
    LOCAL_HOUR_EXPR,
    TRIMMED_CTE,
    parse_id_sql,
    local,
    step_start_sql,
)

_DEPARTMENTS_CTE = """departments AS (
    SELECT customer_id AS id, min(department) AS department
    FROM customer_export WHERE department IS NOT NULL GROUP BY 1)"""

CUSTOMER_MONTHLY_CONSUMPTION = f"""
    SELECT id, year({local()})::INT AS year, month({local()})::INT AS month, count(*) AS n_rows,
           coalesce(sum(value), 0) AS raw_kwh, sum(value) FILTER (value <= {OUTLIER_BOUND_SUBQUERY}) AS trimmed_kwh
    FROM household_readings GROUP BY 1, 2, 3"""

MONTHLY_MEAN_BY_AREA = f"""
    WITH {TRIMMED_CTE}, {CUSTOMERS_CTE},
    totals AS (
        SELECT id, sum(value) AS kwh FROM trimmed GROUP BY id, date_trunc('month', {local()})),
    placed AS (
        SELECT kwh, if(EXISTS (FROM customers WHERE customer_id = id AND department = 1),
                       'capital', 'rest') AS area FROM totals
        UNION ALL SELECT kwh, 'all' FROM totals)
    SELECT area, count(*) AS n_customer_months, avg(kwh) AS mean_kwh FROM placed GROUP BY 1"""

OVER_CONTRACTED_POWER = f"""
    WITH {CONTRACTED_POWER_CTE}
    SELECT datetime, id, value, contract_w, value / 4 > contract_w / 1000 AS over_lenient,
           coalesce(value <= {OUTLIER_BOUND_SUBQUERY}, false) AS survives_trim
    FROM household_readings JOIN contracted USING (id) WHERE value * 4 > contract_w / 1000"""

CONTRACT_POWER_UTILISATION = f"""
    WITH {CONTRACTED_POWER_CTE}
    SELECT *, if(contract_w > 0, 100 * p99_w / contract_w, NULL) AS utilisation_pct
    FROM (SELECT id, count(*) AS n_readings, avg(4000 * value) AS mean_w,
                 max(4000 * value) AS max_w, quantile_cont(4000 * value, 0.99::DOUBLE) AS p99_w
          FROM household_readings WHERE value IS NOT NULL GROUP BY id)
    LEFT JOIN contracted USING (id)"""

TARIFF_LOAD_PROFILES = f"""
    WITH {CAPPED_CTE},
    tariffs AS (
        SELECT DISTINCT customer_id AS id, lower(trim(tariff, ' ')) AS name
        FROM customer_export WHERE trim(tariff, ' ') <> '')
    SELECT coalesce(name, 'unknown') AS tariff, isodow({local()}) > 5 AS weekend,
           {LOCAL_HOUR_EXPR} AS hour, count(DISTINCT id) AS n_customers, count(*) AS n_readings,
           avg(value) AS mean_kwh
    FROM capped LEFT JOIN tariffs USING (id) GROUP BY 1, 2, 3"""

DEPARTMENT_PEAK_DEMAND = f"""
    WITH {_DEPARTMENTS_CTE},
    demand AS (
        SELECT department, strftime({local()}, '%Y-%m') AS month, {step_start_sql(900)} AS start,
               round(4 * sum(value), 3) AS kw, count(DISTINCT id) AS n_customers
        FROM (SELECT DISTINCT id, datetime, value FROM household_readings WHERE value <= 2.186)
        JOIN departments USING (id) GROUP BY 1, 2, 3)
    SELECT department, month, kw AS peak_kw, start AS peak_start, n_customers,
           avg(kw) OVER same AS mean_kw, avg(kw) OVER same / nullif(kw, 0) AS load_factor
    FROM demand WINDOW same AS (PARTITION BY department, month)
    QUALIFY row_number() OVER (same ORDER BY kw DESC, start) = 1"""

DEPARTMENT_REPORTING_AVAILABILITY = f"""
    WITH {_DEPARTMENTS_CTE},
    heard AS (
        SELECT id, {LOCAL_DATE_EXPR} AS local_date, count(DISTINCT {step_start_sql(900)}) AS slots
        FROM household_readings WHERE value IS NOT NULL GROUP BY 1, 2),
    expected AS (
        SELECT id, unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
                   AS local_date FROM heard GROUP BY id)
    SELECT department, local_date, count(*) AS n_expected, count(*) - count(slots) AS n_silent,
           coalesce(sum(slots), 0)::BIGINT AS n_slots,
           100 * n_slots / (96 * n_expected) AS availability_pct
    FROM expected JOIN departments USING (id) LEFT JOIN heard USING (id, local_date)
    GROUP BY 1, 2"""

CUSTOMERS_BY_AREA = f"""
    WITH {CUSTOMERS_CTE},
    owners AS (
        SELECT * FROM customers
        WHERE customer_id IN (SELECT id FROM heater_readings) AND department IS NOT NULL),
    placed AS (
        SELECT 'segment' AS area_level, department, section, segment, customer_id
        FROM owners WHERE section IS NOT NULL AND segment IS NOT NULL
        UNION ALL SELECT 'section', department, section, NULL, customer_id
        FROM owners WHERE section IS NOT NULL
        UNION ALL SELECT 'department', department, NULL, NULL, customer_id FROM owners)
    SELECT area_level, department, section, segment,
           (SELECT min(nombdepto) FROM census_sections WHERE depto = department) AS department_name,
           count(DISTINCT customer_id) AS n_customers
    FROM placed GROUP BY 1, 2, 3, 4"""

HEATER_CUSTOMER_MAP_JOB = f"""
    WITH {CUSTOMERS_CTE}, {CENTROIDS_CTES}
    SELECT feature_id, seccion,
           (SELECT count(DISTINCT customer_id) FROM customers
            WHERE department = 1 AND section = seccion
              AND customer_id IN (SELECT id FROM heater_readings)) AS n_customers,
           centroid_x AS label_x, centroid_y AS label_y
    FROM census_sections LEFT JOIN centroids USING (feature_id) WHERE depto = 1"""

SECTION_CENTROIDS = f"""
    WITH {CENTROIDS_CTES}
    SELECT feature_id, depto, seccion, area_m2, centroid_x, centroid_y
    FROM census_sections LEFT JOIN centroids USING (feature_id)"""

HEATER_VOLTAGE_BY_SECTION = """
    SELECT department, section, count(DISTINCT id) AS n_heaters, count(*) AS n_readings,
           avg(voltage) AS mean_voltage, min(voltage) AS min_voltage, max(voltage) AS max_voltage,
           100 * count(*) FILTER (voltage < 207 OR voltage > 253) / count(*) AS out_of_band_pct
    FROM heater_readings
    JOIN (SELECT DISTINCT customer_id AS id, department, section FROM customer_export) USING (id)
    WHERE voltage > 0 AND department IS NOT NULL AND section IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_DEVICE_GROUPS = f"""
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT * FROM (
            SELECT {parse_id_sql("cliente")} AS customer_id, 'meter' AS kind, medidor AS device
            FROM meter_links
            UNION ALL SELECT id, 'timer', id_nodo::VARCHAR FROM timer_links)
        WHERE customer_id IS NOT NULL),
    ties AS (
        SELECT DISTINCT a.customer_id AS other, b.customer_id AS further
        FROM holdings a JOIN holdings b USING (kind, device)),
    reached AS (
        SELECT DISTINCT customer_id, customer_id AS other FROM holdings
        UNION SELECT customer_id, further FROM reached JOIN ties USING (other))
    SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1"""

AREA_OUTAGE_EVENTS = f"""
    WITH heard AS (
        SELECT DISTINCT department, id, {LOCAL_DATE_EXPR} AS day, {step_start_sql(900)} AS slot
        FROM household_readings
        JOIN (SELECT customer_id AS id, min(department) AS department FROM customer_export
              WHERE department IS NOT NULL GROUP BY 1) USING (id)
        WHERE value IS NOT NULL),
    around AS (
        SELECT department, id, day,
               unnest(generate_series(min(slot) - 90000, max(slot) + 90000, 900)) AS datetime
        FROM heard GROUP BY 1, 2, 3 HAVING count(*) >= 48),
    expected AS (
        SELECT around.department, around.id, datetime, slot IS NULL AS silent
        FROM around LEFT JOIN heard ON around.id = heard.id AND datetime = slot
        WHERE {LOCAL_DATE_EXPR} = around.day),
    dark AS (
        SELECT department, datetime,
               datetime - 900 * row_number() OVER (PARTITION BY department ORDER BY datetime) AS run
        FROM expected GROUP BY 1, 2 HAVING count(*) >= 3 AND 5 * count_if(silent) >= 4 * count(*))
    SELECT department, min(datetime) AS outage_start, max(datetime) + 900 AS outage_end,
           count(DISTINCT id) AS n_customers, count(*) AS n_lost_slots
    FROM expected JOIN dark USING (department, datetime) WHERE silent GROUP BY department, run"""
