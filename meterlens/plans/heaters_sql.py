"""SQL equivalents of the water heater analyses."""

from meterlens.plans.shared_sql import (
    LOAD_COMPARISON_CTES,
    HEATER_GRID_CTES,
    HOUSEHOLD_GRID_CTES,
    LOCAL_DATE_EXPR,
    LOCAL_HOUR_EXPR,
    MATCHED_SLOTS_CTE,
    TRIMMED_HEATERS_CTE,
    gaps,
    heater_shares,
    local,
    slot_means_sql,
    step_start_sql,
)

_USAGE_CTES = f"""{HEATER_GRID_CTES},
    all_days AS (
        SELECT id, local_date, count(*) AS n_minutes, sum(power) AS total_w,
               count(*) FILTER (reconstructed) AS n_reconstructed,
               count(*) FILTER (power > 0 AND previous <= 0) AS on_intervals,
               sum(power) / 60 AS energy_wh
        FROM (SELECT *, lag(power, 1, 0) OVER (PARTITION BY id, local_date ORDER BY datetime)
                        AS previous
              FROM (SELECT *, {LOCAL_DATE_EXPR} AS local_date FROM heater_grid))
        GROUP BY 1, 2),
    usage AS (SELECT * FROM all_days WHERE year(local_date) = 2019)"""

_NEAR_GAP_EXPR = """bool_or(reconstructed) OVER (
    PARTITION BY id ORDER BY datetime ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS near_gap"""

HEATER_YEARLY_COVERAGE = f"""
    WITH {TRIMMED_HEATERS_CTE}
    SELECT id, year({local()})::INT AS year, min(datetime) AS first_datetime,
           max(datetime) AS last_datetime, count(*) AS n_records, count(*) / 1440 AS days_of_records
    FROM trimmed_heaters GROUP BY 1, 2"""

HEATER_GAP_SUMMARY = f"""
    WITH gaps AS {gaps("heater_readings", "id")}
    SELECT 'heater_means' AS basis, count(mean) AS n, min(mean) AS min_seconds,
           max(mean) AS max_seconds, avg(mean) AS mean_seconds
    FROM (SELECT avg(gap) AS mean FROM gaps GROUP BY id)
    UNION ALL SELECT 'single_gaps', count(*), min(gap), max(gap), avg(gap)
    FROM gaps WHERE gap < 300 * 86400"""

HEATER_DAILY_USAGE = f"WITH {_USAGE_CTES} SELECT * FROM usage"

HEATER_SINGLE_USE_DAYS = f"""
    WITH {_USAGE_CTES}
    SELECT id, local_date, total_w, n_reconstructed, energy_wh FROM usage
    WHERE on_intervals = 1 AND total_w > 100000 AND n_reconstructed < 144"""

HEATER_ALWAYS_ON_DAYS = f"""
    WITH {_USAGE_CTES}
    SELECT id, local_date, on_intervals, total_w, n_reconstructed,
           (SELECT avg(total_w) FROM usage WHERE total_w > 0) AS mean_active_total_w
    FROM usage WHERE on_intervals > 10 AND total_w > 159052 AND n_reconstructed < 144"""

HEATER_PATTERN_PROFILES = f"""
    WITH {_USAGE_CTES}
    SELECT CASE WHEN on_intervals = 1 AND total_w > 100000 THEN 'single_use'
                WHEN on_intervals > 10 AND total_w > 159052 THEN 'always_on' END AS pattern,
           {LOCAL_HOUR_EXPR} AS hour, count(*) AS n_minutes, avg(power) AS mean_w
    FROM (SELECT *, {LOCAL_DATE_EXPR} AS local_date FROM heater_grid)
    JOIN all_days USING (id, local_date)
    WHERE n_reconstructed < 144 AND pattern IS NOT NULL GROUP BY 1, 2"""

HEATER_MOST_COMPLETE_DAYS = f"""
    WITH {_USAGE_CTES}
    SELECT (row_number() OVER (ORDER BY n_minutes DESC, n_reconstructed, id, local_date))::INT
           AS place, id, local_date, n_minutes, n_reconstructed
    FROM all_days WHERE month(local_date) = 8 QUALIFY place <= 5"""

HEATER_NOMINAL_FILL = f"""
    WITH {HEATER_GRID_CTES}
    SELECT id, datetime AS minute_start, power, reconstructed,
           if(reconstructed, avg(power) FILTER (power > 0) OVER (PARTITION BY id, {LOCAL_DATE_EXPR}),
              power) AS filled_power, {_NEAR_GAP_EXPR}
    FROM heater_grid"""

HOUSEHOLD_MEAN_FILL = f"""
    WITH {HOUSEHOLD_GRID_CTES}
    SELECT id, datetime AS slot_start, value, reconstructed,
           if(reconstructed, avg(value) OVER (PARTITION BY id, date_trunc('month', {local()})),
              value) AS filled_value, {_NEAR_GAP_EXPR}
    FROM household_grid"""

HEATER_RAW_VS_REFILLED_PROFILE = f"""
    WITH {LOAD_COMPARISON_CTES}
    SELECT slot, raw.mean AS raw_w, refilled.mean AS refilled_w
    FROM {slot_means_sql("raw_heaters", "power")} raw
    FULL JOIN {slot_means_sql("heaters", "power")} refilled USING (slot)"""

HEATER_RAW_SHARE_PROFILE = heater_shares("raw_heaters")

HEATER_VS_HOUSEHOLD_HOURLY = f"""
    WITH {LOAD_COMPARISON_CTES}
    SELECT * FROM (SELECT {LOCAL_HOUR_EXPR} AS hour, 4000 * avg(value) AS household_w
                   FROM households GROUP BY 1)
    FULL JOIN (SELECT {LOCAL_HOUR_EXPR} AS hour, avg(power) AS heater_w FROM heaters GROUP BY 1)
    USING (hour)"""

HEATER_MINUTE_PROFILE = f"""
    WITH {HEATER_GRID_CTES}
    SELECT {LOCAL_HOUR_EXPR} AS hour, minute({local()})::INT AS minute, count(*) AS n_minutes,
           avg(power) AS mean_w
    FROM heater_grid GROUP BY 1, 2"""

HEATER_SHARE_PER_CUSTOMER = f"""
    WITH {MATCHED_SLOTS_CTE}
    SELECT *, 100 * heater_w / nullif(household_w, 0) AS share_pct
    FROM (SELECT id, count(*) AS n_slots, avg(household_w) AS household_w, avg(heater_w) AS heater_w
          FROM matched GROUP BY id)"""

TIMER_ENERGY_BY_CUSTOMER = f"""
    WITH minutes AS (
        SELECT id, {step_start_sql(60)} AS datetime, avg(power) AS power
        FROM timer_readings WHERE power IS NOT NULL GROUP BY 1, 2),
    days AS (
        SELECT id AS timer_id, {LOCAL_DATE_EXPR} AS local_date, count(*) AS n_minutes,
               sum(power) / 60 AS energy_wh
        FROM minutes GROUP BY 1, 2)
    SELECT timer_id, local_date,
           (SELECT id FROM timer_links
            WHERE id_nodo = timer_id AND id IS NOT NULL
              AND coalesce(fecha_desde <= local_date, true)
              AND coalesce(local_date <= fecha_hasta, true)
            ORDER BY fecha_desde DESC NULLS LAST, id LIMIT 1) AS customer_id,
           n_minutes, energy_wh
    FROM days"""
