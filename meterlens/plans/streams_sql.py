"""Batch SQL equivalents of each stream's final output after all input has been processed."""

from meterlens.plans.shared_sql import (
    CAPPED_CTE,
    CONTRACTED_POWER_CTE,
    DELIVERED_CTE,
    LOCAL_DATE_EXPR,
    MATCHED_SLOTS_CTE,
    gaps,
    slot_means_sql,
    step_start_sql,
)

STREAM_HOUSEHOLD_INGEST = (
    f"WITH {DELIVERED_CTE} SELECT DISTINCT datetime, id, value FROM delivered"
)

STREAM_DAILY_COMPLETENESS = f"""
    WITH {CAPPED_CTE}
    SELECT id, {LOCAL_DATE_EXPR} AS local_date, count(*) AS n_records,
           count(DISTINCT {step_start_sql(900)}) AS n_slots, count(*) > 91 AS complete
    FROM capped GROUP BY 1, 2"""

STREAM_SLOT_PROFILE = f"""
    WITH {CAPPED_CTE}
    SELECT slot, n_days, n AS n_readings, mean AS mean_kwh FROM {slot_means_sql("capped", "value")}"""

STREAM_CONTRACT_ALERTS = f"""
    WITH {CONTRACTED_POWER_CTE}
    SELECT id, {LOCAL_DATE_EXPR} AS local_date, contract_w, count(DISTINCT datetime) AS n_instants,
           min(datetime) AS first_datetime, 4 * max(value) AS peak_kw
    FROM household_readings JOIN contracted USING (id)
    WHERE value * 4 > contract_w / 1000 GROUP BY 1, 2, 3"""

STREAM_FLEET_LOAD = f"""
    SELECT slot_start, count(*) AS n_timers, count(*) FILTER (highest > 0) AS n_heating,
           sum(mean) / 1000 AS fleet_kw
    FROM (SELECT id, {step_start_sql(900)} AS slot_start, avg(power) AS mean, max(power) AS highest
          FROM timer_readings WHERE power IS NOT NULL GROUP BY 1, 2)
    GROUP BY 1"""

STREAM_HEATER_CYCLES = """
    WITH marked AS (
        SELECT *, datetime - lag(datetime) OVER (PARTITION BY id ORDER BY datetime) > 120 AS opens
        FROM heater_readings WHERE power > 0)
    SELECT id, min(datetime) AS first_datetime, max(datetime) AS last_datetime,
           count(*) AS n_readings, avg(power) AS mean_w
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY datetime) AS number
          FROM marked)
    GROUP BY id, number"""

STREAM_TIMER_GAPS = f"""
    SELECT id, datetime - gap AS gap_start, datetime AS gap_end, gap AS gap_seconds
    FROM {gaps("timer_readings", "id")} WHERE gap IS NOT NULL"""

STREAM_HEATER_HOUSEHOLD_MATCH = f"""
    WITH {MATCHED_SLOTS_CTE}
    SELECT *, if(household_w > 0, 100 * heater_w / household_w, NULL) AS share_pct FROM matched"""
