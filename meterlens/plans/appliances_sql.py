"""Reference SQL queries for the appliance analyses."""

from meterlens.plans.shared_sql import (
    LOCAL_HOUR_EXPR,
    METER_HOURS_CTES,
    PLUGS_CTES,
    gaps,
    step_start_sql,
)

APPLIANCE_GAP_STATS = f"""
    WITH {PLUGS_CTES}
    SELECT meter_id, count(gap) AS n_gaps, avg(gap) AS mean_gap_seconds,
           max(datetime) - min(datetime) AS span_seconds
    FROM {gaps("plugs", "meter_id")} GROUP BY 1"""

APPLIANCE_GAPS_BY_TYPE = f"""
    SELECT appl_type, count(*) AS n_meters, avg(n_gaps) AS mean_gaps,
           avg(mean_gap_seconds) AS mean_gap_seconds, avg(span_seconds) AS mean_span_seconds,
           (row_number() OVER (ORDER BY avg(n_gaps) DESC, appl_type))::INT AS place
    FROM ({APPLIANCE_GAP_STATS})
    JOIN (SELECT DISTINCT meter_id, appl_type FROM appliances WHERE appl_type IS NOT NULL)
    USING (meter_id) GROUP BY 1"""

APPLIANCE_CLEANING_EFFECT = f"""
    WITH {PLUGS_CTES},
    bounded AS (
        SELECT *, quantile_cont(if(apower > 0, apower, NULL), 0.99::DOUBLE)
                  OVER (PARTITION BY meter_id) AS bound
        FROM plugs WHERE apower IS NOT NULL)
    SELECT meter_id, bound, count(*) AS n_values, count(*) FILTER (apower > bound) AS n_zeroed,
           max(apower) AS max_before, max(if(apower > bound, 0, apower)) AS max_after,
           avg(apower) AS mean_before, avg(if(apower > bound, 0, apower)) AS mean_after
    FROM bounded GROUP BY 1, 2"""

APPLIANCE_MINUTE_GRID = f"""
    WITH {METER_HOURS_CTES} SELECT meter_id, datetime AS minute_start, apower FROM plug_grid"""

WATER_HEATER_METER_PROFILES = f"""
    WITH {METER_HOURS_CTES}
    SELECT meter_id, {LOCAL_HOUR_EXPR} AS hour, count(*) AS n_hours, avg(watts) AS mean_w
    FROM meter_hours
    WHERE meter_id IN (
        SELECT meter_id FROM appliances WHERE appl_type = 'electric water heating appliance')
    GROUP BY 1, 2"""

APPLIANCE_TYPE_HOURLY_PROFILE = f"""
    WITH {METER_HOURS_CTES}
    SELECT appl_type, {LOCAL_HOUR_EXPR} AS hour, count(*) AS n_meter_hours, avg(watts) AS mean_w
    FROM meter_hours JOIN (
        SELECT DISTINCT meter_id, if(appl_type = 'electric water heating appliance',
                                     'electric water heater', appl_type) AS appl_type
        FROM appliances WHERE appl_type IS NOT NULL) USING (meter_id)
    GROUP BY 1, 2"""

HOUSE_TOTAL_HOURLY_PROFILE = f"""
    SELECT {LOCAL_HOUR_EXPR} AS hour, count(aenergy) AS n_readings, avg(aenergy) AS mean_aenergy
    FROM house_totals GROUP BY 1"""

HOUSE_ENERGY_BALANCE = f"""
    WITH {PLUGS_CTES},
    totals AS (
        SELECT customer_id, {step_start_sql(3600)} AS hour_start, 60 * avg(aenergy) AS total_w
        FROM house_totals WHERE aenergy IS NOT NULL GROUP BY 1, 2),
    meters AS (
        SELECT customer_id, meter_id, {step_start_sql(3600)} AS hour_start, avg(apower) AS watts
        FROM plugs JOIN (SELECT DISTINCT meter_id, customer_id FROM appliances) USING (meter_id)
        GROUP BY 1, 2, 3)
    SELECT customer_id, hour_start, total_w, count(watts) AS n_meters,
           coalesce(sum(watts), 0) AS plugs_w, 100 * plugs_w / nullif(total_w, 0) AS explained_pct
    FROM totals LEFT JOIN meters USING (customer_id, hour_start) GROUP BY 1, 2, 3"""
