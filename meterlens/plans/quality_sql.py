"""SQL equivalents of the exact (non-approximate) data quality plans."""

from meterlens.plans.shared_sql import (
    OUTLIER_BOUND_SUBQUERY,
    CAPPED_DAYS_CTES,
    COHORT_CTE,
    LOCAL_DATE_EXPR,
    PLUGS_CTES,
    local,
)

DATASET_EXTENT = f"WITH {PLUGS_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS n_rows, count(DISTINCT {key_col}) AS n_ids,
               min(datetime) AS first_datetime, max(datetime) AS last_datetime FROM {source}"""
    for table_name, source, key_col in (
        ("household_readings", "household_readings", "id"),
        ("heater_readings", "heater_readings", "id"),
        ("timer_readings", "timer_readings", "id"),
        ("appliance_readings", "timed_plugs", "meter_id"),
        ("house_totals", "house_totals", "customer_id"),
    )
)

DESCRIBE_MEASURES = f"WITH {CAPPED_DAYS_CTES} " + " UNION ALL ".join(
    f"""SELECT '{measure_name}' AS measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
               quantile_cont(v, 0.75) AS p75, max(v) AS max_value,
               avg(v) FILTER (v > 0) AS positive_mean,
               quantile_cont(v, 0.5) FILTER (v > 0) AS positive_median
        FROM (SELECT {value_col}::DOUBLE AS v FROM {source})"""
    for measure_name, source, value_col in (
        ("household_value", "household_readings", "value"),
        ("heater_power", "heater_readings", "power"),
        ("records_per_day", "daily", "n_records"),
        ("days_per_customer", "coverage", "n_days"),
        ("complete_days_per_customer", "coverage", "n_complete_days"),
    )
)

HOUSEHOLD_POSITIVE_QUANTILES = """
    SELECT unnest([800, 900, 950, 975, 980, 985, 990, 995, 1000]) AS permille, unnest(quantile_cont(
               value, [0.8, 0.9, 0.95, 0.975, 0.98, 0.985, 0.99, 0.995, 1.0]::DOUBLE[])) AS kwh
    FROM household_readings WHERE value > 0"""

QUANTILE_CURVES = " UNION ALL ".join(
    f"""SELECT '{measure_name}' AS measure, unnest(range(500, 1001))::INT AS permille, unnest(quantile_cont(
                   {value_col}, {[p / 1000 for p in range(500, 1001)]}::DOUBLE[])) AS quantile
        FROM {source}"""
    for measure_name, source, value_col in (
        ("household_value", "household_readings", "value"),
        ("heater_power", "heater_readings", "power"),
    )
)

OUTLIER_RULE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{rule_name}' AS rule, count(*) AS n_rows, count(*) FILTER (passes) AS n_passed,
               count(*) FILTER (passes IS NOT TRUE) AS n_failed
        FROM (SELECT {predicate} AS passes FROM {source})"""
    for rule_name, source, predicate in (
        ("household_cap", "household_readings", "value <= 1.13"),
        ("household_cut", "household_readings", "value <= 2.186 OR value IS NULL"),
        (
            "household_quantile",
            "household_readings",
            f"value <= {OUTLIER_BOUND_SUBQUERY}",
        ),
        ("heater_cap", "heater_readings", "power < 2000"),
        (
            "heater_quantile",
            "heater_readings",
            "power < quantile_cont(power, 0.99::DOUBLE) OVER (PARTITION BY id)",
        ),
        (
            "appliance_quantile",
            "appliance_readings",
            """(apower > quantile_cont(if(apower > 0, apower, NULL), 0.99::DOUBLE)
                         OVER (PARTITION BY meter_id)) IS NOT TRUE""",
        ),
    )
)

TOP_OUTLIERS = """
    SELECT (row_number() OVER (ORDER BY value DESC, id, datetime))::INT AS place,
           id, datetime, value, bound
    FROM (SELECT *, quantile_cont(value, 0.99999::DOUBLE) OVER () AS bound FROM household_readings)
    WHERE value > bound QUALIFY place <= 15"""

ITERATIVE_OUTLIER_BOUNDS = """
    WITH RECURSIVE positive AS (SELECT id, value FROM household_readings WHERE value > 0),
    passes AS (
        SELECT id, count(*) AS n_values, 0 AS n_rounds, count(*) AS n_kept, avg(value) AS mean_kwh,
               max(value) AS max_kept_kwh, min(value) AS smallest,
               avg(value) + 3 * stddev_samp(value) AS ceiling
        FROM positive GROUP BY id
        UNION ALL
        SELECT id, n_values, n_rounds + 1, count(*), avg(value), max(value), min(value),
               avg(value) + 3 * stddev_samp(value)
        FROM passes JOIN positive USING (id)
        WHERE max_kept_kwh > greatest(ceiling, smallest) AND value <= ceiling GROUP BY 1, 2, 3)
    SELECT * EXCLUDE (smallest, ceiling) FROM passes
    QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY id)"""

CONFLICTING_READINGS = """
    SELECT id, datetime, count(*) AS n_rows, count(DISTINCT value) AS n_values,
           min(value) AS min_kwh, max(value) AS max_kwh, count(DISTINCT file_month) AS n_files
    FROM household_readings GROUP BY 1, 2 HAVING n_values > 1"""

SLICE_SERIES = f"""
    SELECT id, datetime, value, {LOCAL_DATE_EXPR} AS local_date, (isodow({local()}) - 1)::INT AS weekday,
           strftime({local()}, '%H:%M') AS clock
    FROM household_readings
    WHERE month({local()}) = 9 AND id IN (SELECT id FROM household_readings WHERE value > 2.186)"""

SERIES_EXCERPT = """
    SELECT id, (row_number() OVER series)::INT AS place, datetime, power, voltage
    FROM heater_readings
    WINDOW series AS (PARTITION BY id ORDER BY datetime, power NULLS LAST, voltage NULLS LAST)
    QUALIFY place <= 1440"""

CLEANING_INSPECTION_JOB = f"""
    WITH {PLUGS_CTES},
    marked AS (
        SELECT 'household' AS source, id::VARCHAR AS series_id, 900 AS step, datetime, value,
               value > 2.186 AS outlier
        FROM household_readings
        UNION ALL
        SELECT 'heater', id::VARCHAR, 60, datetime, power,
               power >= quantile_cont(power, 0.99::DOUBLE) OVER (PARTITION BY id)
        FROM heater_readings
        UNION ALL
        SELECT 'appliance', meter_id, 60, datetime, apower, coalesce(apower > bound, false)
        FROM plugs LEFT JOIN (SELECT meter_id, quantile_cont(apower, 0.99::DOUBLE) AS bound
                              FROM plugs WHERE apower > 0 GROUP BY 1) USING (meter_id)),
    dated AS (SELECT *, {LOCAL_DATE_EXPR} AS day FROM marked WHERE value IS NOT NULL),
    worst AS (
        SELECT source, series_id, day FROM dated WHERE outlier GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY source, series_id ORDER BY count(*) DESC, day) = 1),
    steps AS (
        SELECT source, series_id, step, floor(datetime / step)::BIGINT * step AS step_start,
               count(*) AS n_values, count(*) FILTER (outlier) AS n_outliers, max(value) AS raw_max,
               if(source = 'appliance', max(if(outlier, 0, value)), avg(value) FILTER (NOT outlier))
               AS cleaned
        FROM dated JOIN worst USING (source, series_id, day) GROUP BY 1, 2, 3, 4)
    SELECT source, series_id, step_start, coalesce(n_values, 0) AS n_values,
           coalesce(n_outliers, 0) AS n_outliers, raw_max, coalesce(cleaned, 0) AS cleaned
    FROM (SELECT source, series_id,
                 unnest(generate_series(min(step_start), max(step_start), step)) AS step_start
          FROM steps GROUP BY source, series_id, step)
    LEFT JOIN steps USING (source, series_id, step_start)"""

HEATER_COHORT_OUTLIER_JOB = f"""
    WITH {COHORT_CTE},
    holders AS (
        SELECT id, count(*) AS n_values, max(value) AS max_kwh, bound,
               count(*) FILTER (value > bound) AS n_extreme,
               count(*) FILTER (value > 2.186) AS n_over_cut
        FROM (SELECT *, quantile_cont(value, 0.99999::DOUBLE) OVER () AS bound FROM cohort)
        WHERE value IS NOT NULL GROUP BY id, bound)
    SELECT *, 100 * n_over_cut / nullif(sum(n_over_cut) OVER (), 0) AS cut_share_pct,
           (SELECT max(max_kwh) FROM holders others WHERE others.id <> holders.id) AS others_max_kwh
    FROM holders"""
