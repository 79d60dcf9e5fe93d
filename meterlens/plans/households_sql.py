"""SQL equivalents of the household analyses."""

from meterlens.plans.shared_sql import (
    OUTLIER_BOUND_SUBQUERY,
    CAPPED_DAYS_CTES,
    CONTRACTED_POWER_CTE,
    LOCAL_DATE_EXPR,
    LOCAL_HOUR_EXPR,
    TRIMMED_CTE,
    local,
    slot_means_sql,
    step_start_sql,
)

HOUSEHOLD_VALIDATION_JOB = f"""
    WITH {CAPPED_DAYS_CTES}
    SELECT 'daily_count' AS result, id, local_date::VARCHAR AS period, n_records::DOUBLE AS value
    FROM daily
    UNION ALL SELECT 'slot_mean', NULL, slot, mean FROM {slot_means_sql("capped", "value")}
    UNION ALL SELECT 'weekday_mean', NULL, (isodow({local()}) - 1)::VARCHAR, avg(value)
    FROM capped GROUP BY 3"""

COMPLETENESS_REPORT_JOB = f"""
    WITH {CAPPED_DAYS_CTES},
    figures AS (
        SELECT 'records_per_day' AS report, n_records AS figure FROM daily
        UNION ALL SELECT unnest(['days_60', 'days_365']), n_days FROM coverage
        UNION ALL SELECT unnest(['complete_days_60', 'complete_days_365']), n_complete_days
        FROM coverage),
    bins AS (
        SELECT 'records_per_day' AS report, unnest([0, 72, 76, 81, 86, 91]) AS low,
               unnest([72, 76, 81, 86, 91, 96]) AS high
        UNION ALL SELECT unnest(['days_60', 'complete_days_60']), low, low + 60
        FROM (SELECT unnest(range(0, max(n_days), 60)) AS low FROM coverage)
        UNION ALL SELECT unnest(['days_365', 'complete_days_365']), low, low + 365
        FROM (SELECT unnest(generate_series(0, max(n_days), 365)) AS low FROM coverage)),
    counted AS (
        SELECT report, low::INT AS low, high::INT AS high, count(*) FILTER (
                   if(report LIKE '%365', low <= figure AND figure < high,
                      low < figure AND figure <= high)) AS n
        FROM bins LEFT JOIN figures USING (report) GROUP BY 1, 2, 3)
    SELECT *, 100 * n / nullif(sum(n) OVER (PARTITION BY report), 0) AS share_pct FROM counted"""

HOUSEHOLD_PLAUSIBILITY_JOB = f"WITH {TRIMMED_CTE}, {CONTRACTED_POWER_CTE} " + " UNION ALL ".join(
    f"""SELECT '{variant}' AS variant, {OUTLIER_BOUND_SUBQUERY} AS bound, count(*) AS n_rows, max(value) AS max_kwh,
               (SELECT avg(kwh) FROM (SELECT coalesce(sum(value), 0) AS kwh FROM {source}
                                      GROUP BY id, date_trunc('month', {local()})))
               AS mean_monthly_kwh,
               100 * count(*) FILTER (value * 4 > contract_w / 1000) / nullif(count(*), 0)
               AS over_pct,
               100 * count(*) FILTER (value / 4 > contract_w / 1000) / nullif(count(*), 0)
               AS over_lenient_pct
        FROM {source} LEFT JOIN contracted USING (id)"""
    for variant, source in (("raw", "household_readings"), ("trimmed", "trimmed"))
)

TRIMMED_SLOT_PROFILE = f"""
    WITH {TRIMMED_CTE}
    SELECT slot, n_days, mean AS mean_kwh, std AS std_kwh FROM {slot_means_sql("trimmed", "value")}"""

HOUSEHOLD_HOURLY_PROFILE = f"""
    WITH {TRIMMED_CTE}
    SELECT {LOCAL_HOUR_EXPR} AS hour, count(*) AS n_readings, avg(value) AS mean_kwh
    FROM trimmed GROUP BY 1"""

HOUSEHOLD_WEEKDAY_PROFILE = f"""
    WITH {TRIMMED_CTE}
    SELECT (isodow({local()}) - 1)::INT AS weekday, count(*) AS n_readings, avg(value) AS mean_kwh
    FROM trimmed GROUP BY 1"""

COMPLETE_DAY_READINGS = f"""
    WITH {TRIMMED_CTE}
    SELECT datetime, id, value, count(*) OVER (PARTITION BY id, {LOCAL_DATE_EXPR}) AS records_of_day
    FROM trimmed QUALIFY records_of_day > 91"""

COMPLETE_DAY_SLOT_PROFILE = f"""
    WITH complete AS ({COMPLETE_DAY_READINGS})
    SELECT slot, n_days, mean AS mean_kwh, std AS std_kwh FROM {slot_means_sql("complete", "value")}"""

CUSTOMER_MINUTE_PROFILES = f"""
    WITH {TRIMMED_CTE}
    SELECT * FROM (SELECT id, {LOCAL_HOUR_EXPR} AS hour, minute({local()})::INT AS minute,
                          count(*) AS n_readings, avg(value) AS mean_kwh FROM trimmed GROUP BY ALL)
    JOIN (SELECT id, min(datetime) AS first_datetime, max(datetime) AS last_datetime
          FROM trimmed GROUP BY id) USING (id)"""

FLEET_LOAD_SERIES = f"""
    WITH {TRIMMED_CTE}, slotted AS (SELECT {step_start_sql(900)} AS slot_start, value FROM trimmed)
    SELECT slot_start, count(value) AS n_readings, avg(value) AS mean_kwh
    FROM (SELECT unnest(generate_series(min(slot_start), max(slot_start), 900)) AS slot_start
          FROM slotted)
    LEFT JOIN slotted USING (slot_start) GROUP BY 1"""

RECORDS_PER_DAY_FREQUENCIES = f"""
    WITH {CAPPED_DAYS_CTES} SELECT n_records, count(*) AS n_days FROM daily GROUP BY 1"""

RECORDS_PER_DAY_HISTOGRAMS = f"""
    WITH {TRIMMED_CTE},
    daily AS (SELECT count(*) AS n FROM trimmed GROUP BY id, {LOCAL_DATE_EXPR} HAVING n <= 96),
    binned AS (
        SELECT 10 AS n_bins, least(n * 10 // 96, 9) AS bin, n FROM daily
        UNION ALL SELECT 20, (n * 20 - 1) // 96, n FROM daily),
    bins AS (SELECT n_bins, unnest(range(n_bins)) AS bin FROM (VALUES (10), (20)) sizes(n_bins))
    SELECT n_bins, bin::INT AS bin, 96 * bin / n_bins AS low, 96 * (bin + 1) / n_bins AS high,
           count(n) AS n_days
    FROM bins LEFT JOIN binned USING (n_bins, bin) GROUP BY ALL"""

CUSTOMER_DAY_COVERAGE = f"WITH {CAPPED_DAYS_CTES} SELECT * FROM coverage"
