"""DuckDB expressions and common table expressions (CTEs) shared by the SQL queries."""


def local(epoch_col: str = "datetime") -> str:
    """Build an expression that converts epoch seconds to a local timestamp."""
    return f"timezone('America/Montevideo', to_timestamp({epoch_col}))"


def step_start_sql(step_seconds: int, epoch_col: str = "datetime") -> str:
    """Build an expression that floors epoch seconds to the start of their interval."""
    return f"(floor({epoch_col} / {step_seconds})::BIGINT * {step_seconds})"


def parse_id_sql(text_expr: str) -> str:
    """Build an expression that parses a string of 1 to 18 digits as BIGINT, or else is null."""
    return f"if(regexp_full_match({text_expr}, ' *[0-9]{{1,18}} *'), try_cast({text_expr} AS BIGINT), NULL)"


def slot_means_sql(source: str, value_col: str) -> str:
    """Build a subquery that aggregates 15-minute interval means by local time of day.

    Its columns are ``(slot, n_days, n, mean, std)``.
    """
    return f"""(
        SELECT strftime({local("start")}, '%H:%M') AS slot, count(*) AS n_days,
               sum(n)::BIGINT AS n, avg(mean) AS mean, stddev_samp(mean) AS std
        FROM (SELECT {step_start_sql(900)} AS start, avg({value_col}) AS mean, count(*) AS n
              FROM {source} WHERE {value_col} IS NOT NULL GROUP BY 1)
        GROUP BY 1)"""


def zero_filled_grid_sql(
    source: str, key_col: str, step_seconds: int, agg_func: str, *value_cols: str
) -> str:
    """Build a subquery that resamples each series, zero-filling and flagging missing values."""
    return f"""(
        SELECT {key_col}, datetime, {", ".join(f"coalesce({c}, 0) AS {c}" for c in value_cols)},
               {" OR ".join(f"steps.{c} IS NULL" for c in value_cols)} AS reconstructed
        FROM (SELECT {key_col}, unnest(generate_series(
                  min({step_start_sql(step_seconds)}), max({step_start_sql(step_seconds)}), {step_seconds})) AS datetime
              FROM {source} GROUP BY 1)
        LEFT JOIN (SELECT {key_col}, {step_start_sql(step_seconds)} AS datetime,
                          {", ".join(f"{agg_func}({c}) AS {c}" for c in value_cols)}
                   FROM {source} GROUP BY 1, 2) steps USING ({key_col}, datetime))"""


def gaps(source: str, key_col: str) -> str:
    """Build a subquery with the columns ``(key_col, datetime, gap)``.

    ``gap`` is the number of seconds since the previous reading if over 60, and null otherwise.
    """
    return f"""(
        SELECT {key_col}, datetime, if(difference > 60, difference, NULL) AS gap
        FROM (SELECT *, datetime - lag(datetime) OVER (PARTITION BY {key_col} ORDER BY datetime)
                        AS difference FROM {source}))"""


LOCAL_DATE_EXPR = f"{local()}::DATE"
LOCAL_HOUR_EXPR = f"hour({local()})::INT"

OUTLIER_BOUND_SUBQUERY = "(SELECT quantile_cont(value, 0.99::DOUBLE) FROM household_readings WHERE value > 0)"
TRIMMED_CTE = f"trimmed AS (SELECT * FROM household_readings WHERE value <= {OUTLIER_BOUND_SUBQUERY})"
CAPPED_CTE = "capped AS (SELECT * FROM household_readings WHERE value <= 1.13)"

CAPPED_DAYS_CTES = f"""{CAPPED_CTE},
    daily AS (
        SELECT id, {LOCAL_DATE_EXPR} AS local_date, count(*) AS n_records FROM capped GROUP BY ALL),
    coverage AS (
        SELECT id, count(*) AS n_days,
               nullif(count(*) FILTER (n_records > 91), 0) AS n_complete_days
        FROM daily GROUP BY id)"""

CUSTOMERS_CTE = (
    "customers AS (SELECT * FROM customer_export WHERE power IS NULL OR power < 40000)"
)

CONTRACTED_POWER_CTE = """contracted AS (
    SELECT customer_id AS id, max(power) AS contract_w
    FROM customer_export WHERE power < 40000 GROUP BY 1)"""

TRIMMED_HEATERS_CTE = """trimmed_heaters AS (
    SELECT * FROM heater_readings
    QUALIFY power < quantile_cont(power, 0.99::DOUBLE) OVER (PARTITION BY id))"""

HEATER_GRID_CTES = f"""{TRIMMED_HEATERS_CTE},
    heater_grid AS {zero_filled_grid_sql("trimmed_heaters", "id", 60, "avg", "power", "voltage")}"""

COHORT_CTE = """cohort AS (
    SELECT * FROM household_readings
    WHERE file_month BETWEEN 201907 AND 201911 AND id IN (SELECT id FROM heater_readings))"""

HOUSEHOLD_GRID_CTES = f"""{COHORT_CTE},
    plausible AS (SELECT * FROM cohort WHERE value IS NULL OR value <= 2.186),
    household_grid AS {zero_filled_grid_sql("plausible", "id", 900, "avg", "value")}"""

_COMMON_PERIOD_PREDICATE = """
    datetime BETWEEN (SELECT min(datetime) FROM cohort) AND (SELECT max(datetime) FROM cohort)
    AND datetime BETWEEN (SELECT min(datetime) FROM heater_readings)
                     AND (SELECT max(datetime) FROM heater_readings)"""

LOAD_COMPARISON_CTES = f"""{HEATER_GRID_CTES}, {HOUSEHOLD_GRID_CTES},
    households AS (SELECT * FROM household_grid WHERE {_COMMON_PERIOD_PREDICATE}),
    heaters AS (SELECT * FROM heater_grid WHERE {_COMMON_PERIOD_PREDICATE}),
    raw_heaters AS (SELECT * FROM heater_readings WHERE {_COMMON_PERIOD_PREDICATE})"""

MATCHED_SLOTS_CTE = f"""matched AS (
    SELECT * FROM (SELECT id, {step_start_sql(900)} AS slot_start, 4000 * avg(value) AS household_w
                   FROM household_readings WHERE value <= 2.186 GROUP BY 1, 2)
    JOIN (SELECT id, {step_start_sql(900)} AS slot_start, avg(power) AS heater_w
          FROM heater_readings WHERE power IS NOT NULL GROUP BY 1, 2) USING (id, slot_start))"""

PLUGS_CTES = r"""timed_plugs AS (
    SELECT if(regexp_full_match(datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ'),
              epoch(try_strptime(datetime, '%Y-%m-%d %H:%M:%SZ'))::BIGINT, NULL) AS datetime,
           meter_id, apower
    FROM appliance_readings),
    plugs AS (SELECT * FROM timed_plugs WHERE datetime IS NOT NULL)"""

METER_HOURS_CTES = f"""{PLUGS_CTES},
    zeroed AS (
        SELECT meter_id, datetime, if(apower > bound, 0, apower) AS apower
        FROM plugs LEFT JOIN (SELECT meter_id, quantile_cont(apower, 0.99::DOUBLE) AS bound
                              FROM plugs WHERE apower > 0 GROUP BY 1) USING (meter_id)),
    plug_grid AS {zero_filled_grid_sql("zeroed", "meter_id", 60, "max", "apower")},
    meter_hours AS (
        SELECT meter_id, {step_start_sql(3600)} AS datetime, avg(apower) AS watts
        FROM plug_grid GROUP BY 1, 2)"""

DELIVERED_CTE = r"""delivered AS (
    SELECT file_name, line_no,
           try_cast(split_part(line_text, ',', 1) AS BIGINT) AS datetime,
           try_cast(split_part(line_text, ',', 2) AS BIGINT) AS id,
           try_cast(nullif(trim(split_part(line_text, ',', 3)), 'NaN') AS DOUBLE) AS value
    FROM household_csv_lines
    WHERE line_no > 1
      AND regexp_full_match(line_text, ' *\d{1,10} *, *\d{1,18} *, *(-?\d+(\.\d+)?|NaN)? *'))"""

CENTROIDS_CTES = """
    ring_rows AS (SELECT feature_id, unnest(rings) AS ring FROM census_sections),
    edges AS (
        SELECT feature_id, a.x + b.x AS x, a.y + b.y AS y, b.x * a.y - a.x * b.y AS weight
        FROM (SELECT feature_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM ring_rows)),
    centroids AS (
        SELECT feature_id, sum(weight) / 2 AS area_m2,
               sum(x * weight) / nullif(3 * sum(weight), 0) AS centroid_x,
               sum(y * weight) / nullif(3 * sum(weight), 0) AS centroid_y
        FROM edges GROUP BY 1)"""


def heater_shares(source: str) -> str:
    """Build the query for the share of household load due to ``heaters`` or ``raw_heaters``."""
    return f"""
        WITH {LOAD_COMPARISON_CTES}
        SELECT *, avg(share_pct) OVER () AS mean_share_pct
        FROM (SELECT slot, 4000 * whole.mean AS household_w, part.mean AS heater_w,
                     100 * heater_w / nullif(household_w, 0) AS share_pct
              FROM {slot_means_sql("households", "value")} whole
              FULL JOIN {slot_means_sql(source, "power")} part USING (slot))"""
