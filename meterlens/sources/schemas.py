"""Schemas for the utility's raw exports and the published files derived from them."""

# Monthly file of energy readings per customer and 15-minute interval.
HOUSEHOLD_FILE_SCHEMA = "datetime BIGINT, id BIGINT, value DOUBLE"

# Water heater power and voltage, sampled about once a minute.
HEATER_FILE_SCHEMA = "datetime BIGINT, id BIGINT, power DOUBLE, voltage DOUBLE"

# Published plug readings, with epoch seconds instead of the raw export's UTC strings.
EPOCH_PLUG_FILE_SCHEMA = "datetime BIGINT, meter_id STRING, apower DOUBLE"

RINGS_TYPE = "ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>"

TABLE_SCHEMAS = {
    "household_readings": f"{HOUSEHOLD_FILE_SCHEMA}, file_month INT",
    "household_csv_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "heater_readings": HEATER_FILE_SCHEMA,
    "timer_readings": HEATER_FILE_SCHEMA,
    "appliance_readings": "datetime STRING, meter_id STRING, apower DOUBLE",
    "house_totals": "datetime BIGINT, customer_id BIGINT, aenergy DOUBLE",
    "appliances": "meter_id STRING, appl_type STRING, customer_id BIGINT",
    "customer_export": (
        "customer_id BIGINT, tension STRING, tariff STRING, phases INT, power DOUBLE, "
        "contract_start STRING, address STRING, locality STRING, "
        "department INT, section INT, segment INT, block_no INT, zone INT"
    ),
    "customers": (
        "customer_id BIGINT, tension STRING, tariff STRING, power DOUBLE, "
        "department INT, section INT, segment INT, zone INT"
    ),
    "meter_links": "cliente STRING, medidor STRING",
    "timer_links": "id BIGINT, id_nodo BIGINT, fecha_desde DATE, fecha_hasta DATE",
    "census_sections": (
        f"feature_id BIGINT, depto INT, seccion INT, nombdepto STRING, rings {RINGS_TYPE}"
    ),
    "map_files": "file_name STRING, file_bytes BINARY",
}
