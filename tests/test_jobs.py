"""End-to-end tests for the batch jobs, from input files to output files."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterlens import cli
from meterlens.jobs import curation, household_store, household_validation, maps
from meterlens.jobs.appliance_validation import validate_appliances
from meterlens.jobs.heater_validation import clean_and_refill, validate_heaters
from meterlens.jobs.prepare_dataset import prepare_dataset
from meterlens.plans import appliances_sql, customers_sql, heaters_sql, households_sql
from meterlens.sources.csv_files import write_csv
from meterlens.sources.dataset import load_table
from meterlens.sources.schemas import TABLE_SCHEMAS
from meterlens.sources.scratch import CHECKPOINT_DIR_KEY
from meterlens.sources.store import PartitionedStore
from meterlens.sources.tables import get_table_path
from tests.support import (
    T0,
    Stopped,
    assert_matches_sql,
    read_csv_lines,
    snapshot_data_files,
    recorded_work,
    rows,
    crash_on_call,
    write_table,
)

SEPTEMBER_START = T0 + 31 * 86400


@pytest.fixture(scope="module")
def csv_exports(spark, awkward_data, tmp_path_factory) -> str:
    """Export the edge-case dataset as CSV input for the validation jobs and return the directory."""
    export_dir = str(tmp_path_factory.mktemp("exports"))
    for name in (
        "heater_readings",
        "appliance_readings",
        "appliances",
        "customer_export",
    ):
        write_csv(load_table(spark, awkward_data, name), f"{export_dir}/{name}.csv")
    curation.clean_customer_file(spark, export_dir, export_dir)
    curation.extract_heater_cohort(spark, awkward_data, export_dir)
    return export_dir


def deliver(directory: Path, **files: str) -> str:
    directory.mkdir(exist_ok=True)
    for stem, text in files.items():
        (directory / f"{stem}.csv").write_text(text)
    return str(directory)


def list_scratch_dirs(spark, prefix: str) -> list[Path]:
    return list(Path(spark.conf.get(CHECKPOINT_DIR_KEY)).glob(f"*/{prefix}-*"))


def test_convert_csv_stores_or_rejects_every_line_and_is_idempotent(spark, tmp_path):
    csv_text = f"{T0},9,9.9\n{T0}, 007 ,0.5\n\n{T0};7;0.5\n{T0},7,NaN\n"
    source_dir = deliver(tmp_path / "csv", data_201909=csv_text, extra=f"\n{T0},8,1")
    store_dir = tmp_path / "out"
    with crash_on_call(household_store, "write_parquet", 2), pytest.raises(Stopped):
        household_store.convert_csv(spark, source_dir, str(store_dir))

    stored_df = household_store.convert_csv(spark, source_dir, str(store_dir))
    midnight = datetime(2019, 8, 1)
    assert rows(
        stored_df, "file_month", "id", "value", F.unix_seconds("ts"), "local_time"
    ) == [
        (201908, 8, 1.0, T0, midnight),
        (201909, 7, 0.5, T0, midnight),
        (201909, 7, None, T0, midnight),
    ]
    assert rows(spark.read.parquet(str(store_dir / "rejected_lines.parquet"))) == [
        ("data_201909.csv", 3, "", f"file:{source_dir}/data_201909.csv"),
        ("data_201909.csv", 4, f"{T0};7;0.5", f"file:{source_dir}/data_201909.csv"),
    ]
    snapshot = snapshot_data_files(store_dir)
    assert all(name.endswith(".snappy.parquet") for name, _ in snapshot)
    assert household_store.convert_csv(spark, source_dir, str(store_dir)).count() == 3
    assert snapshot_data_files(store_dir) == snapshot


def test_convert_csv_scans_split_files_once_and_records_rejected_line_numbers(
    spark, tmp_path
):
    lines = ["bad" if n % 97 == 0 else f"{T0},{n},1" for n in range(1, 601)]
    files = {"long 5% + x": "\n".join(lines), "a": "\n".join(lines[:2]), "b": lines[0]}
    source_dir = deliver(tmp_path / "csv", **files)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    with recorded_work(spark) as metrics:
        stored_df = household_store.convert_csv(session, source_dir, str(tmp_path))

    valid_rows = [
        ("a.csv", 2),
        *(("long 5% + x.csv", n) for n in range(2, 601) if n % 97),
    ]
    assert rows(stored_df, "file_name", "id") == valid_rows
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines.parquet"))
    assert rows(rejected_df, "line_no") == [(n,) for n in range(97, 601, 97)]
    assert (metrics.scans_of("/csv"), metrics.rows_written) == (1, 603 + 6)


def test_cli_runs_pipeline_from_csv_to_completeness_report(spark, tmp_path, capsys):
    lines = "".join(
        f"{T0 + 900 * slot},1,{1.13 if slot else 0.12345}\n" for slot in range(96)
    )
    source_dir = deliver(tmp_path / "csv", data_201908=f"header\n{lines}{T0},2,1.131\n")
    store_dir = str(tmp_path / "store")
    results_dir = tmp_path / "results"
    cli.main(["job", "convert_csv", source_dir, store_dir])
    for cap in ("0.5", "1.13"):
        readings_path = get_table_path(store_dir, "household_readings")
        cli.main(
            [
                "job",
                "validate_households",
                readings_path,
                str(results_dir),
                "--cap",
                cap,
            ]
        )
    cli.main(["job", "report_completeness", str(results_dir)])

    assert read_csv_lines(results_dir / "daily_counts.csv") == [
        "id,local_date,n_records",
        "1,2019-08-01,96",
    ]
    assert read_csv_lines(results_dir / "weekday_profile.csv") == [
        "weekday,value",
        "3,1.120",
    ]
    profile_lines = read_csv_lines(results_dir / "slot_profile.csv")
    assert (len(profile_lines), profile_lines[:3]) == (
        97,
        ["hour,minute,value", "0,0,0.123", "0,15,1.130"],
    )
    report_df = spark.read.parquet(
        str(results_dir / "completeness" / "records_per_day.parquet")
    )
    assert rows(report_df.filter("n > 0")) == [(5, 91, 96, 1, 100)]
    labelled_profile_df = spark.read.parquet(
        str(results_dir / "completeness" / "slot_profile.parquet")
    )
    assert rows(labelled_profile_df)[:2] == [("00:00", 0.123), ("00:15", 1.13)]
    for name, expected_row in {
        "customer_count": (1,),
        "frequencies": (96, 1),
        "histogram": (9, 86.4, 96, 1, 100),
        "statistics": ("records_per_day", 1, 96, None, *[96] * 7),
    }.items():
        assert (
            rows(
                spark.read.parquet(get_table_path(f"{results_dir}/completeness", name))
            )[-1]
            == expected_row
        )
    assert "complete_days_365" in capsys.readouterr().out


def test_cli_runs_analyses_and_streams(spark, awkward_data, tmp_path, capsys):
    cli.main(
        [
            "analysis",
            "trimmed_slot_profile",
            awkward_data,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert_matches_sql(saved_df, households_sql.TRIMMED_SLOT_PROFILE, awkward_data)
    cli.main(
        [
            "stream",
            "fleet_load",
            awkward_data,
            str(tmp_path / "fleet"),
            "--max-files",
            "1",
        ]
    )
    assert "fleet_kw" in capsys.readouterr().out


def test_dedupe_in_place_recovers_from_crash(spark, tmp_path):
    distinct_rows = [
        (T0, 1, 0.2, 201908),
        (T0, 1, 0.2, 201909),
        (T0, 1, 0.3, 201908),
        (T0, 1, None, 201908),
    ]
    table_path = str(tmp_path / "copy")
    readings_df = spark.createDataFrame(
        distinct_rows * 2, TABLE_SCHEMAS["household_readings"]
    )
    readings_df.write.partitionBy("file_month").parquet(table_path)
    with crash_on_call(PartitionedStore, "_publish"), pytest.raises(Stopped):
        household_store.dedupe_in_place(spark, table_path)
    assert rows(spark.read.parquet(table_path).distinct()) == distinct_rows
    assert rows(household_store.dedupe_in_place(spark, table_path)) == distinct_rows
    assert rows(household_store.dedupe_in_place(spark, table_path)) == distinct_rows


def test_dedupe_in_place_limits_file_count_and_splits_skewed_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Skewed input: one month holds half of the distinct rows, and a third of all rows are identical.
    readings_df = (
        session.range(90_000)
        .selectExpr("least(id, 60000) AS n")
        .selectExpr(
            "n AS datetime",
            "n % 7 AS id",
            "0.5D AS value",
            "int(n % 2 * (n % 40)) AS file_month",
        )
    )
    table_path = tmp_path / "copy"
    readings_df.write.partitionBy("file_month").parquet(str(table_path))
    with recorded_work(spark) as metrics:
        deduped_df = household_store.dedupe_in_place(session, str(table_path))

    assert (
        metrics.rows_written
        == deduped_df.count()
        == deduped_df.distinct().count()
        == 60_001
    )
    assert len(list(table_path.glob("file_month=*/part-*"))) <= 2 * 24 + 21
    assert len(snapshot_data_files(table_path / "file_month=0")) > 8


def test_dedupe_in_place_removes_duplicates_from_converted_store(spark, tmp_path):
    source_dir = deliver(tmp_path / "csv", a="h\n" + f"{T0},1,2\n" * 200)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    household_store.convert_csv(session, source_dir, str(tmp_path))
    deduped_df = household_store.dedupe_in_place(
        spark, get_table_path(str(tmp_path), "household_readings")
    )
    assert rows(deduped_df, "file_name", "datetime", "id", "value") == [
        ("a.csv", T0, 1, 2)
    ]


def test_csv_files_are_deduplicated_independently(spark, tmp_path):
    source_dir = deliver(
        tmp_path / "csv", a=f"h\n{T0},1,\n{T0},01,\n", b=f"h\n{T0},1,\n"
    )
    deduped_df = curation.dedupe_csv_files(spark, source_dir, str(tmp_path / "out"))
    assert rows(deduped_df) == [(T0, 1, None, "a.csv"), (T0, 1, None, "b.csv")]


@pytest.mark.parametrize("order", ["12", "21", "121"])
def test_upsert_keeps_latest_delivery_regardless_of_arrival_order(
    spark, tmp_path, overlapped, order
):
    def upsert_deliveries(order):
        store_dir, quarantine_dir = (
            str(tmp_path / f"{name}-{order}") for name in ("store", "quarantine")
        )
        for n in order:
            lines = [(f"{n}.csv", 2, f"{T0},7,{n}"), (f"{n}.csv", 3, f"{T0},{n},0")]
            delivery_df = spark.createDataFrame(
                lines, TABLE_SCHEMAS["household_csv_lines"]
            )
            merged_df = household_store.upsert_delivery(
                delivery_df, store_dir, quarantine_dir
            )
        return rows(merged_df, "id", "value", "file_name")

    assert overlapped(upsert_deliveries) == [
        (1, 0, "1.csv"),
        (2, 0, "2.csv"),
        (7, 2, "2.csv"),
    ]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    existing_rows = [
        (T0, 1, 0.1, 201908),
        (T0, 1, 0.2, 201909),
        (T0, 2, 0.3, 201908),
        (SEPTEMBER_START, 1, 0.4, 201909),
    ]
    write_table(tmp_path / "source.parquet", "household_readings", existing_rows)
    store_dir = tmp_path / "store"
    quarantine_dir = str(tmp_path / "quarantine")
    household_store.start_corrected_store(
        spark, str(tmp_path / "source.parquet"), str(store_dir)
    )
    september_snapshot = snapshot_data_files(store_dir / "month=201909")
    delivery_dir = deliver(
        tmp_path / "new", a=f"h\nbad\n{T0},3,1\n{T0},3,2\n{T0},1,5\n", b=f"h\n{T0},1,\n"
    )
    with crash_on_call(PartitionedStore, "_note", 2), pytest.raises(Stopped):
        household_store.merge_delivered_files(
            spark, delivery_dir, str(store_dir), quarantine_dir
        )

    for _ in range(2):
        household_store.start_corrected_store(
            spark, str(tmp_path / "source.parquet"), str(store_dir)
        )
        merged_df = household_store.merge_delivered_files(
            spark, delivery_dir, str(store_dir), quarantine_dir
        )
        assert rows(merged_df.drop("month")) == [
            (T0, 1, None, "b.csv"),
            (T0, 2, 0.3, None),
            (T0, 3, 2.0, "a.csv"),
            (SEPTEMBER_START, 1, 0.4, None),
        ]
    assert (
        september_snapshot
        and snapshot_data_files(store_dir / "month=201909") == september_snapshot
    )
    assert rows(spark.read.parquet(quarantine_dir), "file_name", "line_text") == [
        ("a.csv", "bad")
    ]


def test_daily_counts_process_each_monthly_file_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "source"
    counts_path = str(tmp_path / "counts")

    def append_readings(*records):
        readings_df = spark.createDataFrame(
            list(records), TABLE_SCHEMAS["household_readings"]
        )
        readings_df.write.partitionBy("file_month").parquet(
            str(source_dir), mode="append"
        )

    append_readings((T0, 1, 0.5, 201908), (T0, 1, 0.5, 201908), (T0, 1, 9.0, 201907))
    household_store.count_new_files(spark, str(source_dir), counts_path)
    for part_file in (source_dir / "file_month=201908").glob("part-*"):
        part_file.write_bytes(
            b"made-up junk, which fails the job if this file is read again"
        )
    append_readings((T0, 1, 0.25, 201909), (SEPTEMBER_START, 1, 1.0, 201909))
    with crash_on_call(PartitionedStore, "_note", 2), pytest.raises(Stopped):
        household_store.count_new_files(spark, str(source_dir), counts_path)

    expected = [
        (1, date(2019, 8, 1), 3, 1.25, 2, 201909),
        (1, date(2019, 9, 1), 1, 1.0, 1, 201909),
    ]
    for _ in range(2):
        assert (
            rows(household_store.count_new_files(spark, str(source_dir), counts_path))
            == expected
        )
    assert PartitionedStore(spark, counts_path).progress == [201907, 201908, 201909]


def test_plausibility_outputs(spark, awkward_data, csv_exports, tmp_path):
    readings_path = get_table_path(awkward_data, "household_readings")
    tables = household_validation.check_plausibility(
        spark, csv_exports, str(tmp_path), readings_path
    )
    over_contract_sql = customers_sql.OVER_CONTRACTED_POWER
    assert_matches_sql(tables["over_contract_raw"], over_contract_sql, awkward_data)
    assert_matches_sql(
        tables["over_contract_trimmed"],
        f"FROM ({over_contract_sql}) WHERE survives_trim",
        awkward_data,
    )
    hourly_df = tables["hourly_profile"].toDF("hour", "n_readings", "mean_kwh")
    assert_matches_sql(hourly_df, households_sql.HOUSEHOLD_HOURLY_PROFILE, awkward_data)
    assert tables["slot_profile"].count() == 96
    for variant, n_rows, over_pct in rows(
        tables["plausibility"], "variant", "n_rows", "over_pct"
    ):
        assert n_rows * over_pct / 100 == pytest.approx(
            tables[f"over_contract_{variant}"].count()
        )


def test_heater_outputs(spark, awkward_data, csv_exports, tmp_path):
    with recorded_work(spark) as metrics:
        tables = validate_heaters(spark, csv_exports, str(tmp_path / "validation"))
    assert (metrics.scans_of("/heaters"), metrics.scans_of("/cohort")) == (4, 3)
    assert not list_scratch_dirs(spark, "heaters")
    profiles_sql = heaters_sql.HEATER_RAW_VS_REFILLED_PROFILE
    for name, power_column in (
        ("raw_heater_share", "raw_w"),
        ("heater_share", "refilled_w"),
    ):
        query = f"SELECT slot, {power_column} AS heater_w FROM ({profiles_sql})"
        assert_matches_sql(tables[name].select("slot", "heater_w"), query, awkward_data)
    slots_sql = f"SELECT id, slot_start, value, reconstructed FROM ({heaters_sql.HOUSEHOLD_MEAN_FILL})"
    assert_matches_sql(tables["household_slots"], slots_sql, awkward_data)
    usage_df = tables["daily_usage"].filter("year(local_date) = 2019")
    assert_matches_sql(usage_df, heaters_sql.HEATER_DAILY_USAGE, awkward_data)
    assert rows(tables["overview"], "subset", "n_ids", "n_common_ids") == [
        ("heater", 10, 8),
        ("household", 8, 8),
    ]

    standalone_tables = clean_and_refill(
        spark, f"{csv_exports}/heater_readings.csv", str(tmp_path / "refill")
    )
    minutes_sql = f"SELECT * EXCLUDE (filled_power, near_gap) FROM ({heaters_sql.HEATER_NOMINAL_FILL})"
    audit_sql = f"""SELECT 'heater_readings' AS table_name, count(*) AS rows_before,
                       (SELECT sum(n_records)::BIGINT FROM ({heaters_sql.HEATER_YEARLY_COVERAGE}))
                       AS rows_after FROM heater_readings"""
    for outputs in (tables, standalone_tables):
        assert_matches_sql(
            outputs["heater_minutes"].drop("voltage"), minutes_sql, awkward_data
        )
        heater_audit_df = outputs["cleaning_audit"].filter(
            "table_name = 'heater_readings'"
        )
        assert_matches_sql(heater_audit_df, audit_sql, awkward_data)


def test_malformed_heater_rows_are_quarantined_before_computing_bounds(spark, tmp_path):
    valid_lines = "".join(
        f"{T0 + 60 * minute},1,{100 * minute},230\n" for minute in range(3)
    )
    csv_text = (
        f"datetime,id,power,voltage\n{valid_lines}bad,1,9000,230\n{T0},x,9000,230\n"
    )
    source_path = (
        f"{deliver(tmp_path / 'csv', heater_readings=csv_text)}/heater_readings.csv"
    )
    tables = clean_and_refill(spark, source_path, str(tmp_path))
    assert rows(tables["malformed_rows"], "datetime", "id") == [(T0, None), (None, 1)]
    assert rows(tables["heater_minutes"], "power") == [(0,), (100,)]
    assert rows(tables["cleaning_audit"]) == [("heater_readings", 3, 2)]


def test_appliance_outputs(spark, awkward_data, csv_exports, tmp_path):
    with recorded_work(spark) as metrics:
        tables = validate_appliances(spark, csv_exports, str(tmp_path))
    assert metrics.scans_of("/plugs") == 4
    assert not list_scratch_dirs(spark, "plugs")
    queries = {
        "meter_gaps": appliances_sql.APPLIANCE_GAP_STATS,
        "type_gaps": appliances_sql.APPLIANCE_GAPS_BY_TYPE,
        "plug_minutes": appliances_sql.APPLIANCE_MINUTE_GRID,
        "type_hourly_profile": appliances_sql.APPLIANCE_TYPE_HOURLY_PROFILE,
    }
    for name, query in queries.items():
        assert_matches_sql(tables[name], query, awkward_data)
    assert ("2019-02-30 00:00:00Z",) in rows(tables["unreadable_rows"], "datetime")
    ranks, energies, totals = zip(
        *rows(tables["type_daily_energy"], "place", "daily_wh", "total_wh")
    )
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert list(energies) == sorted(energies, reverse=True)
    assert totals == pytest.approx([sum(energies)] * len(ranks))


def test_map_outputs(spark, awkward_data, csv_exports, tmp_path):
    csv_paths = (f"{csv_exports}/customers.csv", f"{csv_exports}/heater_readings.csv")
    sections_path = get_table_path(awkward_data, "census_sections")
    tables = maps.map_heater_customers(spark, *csv_paths, sections_path, str(tmp_path))
    columns = ", ".join(tables["area_counts"].columns)
    query = f"SELECT {columns} FROM ({customers_sql.CUSTOMERS_BY_AREA})"
    assert_matches_sql(tables["area_counts"], query, awkward_data)
    features = rows(
        tables["section_map"], "feature_id", "n_customers", F.array_size("rings")
    )
    assert [(feature_id, n_rings) for feature_id, _, n_rings in features] == [
        (1, 2),
        (2, 2),
        (3, None),
        (4, 0),
        (5, 1),
    ]
    assert features[0][1] == features[1][1] > 0 == features[3][1]


def test_prepare_dataset_refuses_to_overwrite_input(spark, awkward_data):
    with pytest.raises(ValueError, match="must not be the input"):
        prepare_dataset(spark, awkward_data, f"file://{awkward_data}/")


def test_prepare_dataset_recovers_from_crash(spark, data_root, tmp_path):
    raw_dir = str(data_root / "sf0.001")
    with crash_on_call(curation, "write_csv"), pytest.raises(Stopped):
        prepare_dataset(spark, raw_dir, str(tmp_path))
    audit_by_table = {
        name: counts
        for name, *counts in rows(prepare_dataset(spark, raw_dir, str(tmp_path)))
    }

    headers = {
        "customers": "customer_id,tension,tariff,power,department,section,segment,zone",
        "meter_links": "customer_id,meter_id",
        "timer_links": "id,id_nodo,fecha_desde,fecha_hasta",
    }
    assert {
        name: read_csv_lines(tmp_path / f"{name}.csv")[0] for name in headers
    } == headers
    for name in ("meter_links", "timer_links"):
        file_names = (
            f"{name}{suffix}.csv"
            for suffix in ("", "_unknown_customer", "_no_consumption")
        )
        row_counts = [
            sum(line != headers[name] for line in read_csv_lines(tmp_path / file_name))
            for file_name in file_names
        ]
        assert audit_by_table[name][:2] == [sum(row_counts), row_counts[0]]
        assert read_csv_lines(tmp_path / f"{name}_report.csv")[1] == ",".join(
            map(str, row_counts)
        )
    households_df = load_table(spark, str(tmp_path), "household_readings")
    assert_matches_sql(
        households_df, "SELECT DISTINCT * FROM household_readings", raw_dir
    )
    assert (tmp_path / "household_readings.parquet" / "file_month=201908").is_dir()
    validation_tables = validate_appliances(
        spark, str(tmp_path), str(tmp_path / "results"), catalogue=raw_dir
    )
    assert_matches_sql(
        validation_tables["type_gaps"], appliances_sql.APPLIANCE_GAPS_BY_TYPE, raw_dir
    )
