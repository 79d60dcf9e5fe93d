"""Round-trip tests for published outputs: prepared datasets, CSV files and converted stores."""

import gzip

import pytest

from meterlens.jobs import curation, household_store
from meterlens.jobs.appliance_validation import validate_appliances
from meterlens.jobs.heater_validation import validate_heaters
from meterlens.jobs.prepare_dataset import prepare_dataset
from meterlens.jobs.publication import analyse_published, publish_dataset
from meterlens.plans import (
    appliances,
    appliances_sql,
    customers,
    customers_sql,
    heaters,
    heaters_sql,
    households_sql,
    quality,
    shared_sql,
)
from meterlens.sources.dataset import load_table
from meterlens.sources.tables import write_parquet
from tests.support import (
    T0,
    assert_matches_sql,
    read_csv_lines,
    rows,
    run_sql,
    write_dataset,
    write_table,
)

# Reference SQL for the curated version of each table that the analyses below read.
CURATED_TABLE_SQL = {
    "household_readings": "SELECT DISTINCT * FROM household_readings",
    "heater_readings": """FROM (SELECT DISTINCT * FROM heater_readings)
                          QUALIFY count(*) OVER (PARTITION BY id) >= 1440""",
    "customer_export": "FROM customer_export",
    "appliance_readings": "FROM appliance_readings",
    "appliances": "FROM appliances",
}


@pytest.fixture(scope="module")
def raw(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def curated(spark, raw, tmp_path_factory) -> str:
    """Build the curated tables with SQL, in the raw layout, as input for the reference queries."""
    curated_dir = tmp_path_factory.mktemp("curated")
    for name, statement in CURATED_TABLE_SQL.items():
        write_parquet(
            spark.createDataFrame(run_sql(statement, raw)),
            f"{curated_dir}/{name}.parquet",
        )
    return str(curated_dir)


def test_analyses_run_on_prepared_dataset(spark, raw, curated, tmp_path):
    prepare_dataset(spark, raw, str(tmp_path))
    for analysis, statement in {
        appliances.appliance_gaps_by_type: appliances_sql.APPLIANCE_GAPS_BY_TYPE,
        appliances.appliance_type_hourly_profile: appliances_sql.APPLIANCE_TYPE_HOURLY_PROFILE,
        customers.over_contracted_power: customers_sql.OVER_CONTRACTED_POWER,
        heaters.heater_daily_usage: heaters_sql.HEATER_DAILY_USAGE,
    }.items():
        assert_matches_sql(analysis(spark, str(tmp_path)), statement, curated)
    shares = validate_heaters(spark, str(tmp_path), str(tmp_path / "results"))[
        "heater_share"
    ]
    assert_matches_sql(shares, shared_sql.heater_shares("heaters"), curated)


def test_reports_are_reproducible_from_published_files(spark, raw, curated, tmp_path):
    publish_dir = tmp_path / "files"
    publish_dataset(spark, raw, str(publish_dir))
    headers = {
        "customers": "customer_id,tension,tariff,power,department,section,segment,zone",
        "appliances": "meter_id,appl_type,customer_id",
        "household_readings": "datetime,id,value",
        "heater_readings": "datetime,id,power,voltage",
        "appliance_readings": "datetime,meter_id,apower",
    }
    assert {
        name: read_csv_lines(publish_dir / f"{name}.csv")[0] for name in headers
    } == headers
    assert (publish_dir / "heater_cohort" / "file_month=201908").is_dir()

    tables = analyse_published(spark, str(publish_dir), str(tmp_path / "results"))
    for name, statement in {
        "households/completeness/frequencies": households_sql.RECORDS_PER_DAY_FREQUENCIES,
        "heaters/heater_share": shared_sql.heater_shares("heaters"),
        "appliances/type_gaps": appliances_sql.APPLIANCE_GAPS_BY_TYPE,
        "appliances/type_hourly_profile": appliances_sql.APPLIANCE_TYPE_HOURLY_PROFILE,
    }.items():
        assert_matches_sql(tables[name], statement, curated)
    assert tables["appliances/unreadable_rows"].isEmpty()
    assert tables["households/slot_profile"].count() == 96


def test_gzip_readings_have_csv_headers_and_round_trip(spark, tmp_path):
    timestamps = range(T0, T0 + 60 * 1500, 60)
    tables = {
        "household_readings": [(ts, 7, 0.25, 201908) for ts in timestamps],
        "heater_readings": [(ts, 7, 1500.0, None) for ts in timestamps],
    }
    plug_readings = [("2019-08-01 03:00:00Z", "A", 2.0)] * 1500
    raw_dir = write_dataset(
        tmp_path / "raw", **tables, appliance_readings=plug_readings
    )
    publish_dir = tmp_path / "files"
    published = publish_dataset(spark, raw_dir, str(publish_dir), compression="gzip")

    for name, records in (
        tables | {"appliance_readings": [(T0, "A", 2.0)] * 1500}
    ).items():
        assert rows(load_table(spark, str(publish_dir), name)) == records
        compressed = [
            part.read_bytes() for part in (publish_dir / f"{name}.csv").rglob("part-*")
        ]
        decompressed = list(map(gzip.decompress, compressed))
        assert all(content.startswith(b"datetime,") for content in decompressed)
        assert 3 * sum(map(len, compressed)) < sum(map(len, decompressed))
    assert published["heater_cohort"].count() == 1500
    assert {
        part.suffix for part in (publish_dir / "heater_cohort").rglob("part-*")
    } == {".gz"}


def test_epoch_and_string_plug_timestamps_produce_same_reports(
    spark, awkward_data, tmp_path
):
    curation.convert_appliance_times(spark, awkward_data, str(tmp_path))
    (tmp_path / "appliance_readings.csv").symlink_to(
        tmp_path / "appliance_readings_epoch.csv"
    )
    tables = validate_appliances(
        spark, str(tmp_path), str(tmp_path / "results"), awkward_data
    )
    assert_matches_sql(
        tables["meter_gaps"], appliances_sql.APPLIANCE_GAP_STATS, awkward_data
    )
    assert_matches_sql(
        tables["plug_minutes"], appliances_sql.APPLIANCE_MINUTE_GRID, awkward_data
    )


def test_plug_file_without_parseable_timestamps_raises(spark, tmp_path):
    (tmp_path / "appliance_readings.csv").write_text(
        "datetime,meter_id,apower\n1/8/2019,A,1\n"
    )
    with pytest.raises(ValueError, match="no time in"):
        load_table(spark, str(tmp_path), "appliance_readings")


@pytest.mark.parametrize(
    "text",
    ["\ufeffID,note,voltage,power,datetime\n2,x,4,3,1\n", "fecha,nodo,w,v\n1,2,3,4\n"],
)
def test_csv_columns_resolve_by_name_with_positional_fallback(spark, tmp_path, text):
    (tmp_path / "heater_readings.csv").write_text(text)
    assert rows(load_table(spark, str(tmp_path), "heater_readings")) == [(1, 2, 3, 4)]


def test_thresholds_apply_correctly_to_single_precision_store(spark, tmp_path):
    values = {1: 2.186, 2: 2.187, 3: 0.925, 4: 0.926, 5: 1.13}
    lines = "".join(
        f"{T0 + 31 * 86400},{customer},{kwh}\n" for customer, kwh in values.items()
    )
    (tmp_path / "data.csv").write_text(f"header\n{lines}")
    store = tmp_path / "store"
    household_store.convert_csv(spark, str(tmp_path / "data.csv"), str(store))
    contracts = [(customer, None, None, None, 3700.0) for customer in (3, 4)]
    write_table(store / "customer_export.parquet", "customer_export", contracts)
    for name in ("heater_readings", "appliance_readings"):
        write_table(store / f"{name}.parquet", name, [])

    assert rows(quality.slice_series(spark, str(store)), "id") == [(2,)]
    assert rows(customers.over_contracted_power(spark, str(store)), "id") == [(4,)]
    failure_counts = dict(
        rows(quality.outlier_rule_audit(spark, str(store)), "rule", "n_failed")
    )
    assert (failure_counts["household_cap"], failure_counts["household_cut"]) == (2, 1)
