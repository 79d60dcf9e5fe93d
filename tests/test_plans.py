"""Tests that compare each named analysis with its reference SQL and check its query plan."""

import re
from importlib import import_module

import pytest

from meterlens.plans import heaters, households
from tests.support import assert_matches_sql, recorded_work

MODULES = (
    "households",
    "quality",
    "heaters",
    "appliances",
    "customers",
    "curation",
    "streams",
)

# Together, these analyses cover every join and quantile whose strategy depends on input size.
SIZE_DEPENDENT = (
    "complete_day_readings",
    "heater_daily_usage",
    "appliance_minute_grid",
    "series_excerpt",
    "curate_meter_links",
    "household_delivery_upsert",
    "customer_device_groups",
    "cleaning_inspection_job",
)


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def collect_analysis_cases() -> list:
    cases = []
    for module_name in MODULES:
        module = import_module(f"meterlens.plans.{module_name}")
        for name, statement in vars(
            import_module(f"meterlens.plans.{module_name}_sql")
        ).items():
            analysis = getattr(module, name.lower(), None)
            if name.isupper() and callable(analysis):
                cases.append(pytest.param(analysis, statement, id=name.lower()))
    return cases


@pytest.mark.parametrize(("analysis", "statement"), collect_analysis_cases())
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_analysis_matches_reference_sql(
    spark, data_sets, overlapped, capsys, data, analysis, statement
):
    def run_and_compare(data, analysis, statement):
        result = analysis(spark, data_sets[data])
        assert_matches_sql(result, statement, data_sets[data])
        return result

    plan = get_explain_output(overlapped(run_and_compare), capsys)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("analysis", "statement"),
    [case for case in collect_analysis_cases() if case.id in SIZE_DEPENDENT],
)
def test_large_table_strategies_match_reference_sql(
    spark, as_if_large, awkward_data, analysis, statement
):
    assert_matches_sql(analysis(spark, awkward_data), statement, awkward_data)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data, capsys):
    plan = get_explain_output(
        households.trimmed_slot_profile(spark, sample_data), capsys
    )
    assert "PushedFilters: [IsNotNull(value), LessThanOrEqual(value," in plan
    assert "ReadSchema: struct<datetime:bigint,value:double>" in plan


def test_daily_usage_reuses_grid_partitioning_by_day(spark, sample_data, capsys):
    plan = get_explain_output(heaters.heater_daily_usage(spark, sample_data), capsys)
    assert (
        len(re.findall(r"hashpartitioning\(id#\w+, local_date#\w+, \d+\)", plan)) == 1
    )
    assert set(re.findall(r"windowspecdefinition\(id#\w+, (\w+)#", plan)) == {
        "local_date"
    }


def test_large_lookup_join_scans_readings_once(spark, as_if_large, sample_data):
    with recorded_work(spark) as metrics:
        result = households.complete_day_readings(spark, sample_data)
        result.write.save(format="noop", mode="append")
    # One scan each for computing the bound, counting the days and running the join.
    assert metrics.scans_of("household_readings.parquet") == 3


def test_raw_share_profile_computes_no_quantiles(spark, sample_data):
    with recorded_work(spark) as metrics:
        heaters.heater_raw_share_profile(spark, sample_data).collect()
    assert not any("percentile" in node for node in metrics.nodes)
