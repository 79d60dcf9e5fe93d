"""Analyse household readings by customer attributes: contracted power, tariff and department.

Some customers have multiple rows, so each required attribute is deduplicated before joining.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.constants import (
    CAPITAL_DEPARTMENT,
    HOUSEHOLD_POWER_LIMIT_W,
    OUTLIER_QUANTILE,
    QUARTER_HOUR,
    TIME_ZONE,
)
from meterlens.functions.clock import (
    floor_to,
    is_weekend,
    local_date,
    local_hour,
    local_month,
    month_label,
)
from meterlens.functions.parsing import normalize_label
from meterlens.functions.units import (
    match_precision,
    kwh_to_kw,
    kwh_to_watts,
    percent,
    watts_to_kw,
)
from meterlens.operators.joins import Lookup, join_lookup, full_outer_join_summaries
from meterlens.operators.quantiles import Distribution
from meterlens.operators.statistics import compute_moments

# Conversion factors from 15-minute kWh to kW, for comparison with the contracted power. The
# lenient factor only flags readings above 16 times the contracted power.
PHYSICAL_KW_PER_KWH = 4.0
LENIENT_KW_PER_KWH = 0.25


def contracted_power(
    customers: DataFrame, limit: float = HOUSEHOLD_POWER_LIMIT_W
) -> DataFrame:
    """Return each customer's maximum contracted power below ``limit`` as ``(id, contract_w)``."""
    households = customers.filter(F.col("power") < limit)
    return households.groupBy(_customer_id_as_id()).agg(
        F.max("power").alias("contract_w")
    )


def primary_departments(customers: DataFrame) -> DataFrame:
    """Return each customer's lowest department code as ``(id, department)``."""
    with_department = customers.filter(F.col("department").isNotNull())
    return with_department.groupBy(_customer_id_as_id()).agg(
        F.min("department").alias("department")
    )


def with_contracted_power(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``contract_w`` to every reading; null for customers without one."""
    return join_lookup(readings, contracted_power(customers), "id", "left")


def exceeds_contract(kw_per_kwh: float = PHYSICAL_KW_PER_KWH) -> Column:
    """Return whether a reading's demand exceeds its ``contract_w``."""
    return F.col("value") > match_precision(
        "value", watts_to_kw("contract_w") / kw_per_kwh
    )


def filter_over_contract(readings: DataFrame, bound: float | None) -> DataFrame:
    """Keep readings above ``contract_w``, adding flags for the lenient check and outlier bound."""
    return readings.filter(exceeds_contract()).select(
        "datetime",
        "id",
        "value",
        "contract_w",
        exceeds_contract(LENIENT_KW_PER_KWH).alias("over_lenient"),
        _is_within_bound(bound).alias("survives_trim"),
    )


def monthly_consumption(
    readings: DataFrame, bound: float | None, tz: str = TIME_ZONE
) -> DataFrame:
    """Aggregate the row count, raw energy and trimmed energy per customer and local month.

    Trimmed energy includes only readings at or below ``bound``.
    """
    return (
        readings.withColumn("date", local_date("datetime", tz))
        .groupBy("id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("raw_kwh"),
            F.sum(F.when(_is_within_bound(bound), F.col("value"))).alias("trimmed_kwh"),
        )
    )


def plausibility(
    readings: DataFrame, bound: float | None, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute the row count, maximum, mean monthly energy and percentage above ``contract_w``.

    The raw and trimmed variants are computed in a single scan.
    """
    variants = {"raw": F.lit(True), "trimmed": _is_within_bound(bound)}
    checks = {
        "over": exceeds_contract(),
        "over_lenient": exceeds_contract(LENIENT_KW_PER_KWH),
    }

    def build_monthly_aggs(variant: str, included: Column) -> list[Column]:
        value = F.when(included, F.col("value"))
        return [
            F.count_if(included).alias(f"{variant}_rows"),
            F.max(value).alias(f"{variant}_max"),
            F.sum(value).alias(f"{variant}_kwh"),
            *(
                F.count_if(included & c).alias(f"{variant}_{name}")
                for name, c in checks.items()
            ),
        ]

    def summarise(variant: str) -> Column:
        n_rows = F.coalesce(F.sum(f"{variant}_rows"), F.lit(0))
        n_months = F.count_if(F.col(f"{variant}_rows") > 0)
        kwh = F.coalesce(F.sum(f"{variant}_kwh"), F.lit(0.0))
        return F.struct(
            F.lit(variant).alias("variant"),
            F.lit(bound).cast("double").alias("bound"),
            n_rows.alias("n_rows"),
            F.max(f"{variant}_max").alias("max_kwh"),
            F.try_divide(kwh, n_months).alias("mean_monthly_kwh"),
            *(
                percent(F.sum(f"{variant}_{name}"), n_rows).alias(f"{name}_pct")
                for name in checks
            ),
        )

    monthly = readings.groupBy("id", local_month("datetime", tz)).agg(
        *(agg for variant in variants.items() for agg in build_monthly_aggs(*variant))
    )
    return monthly.agg(F.array(*map(summarise, variants)).alias("rows")).select(
        F.inline("rows")
    )


def monthly_mean_by_area(
    monthly: DataFrame,
    measure: str,
    customers: DataFrame,
    capital: int = CAPITAL_DEPARTMENT,
) -> DataFrame:
    """Compute the mean monthly total for the ``capital``, ``rest`` and ``all`` areas.

    Customers listed only outside the capital, or missing from ``customers``, count as ``rest``.
    """
    in_capital = customers.filter(F.col("department") == capital)
    in_capital = in_capital.select(
        _customer_id_as_id(), F.lit("capital").alias("home")
    ).distinct()
    areas = F.array(F.coalesce("home", F.lit("rest")), F.lit("all"))
    return (
        monthly.filter(F.col(measure).isNotNull())
        .join(in_capital, "id", "left")
        .withColumn("area", F.explode(areas))
        .groupBy("area")
        .agg(F.count("*").alias("n_customer_months"), F.avg(measure).alias("mean_kwh"))
    )


def tariff_profiles(
    readings: DataFrame, customers: DataFrame, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute mean energy by tariff, weekend flag and hour.

    Readings of a customer with multiple tariffs are counted under each tariff.
    """
    tariffs = (
        customers.select(
            _customer_id_as_id(), normalize_label("tariff").alias("tariff")
        )
        .dropna()
        .distinct()
    )
    per_customer = readings.groupBy(
        "id",
        is_weekend(local_date("datetime", tz)).alias("weekend"),
        local_hour("datetime", tz).alias("hour"),
    ).agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    return (
        per_customer.join(tariffs, "id", "left")
        .fillna("unknown", ["tariff"])
        .groupBy("tariff", "weekend", "hour")
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("n").alias("n_readings"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_kwh"),
        )
    )


def power_utilisation(
    readings: DataFrame, customers: DataFrame, quantile: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Compute mean, maximum and near-peak demand per customer.

    Utilisation is the near-peak demand as a percentage of the contracted power.
    """
    distribution = Distribution.of(
        readings.filter(F.col("value").isNotNull()), "value", ["id"]
    )
    near_peak_w = kwh_to_watts("bound")
    contract_w = F.col("contract_w")
    return (
        full_outer_join_summaries(
            [compute_moments(distribution), distribution.bounds(quantile)], ["id"]
        )
        .join(contracted_power(customers), "id", "left")
        .select(
            "id",
            F.col("n").alias("n_readings"),
            kwh_to_watts("mean").alias("mean_w"),
            kwh_to_watts("max_value").alias("max_w"),
            near_peak_w.alias("near_peak_w"),
            contract_w,
            F.when(contract_w > 0, percent(near_peak_w, contract_w)).alias(
                "utilisation_pct"
            ),
        )
    )


def peak_demand(
    readings: DataFrame, customers: DataFrame, tz: str = TIME_ZONE
) -> DataFrame:
    """Find the peak 15-minute slot, its customer count and the load factor by department and month.

    Duplicate rows are counted once. Customers are counted only for the peak slots, which avoids a
    second shuffle of all readings.
    """
    departments = Lookup.of(primary_departments(customers), "id")
    readings = readings.select("id", "datetime", "value")
    slot_start = floor_to("datetime", QUARTER_HOUR).alias("peak_start")
    demand = (
        departments.join(readings.distinct())
        .groupBy("department", slot_start)
        .agg(F.round(kwh_to_kw(F.sum("value")), 3).alias("kw"))
    )
    monthly = demand.groupBy(
        "department", local_month("peak_start", tz).alias("month")
    ).agg(
        F.max("kw").alias("peak_kw"),
        F.min_by("peak_start", F.struct(-F.col("kw"), "peak_start")).alias(
            "peak_start"
        ),
        F.avg("kw").alias("mean_kw"),
    )
    peaks = Lookup.of(monthly, ["department", "peak_start"])
    return (
        peaks.join(departments.join(readings.select("id", slot_start)))
        .groupBy("department", "month", "peak_kw", "peak_start", "mean_kw")
        .agg(F.count_distinct("id").alias("n_customers"))
        .select(
            "department",
            month_label("month").alias("month"),
            "peak_kw",
            "peak_start",
            "n_customers",
            "mean_kw",
            F.try_divide("mean_kw", "peak_kw").alias("load_factor"),
        )
    )


def _customer_id_as_id() -> Column:
    return F.col("customer_id").alias("id")


def _is_within_bound(bound: float | None) -> Column:
    return F.lit(False) if bound is None else F.col("value") <= bound
