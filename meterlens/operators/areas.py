"""Customer counts, supply quality and map geometry by census area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.constants import CAPITAL_DEPARTMENT
from meterlens.functions.geometry import polygon_measures
from meterlens.functions.units import percent

# Census hierarchy from coarsest to finest. Each code is unique only within its parent level.
AREA_LEVELS = ("department", "section", "segment")

# Nominal 230 V with a 10% tolerance.
VOLTAGE_BAND = (207, 253)


def count_customers_by_area(customers: DataFrame) -> DataFrame:
    """Count distinct customers per department, section and segment, labelled by ``area_level``.

    A customer with a null area code is still counted at the parent levels.
    """
    depth = len(AREA_LEVELS) - F.bit_count(F.grouping_id())
    n_codes = F.size(F.array_compact(F.array(*AREA_LEVELS)))
    return (
        customers.rollup(*AREA_LEVELS)
        .agg(depth.alias("depth"), F.count_distinct("customer_id").alias("n_customers"))
        .filter((F.col("depth") > 0) & (F.col("depth") == n_codes))
        .select(
            F.element_at(F.lit(list(AREA_LEVELS)), F.col("depth")).alias("area_level"),
            *AREA_LEVELS,
            "n_customers",
        )
    )


def with_department_names(areas: DataFrame, sections: DataFrame) -> DataFrame:
    """Add ``department_name``, using the first spelling in ``sections`` in code point order."""
    names = sections.groupBy(F.col("depto").alias("department")).agg(
        F.min("nombdepto").alias("department_name")
    )
    return areas.join(names, "department", "left").select(
        *areas.columns, "department_name"
    )


def with_centroids(polygons: DataFrame) -> DataFrame:
    """Add ``area_m2``, ``centroid_x`` and ``centroid_y`` for the polygon in ``rings``."""
    measures = F.inline(F.array(polygon_measures("rings")))
    return polygons.select("*", measures.alias("area_m2", "centroid_x", "centroid_y"))


def with_geometry_summary(polygons: DataFrame) -> DataFrame:
    """Add the ring count, stored point count, minimum coordinates and net area."""
    points = F.flatten("rings")
    return polygons.withColumns(
        {
            "n_rings": F.coalesce(F.array_size("rings"), F.lit(0)),
            "n_points": F.coalesce(F.array_size(points), F.lit(0)),
            "min_x": F.array_min(points["x"]),
            "min_y": F.array_min(points["y"]),
            "area_m2": polygon_measures("rings").area,
        }
    )


def area_customer_map(
    sections: DataFrame, area_counts: DataFrame, department: int = CAPITAL_DEPARTMENT
) -> DataFrame:
    """Return each section polygon of a department with its customer count and label position."""
    in_department = (F.col("area_level") == "section") & (
        F.col("department") == department
    )
    counts = area_counts.filter(in_department).withColumnRenamed("section", "seccion")
    return (
        with_centroids(sections.filter(F.col("depto") == department))
        .join(counts, "seccion", "left")
        .select(
            "feature_id",
            "seccion",
            F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
            F.col("centroid_x").alias("label_x"),
            F.col("centroid_y").alias("label_y"),
            "rings",
        )
    )


def voltage_by_section(
    readings: DataFrame, customers: DataFrame, band: tuple[float, float] = VOLTAGE_BAND
) -> DataFrame:
    """Summarise positive heater voltages and the percentage outside ``band`` per census section."""
    voltage = F.col("voltage")
    heater_stats = (
        readings.filter(voltage > 0)
        .groupBy(F.col("id").alias("customer_id"))
        .agg(
            F.count("*").alias("n"),
            F.sum(voltage).alias("total"),
            F.min(voltage).alias("lowest"),
            F.max(voltage).alias("highest"),
            F.count_if(~voltage.between(*band)).alias("n_outside"),
        )
    )
    customer_areas = (
        customers.select("customer_id", "department", "section").dropna().distinct()
    )
    return (
        heater_stats.join(customer_areas, "customer_id")
        .groupBy("department", "section")
        .agg(
            F.count("*").alias("n_heaters"),
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("mean_voltage"),
            F.min("lowest").alias("min_voltage"),
            F.max("highest").alias("max_voltage"),
            percent(F.sum("n_outside"), F.sum("n")).alias("out_of_band_pct"),
        )
    )
