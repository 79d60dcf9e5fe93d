"""Jobs for loading map layers and mapping water heater customers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import CAPITAL_DEPARTMENT
from meterlens.operators.areas import (
    area_customer_map,
    count_customers_by_area,
    with_department_names,
)
from meterlens.operators.curation import clean_customers, customers_with_readings
from meterlens.sources.dataset import read_table
from meterlens.sources.shapefiles import layers_without_attributes, read_area_layers
from meterlens.sources.tables import write_tables

# Census layer attributes to extract as top-level columns, with their data types.
CENSUS_ATTRIBUTES = {
    "DEPTO": "int",
    "SECCION": "int",
    "SEGMENTO": "int",
    "NOMBDEPTO": "string",
}


def load_map_layers(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Load a directory of shapefiles into a polygon table and list layers without attributes."""

    def extract_attribute(name: str, data_type: str) -> Column:
        raw_value = F.try_element_at("attributes", F.lit(name))
        # Numeric dBASE fields may carry decimals even when they hold a code.
        return (
            raw_value
            if data_type == "string"
            else raw_value.try_cast("double").try_cast(data_type)
        )

    polygons = read_area_layers(spark, source).withColumns(
        {
            name.lower(): extract_attribute(name, data_type)
            for name, data_type in CENSUS_ATTRIBUTES.items()
        }
    )
    tables = {
        "polygons": polygons,
        "layers_without_attributes": layers_without_attributes(spark, source),
    }
    return write_tables(tables, output)


def map_heater_customers(
    spark: SparkSession,
    customers: str,
    heater_readings: str,
    census_sections: str,
    output: str,
    department: int = CAPITAL_DEPARTMENT,
) -> dict[str, DataFrame]:
    """Count heater customers per census area and join the counts to one department's polygons."""
    sections = read_table(spark, census_sections, "census_sections")
    heater_customers = customers_with_readings(
        clean_customers(read_table(spark, customers, "customers")),
        read_table(spark, heater_readings, "heater_readings"),
    )
    area_counts = with_department_names(
        count_customers_by_area(heater_customers), sections
    )
    tables = write_tables({"area_counts": area_counts}, output)
    section_map = area_customer_map(sections, tables["area_counts"], department)
    return tables | write_tables({"section_map": section_map}, output)
