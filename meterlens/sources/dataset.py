"""Load tables stored as ``NAME.csv`` or ``NAME.parquet`` in a raw or published dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlens.functions.parsing import iso_to_epoch
from meterlens.sources.csv_files import read_csv, read_header, align_schema_to_header
from meterlens.sources.filesystem import Location
from meterlens.sources.schemas import EPOCH_PLUG_FILE_SCHEMA, TABLE_SCHEMAS
from meterlens.sources.tables import read_parquet, get_table_path

# Tables with manually entered text, which may contain line breaks.
_FREE_TEXT_TABLES = ("customer_export", "customers", "appliances", "meter_links")

# Maps raw table names to their replacements in a published dataset.
_PUBLISHED_TABLE_NAMES = {"customer_export": "customers"}

# Number of parseable timestamps sampled to detect a plug file's timestamp format.
_TIMESTAMP_SAMPLE_SIZE = 1000


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table by name from a raw or published dataset, in either CSV or Parquet format."""
    for stored_name in filter(None, (name, _PUBLISHED_TABLE_NAMES.get(name))):
        for path in (
            f"{data_dir}/{stored_name}.csv",
            get_table_path(data_dir, stored_name),
        ):
            if Location(spark, path).exists():
                return read_table(spark, path, stored_name)
    raise FileNotFoundError(f"{data_dir} has neither {name}.csv nor {name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table's declared columns from CSV if ``path`` ends in ``.csv``, else from Parquet.

    CSV columns are matched by header name, or by position if the names differ. Plug reading
    timestamps may be UTC strings or epoch seconds and are returned in their source format.
    """
    if not path.endswith(".csv"):
        return read_parquet(spark, path, name)
    header = read_header(spark, path)

    def read_with_schema(schema: str) -> DataFrame:
        aligned_schema = align_schema_to_header(header, schema)
        df = read_csv(spark, path, aligned_schema, free_text=name in _FREE_TEXT_TABLES)
        return df.select(StructType.fromDDL(schema).names)

    df = read_with_schema(TABLE_SCHEMAS[name])
    if name == "appliance_readings" and _has_epoch_timestamps(df, path):
        return read_with_schema(EPOCH_PLUG_FILE_SCHEMA)
    return df


def _has_epoch_timestamps(plugs_df: DataFrame, path: str) -> bool:
    is_epoch = F.col("datetime").try_cast("bigint").isNotNull()
    parseable_df = plugs_df.filter(is_epoch | iso_to_epoch("datetime").isNotNull())
    epoch_flags = [
        row[0] for row in parseable_df.select(is_epoch).take(_TIMESTAMP_SAMPLE_SIZE)
    ]
    if not epoch_flags and not plugs_df.isEmpty():
        raise ValueError(f"no time in {path} is UTC text or epoch seconds")
    return 2 * sum(epoch_flags) > len(epoch_flags)
