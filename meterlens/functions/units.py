"""Energy and power unit conversions, and ratios that return null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlens.constants import HOUR, MINUTE, QUARTER_HOUR
from meterlens.functions import ColumnOrName, as_column


def kwh_to_watts(kwh: ColumnOrName, step: int = QUARTER_HOUR) -> Column:
    """Convert kWh consumed over ``step`` seconds to mean power in watts."""
    return as_column(kwh) * (1000 * HOUR / step)


def kwh_to_kw(kwh: ColumnOrName, step: int = QUARTER_HOUR) -> Column:
    """Convert kWh consumed over ``step`` seconds to mean power in kilowatts."""
    return as_column(kwh) * (HOUR / step)


def wh_to_watts(wh: ColumnOrName, step: int = MINUTE) -> Column:
    """Convert Wh consumed over ``step`` seconds to mean power in watts."""
    return as_column(wh) * (HOUR / step)


def watts_to_wh(watts: ColumnOrName, step: int = MINUTE) -> Column:
    """Convert a power sample, or a sum of samples, each lasting ``step`` seconds, to Wh."""
    return as_column(watts) / (HOUR / step)


def watts_to_kw(watts: ColumnOrName) -> Column:
    """Convert watts to kilowatts."""
    return as_column(watts) / 1000


def match_precision(measure: ColumnOrName, threshold: Column | float | None) -> Column:
    """Cast a threshold to the measure's precision, since float 2.186 exceeds double 2.186."""
    threshold = F.lit(threshold).cast("double")
    return F.when(F.typeof(measure) == "float", threshold.cast("float")).otherwise(
        threshold
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(as_column(part) * 100.0, total)
