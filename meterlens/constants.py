"""Default values for the utility's data. Each can be overridden through operator parameters."""

TIME_ZONE = "America/Montevideo"

# Durations in seconds.
MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400

SLOTS_PER_DAY = DAY // QUARTER_HOUR
MINUTES_PER_DAY = DAY // MINUTE

# Outlier limits. The household cap removes unusually high quarter-hour readings, while the outlier
# threshold removes only implausible ones.
HOUSEHOLD_CAP_KWH = 1.13
HOUSEHOLD_OUTLIER_THRESHOLD_KWH = 2.186
HEATER_CAP_W = 2000
OUTLIER_QUANTILE = 0.99

# Upper quantiles, in per mille, that are inspected when choosing a cap.
UPPER_PERMILLES = (800, 900, 950, 975, 980, 985, 990, 995, 1000)

# A day is complete if it has readings for at least 95% of its 96 quarter-hours.
COMPLETE_DAY_RECORDS = 92

# Customers with contracted power at or above this limit are not considered households.
HOUSEHOLD_POWER_LIMIT_W = 40000

CAPITAL_DEPARTMENT = 1

# First and last file month (YYYYMM) of the period used to compare heaters with their households.
COHORT_MONTHS = (201907, 201911)

# The catalogue's type name for water heaters, and the shorter type names used in reports.
WATER_HEATER_TYPE = "electric water heating appliance"
REPORTED_TYPE_NAMES = {WATER_HEATER_TYPE: "electric water heater"}
