"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Tables may be heavily skewed toward one series, timestamp or duplicated row. To handle this, rows
are pre-aggregated before shuffles, windows are partitioned by series and day or month rather than
by series alone, and joins to per-series tables go through :mod:`meterlens.operators.joins`.
"""
