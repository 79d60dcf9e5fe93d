"""Curation, validation and analysis of smart-meter electricity data on Apache Spark.

Readings are long-format DataFrames with a series key, a ``datetime`` in epoch seconds and one or
more measures. Subpackages, from the lowest layer to the highest:

``functions``  column expressions
``sources``    schemas, readers, writers and a restartable partitioned store
``operators``  DataFrame transformations
``models``     trained estimators, evaluated on held-out data
``jobs``       batch jobs that read input paths and write output paths
``streaming``  streaming jobs that incrementally update stored tables
``plans``      named analyses that run on a dataset directory
"""

__version__ = "0.1.0"
