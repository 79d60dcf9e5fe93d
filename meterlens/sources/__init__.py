"""Data I/O: declared schemas, Parquet, CSV, shapefiles and restartable stores."""
