"""Shapefile reader for polygon layers, based on the ESRI Shapefile Technical Description (1998).

A layer is a ``.shp`` file of shapes and a dBASE III ``.dbf`` file of attributes with the same stem.
Files are decoded in parallel, and shapes are joined to attributes on layer and record number.
"""

import struct
import sys
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.sources.schemas import RINGS_TYPE

# Pickle the decoders by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shape type codes for Null Shape, and for Polygon, PolygonZ and PolygonM.
_NULL_SHAPE_TYPE = 0
_POLYGON_SHAPE_TYPES = (5, 15, 25)

_ENCODING = "iso-8859-1"


def read_layer_files(spark: SparkSession, directory: str, extension: str) -> DataFrame:
    """Read the files in a directory that have the given extension as ``(layer, content)``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{extension}")
        .load(directory)
    )
    stem = F.regexp_extract("path", rf"([^/]*)\.{extension}$", 1)
    return files.select(stem.alias("layer"), "content")


def layers_without_attributes(spark: SparkSession, directory: str) -> DataFrame:
    """Return the stems of ``.shp`` files with no matching ``.dbf``, without opening any file."""
    shp_layers = read_layer_files(spark, directory, "shp").select("layer")
    return shp_layers.join(
        read_layer_files(spark, directory, "dbf"), "layer", "left_anti"
    )


def read_area_layers(spark: SparkSession, directory: str) -> DataFrame:
    """Read every layer in a directory as ``(layer, record_no, rings, attributes)``.

    ``rings`` is null for a null shape. ``attributes`` maps field names to string values, with
    surrounding spaces trimmed and blanks converted to null.
    """
    dbf_files = read_layer_files(spark, directory, "dbf")
    shapes = (
        read_layer_files(spark, directory, "shp")
        .join(dbf_files.select("layer"), "layer", "left_semi")
        .mapInArrow(_decode_shapes, f"layer STRING, record_no INT, rings {RINGS_TYPE}")
    )
    attributes = dbf_files.mapInArrow(
        _decode_attributes,
        "layer STRING, record_no INT, attributes MAP<STRING, STRING>",
    )
    return shapes.join(attributes, ["layer", "record_no"], "left")


def _decode_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    point_type = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    return _decode_files(
        batches, _parse_shape_records, pa.field("rings", pa.list_(pa.list_(point_type)))
    )


def _decode_attributes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    map_type = pa.map_(pa.string(), pa.string())
    return _decode_files(
        batches, _parse_attribute_records, pa.field("attributes", map_type)
    )


def _decode_files(batches, parse_records, field: pa.Field) -> Iterator[pa.RecordBatch]:
    """Parse each file with ``parse_records`` and yield the numbered records in small batches."""
    schema = pa.schema([("layer", pa.string()), ("record_no", pa.int32()), field])
    for batch in batches:
        for layer, content in zip(batch["layer"].to_pylist(), batch["content"]):
            records = enumerate(parse_records(content.as_py()), start=1)
            while chunk := list(islice(records, 1000)):
                record_numbers, values = zip(*chunk)
                yield pa.record_batch(
                    [[layer] * len(chunk), record_numbers, values], schema=schema
                )


def _parse_shape_records(content: bytes) -> Iterator[list | None]:
    """Yield the rings of each ``.shp`` record. Record lengths are stored in 16-bit words."""
    offset = 100
    while offset + 12 <= len(content):
        (n_words,) = struct.unpack_from(">I", content, offset + 4)
        start = offset + 8
        offset = offset + 8 + 2 * n_words
        (shape_type,) = struct.unpack_from("<i", content, start)
        if shape_type == _NULL_SHAPE_TYPE:
            yield None
            continue
        if shape_type not in _POLYGON_SHAPE_TYPES:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        n_rings, n_points = struct.unpack_from("<2i", content, start + 36)
        ring_starts = struct.unpack_from(f"<{n_rings}i", content, start + 44)
        points = np.frombuffer(
            content, "<f8,<f8", n_points, start + 44 + 4 * n_rings
        ).tolist()
        yield [points[first:end] for first, end in pairwise([*ring_starts, n_points])]


def _parse_attribute_records(content: bytes) -> Iterator[dict[str, str | None]]:
    """Yield the fields of each ``.dbf`` record, skipping records marked as deleted."""
    n_records, header_size, record_size = struct.unpack_from("<IHH", content, 4)
    field_slices, field_offset = {}, 1
    for descriptor_offset in range(32, header_size - 1, 32):
        if content[descriptor_offset] == 0x0D:
            break
        name = (
            content[descriptor_offset : descriptor_offset + 11]
            .split(b"\0")[0]
            .decode(_ENCODING)
            .strip()
        )
        width = content[descriptor_offset + 16]
        field_slices[name] = slice(field_offset, field_offset + width)
        field_offset += width
    for start in range(header_size, header_size + n_records * record_size, record_size):
        record = content[start : start + record_size].decode(_ENCODING)
        if not record.startswith("*"):
            yield {
                name: record[span].strip(" ") or None
                for name, span in field_slices.items()
            }
