"""Tests for the file readers and writers."""

import struct
from datetime import date
from types import SimpleNamespace

import pytest

from meterlens.jobs.maps import load_map_layers
from meterlens.operators.areas import with_geometry_summary
from meterlens.sources.csv_files import read_csv, rewrite_shards, write_csv
from meterlens.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    create_scratch_dir,
    get_shared_dir,
)
from meterlens.sources.text_lines import read_lines
from tests.support import read_csv_lines, rows


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        'say "b", twice',
        "c\nd",
        "e\\",
        "#f",
        "ñ",
        "NaN",
        '""',
    ]
    texts += ["g\rh", "i\r\nj", "\tk\t", '"m', "n\x01"]
    records = [(text, 0.1 + 0.2, date(2019, 8, 1)) for text in texts] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(records, "text STRING, number DOUBLE, day DATE")
    for header in (True, False):
        assert rows(write_csv(df, str(tmp_path / "table.csv"), header)) == rows(df)


@pytest.mark.parametrize(("header", "read_back"), [(True, "\ufeffa"), (False, "a")])
def test_byte_order_mark_is_stripped_only_at_start_of_file(
    spark, tmp_path, header, read_back
):
    df = spark.createDataFrame([("\ufeffa",)], "text STRING")
    assert rows(write_csv(df, str(tmp_path / "table.csv"), header)) == [(read_back,)]


def test_csv_with_fixed_decimals(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 1234.5), (2, 0.12345), (3, None)], "n INT, v DOUBLE"
    )
    write_csv(df.coalesce(1), str(tmp_path / "table.csv"), decimals=3)
    assert read_csv_lines(tmp_path) == ["n,v", "1,1234.500", "2,0.123", "3,"]


def test_csv_is_read_with_positional_or_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("time,time,value\r\n1,2,NaN\r\n3,x,0.5\r\n")
    explicit_df = read_csv(
        spark, str(tmp_path / "*.csv"), "hour INT, minute INT, mean DOUBLE"
    )
    assert rows(explicit_df) == [(1, 2, None), (3, None, 0.5)]
    inferred_df = read_csv(spark, str(tmp_path / "a.csv"))
    assert [dtype for _, dtype in inferred_df.dtypes] == ["int", "string", "double"]


def test_shards_are_rewritten_independently(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("x,y\n1,0.5\n1,0.50\n")
    source = str(tmp_path / "*.csv")
    output = tmp_path / "output"
    rewritten = rewrite_shards(
        spark, source, str(output), "n INT, v DOUBLE", lambda df: df.distinct()
    )
    assert rows(rewritten) == [(1, 0.5, "a.csv"), (1, 0.5, "b.csv")]
    assert read_csv_lines(output / "shard=a.csv") == ["n,v", "1,0.5"]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "long 50% + more.csv": ["", *map(str, range(900)), ""],
        "short.csv": ["a", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    (tmp_path / "notes.txt").write_text("not a delivery")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert rows(read_lines(session, str(tmp_path))) == expected


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark, "a")
    second = create_scratch_dir(spark, "a")
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in first and first != second


def test_cluster_without_checkpoint_dir_raises():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))


def build_shapefile(shapes: list) -> bytes:
    content = bytes(100)
    for record_number, rings in enumerate(shapes, 1):
        record = struct.pack("<i", 0)
        if rings is not None:
            points = [point for ring in rings for point in ring]
            offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            record = struct.pack(
                f"<i32x{2 + len(rings)}i", 5, len(rings), len(points), *offsets
            )
            record += b"".join(struct.pack("<2d", *point) for point in points)
        content += struct.pack(">2i", record_number, len(record) // 2) + record
    return content


def build_dbase_table(widths: dict[str, int], records: list[str]) -> bytes:
    header = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(widths), len(records[0])
    )
    fields = (
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in widths.items()
    )
    return (
        header
        + b"".join(fields)
        + b"\r"
        + "".join(records).encode("iso-8859-1")
        + b"\x1a"
    )


def test_map_layers_round_trip(spark, tmp_path):
    square = [(2, 1), (2, 5), (6, 5), (6, 1), (2, 1)]
    hole = [(3, 2), (4, 2), (4, 3), (3, 2)]
    files = {
        "a.b.shp": build_shapefile([[square, hole], None]),
        "a.b.dbf": build_dbase_table(
            {"NOMBDEPTO": 5, "DEPTO": 2}, [" Peña  7", "*gone 99", "      08"]
        ),
        "many.shp": build_shapefile([[square]] * 1001),
        "many.dbf": build_dbase_table(
            {"SEGMENTO": 4}, [f" {n:4d}" for n in range(1, 1002)]
        ),
        "draft.shp": b"made-up junk that must never be decoded" * 9,
        "Draft.dbf": build_dbase_table({"DEPTO": 1}, [" 1"]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    tables = load_map_layers(spark, str(tmp_path), str(tmp_path / "_output"))
    polygons = with_geometry_summary(tables["polygons"])
    assert rows(tables["layers_without_attributes"]) == [("draft",)]
    assert polygons.filter("layer = 'many' AND record_no = segmento").count() == 1001
    assert rows(polygons.filter("layer <> 'many'").drop("attributes")) == [
        ("a.b", 1, [square, hole], 7, None, None, "Peña", 2, 9, 2, 1, 15.5),
        ("a.b", 2, None, 8, None, None, None, 0, 0, None, None, None),
    ]
