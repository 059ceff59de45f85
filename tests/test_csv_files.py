"""Tests for reading CSV folders. All malformed lines are synthetic."""

import gzip

import pytest

from pedalflow.sources import csv_files
from pedalflow.sources.tables import small_table
from tests.support import get_sorted_rows, settings, write_csv

FIELDS = ("a", "b")
VALID_LINES = {
    "x,y": ("x", "y"),
    ",": (None, None),
    r'\N,"\N"': (None, r"\N"),
    '"",""""': ("", '"'),
    '"x, y","say ""hi"""': ("x, y", 'say "hi"'),
    ' "x" ,y"z': (' "x" ', 'y"z'),
    "é\U0001f6b2,\t": ("é\U0001f6b2", "\t"),
    '"' + "long, " * 20_000 + '",x': ("long, " * 20_000, "x"),
    "a,b": ("a", "b"),
}
MALFORMED_LINES = [
    "x",
    "x,y,z",
    "x,y,",
    " ",
    '"x,y',
    'x,"y',
    '"x"z,y',
    '"x" ,y',
    'x,"y""',
    '"x,y"',
]


def read(spark, folder):
    return csv_files.CsvFolder(spark, str(folder), FIELDS).read()


def test_each_line_is_validated_independently(spark, tmp_path):
    write_csv(tmp_path / "mixed.csv", [*MALFORMED_LINES, "", *VALID_LINES, ""], FIELDS)
    lines_df = read(spark, tmp_path)
    assert {
        row.line_text: (row.a, row.b)
        for row in lines_df.where("reason IS NULL").collect()
    } == VALID_LINES
    assert sorted(
        row.line_text for row in csv_files.rejected(lines_df).collect()
    ) == sorted(MALFORMED_LINES)
    assert csv_files.accepted(lines_df).select("a").count() == len(VALID_LINES)


@pytest.mark.parametrize("block_bytes", ["300", "1m"])
def test_skips_only_first_line_of_each_file_regardless_of_partitioning(
    spark, tmp_path, block_bytes
):
    for name, first_line in {
        "header.csv": "a,b",
        "blank.csv": "",
        "data.csv": "1,2",
    }.items():
        (tmp_path / name).write_text("\n".join([first_line, *["1,2"] * 200]))
    partition_conf = {
        "files.maxPartitionBytes": block_bytes,
        "files.openCostInBytes": "0",
        "files.minPartitionNum": "1",
    }
    with settings(spark, partition_conf | {"execution.arrow.maxRecordsPerBatch": "67"}):
        counts = get_sorted_rows(read(spark, tmp_path).groupBy("source_file").count())
    assert counts == [("blank.csv", 200), ("data.csv", 200), ("header.csv", 200)]


@pytest.mark.parametrize("prefix", ["", "_", ".", "_in/", "year=2022/_a=1/"])
def test_handles_special_file_names_gzip_and_carriage_returns(spark, tmp_path, prefix):
    folder = tmp_path / "all [trips] 100%"
    special_name = f"{prefix}a b+[1]%20é.csv"
    gzip_name = f"{prefix}packed.csv.gz"
    (folder / special_name).parent.mkdir(parents=True)
    (folder / special_name).write_bytes(b'a,b\r\n\r\n"1\r",2\r\n')
    (folder / gzip_name).write_bytes(gzip.compress(b"a,b\n3,4\n"))
    assert get_sorted_rows(read(spark, folder), "source_file", "a", "b") == [
        (special_name, "1\r", "2"),
        (gzip_name, "3", "4"),
    ]


def test_file_listing_ignores_in_progress_files(spark, tmp_path):
    for name in ("a.csv", "b.csv._COPYING_", "_temporary/0/c.csv"):
        write_csv(tmp_path / name, ["1,2"], FIELDS)
    assert [
        file.name for file in csv_files.CsvFolder(spark, str(tmp_path), FIELDS).files()
    ] == ["a.csv"]


def test_csv_export_round_trips(spark, tmp_path):
    values = [None, "", " padded ", 'Día, "Uno"', "back\\slash", "#1", r"\N", '"']
    df = small_table(
        spark,
        [(str(index), value) for index, value in enumerate(values)],
        "a string, b string",
    )
    csv_files.write_csv(df, str(tmp_path / "export"))
    assert get_sorted_rows(
        read(spark, tmp_path / "export"), *FIELDS
    ) == get_sorted_rows(df)
    assert get_sorted_rows(
        csv_files.read_export(spark, str(tmp_path / "export"), "a string, b string")
    ) == get_sorted_rows(df)
