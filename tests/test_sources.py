"""Tests for file formats, databases, warehouse tables and scratch storage. All file contents are synthetic."""

import math
import zipfile
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from martwright.jobs.imports import import_table
from martwright.sources import csv_files, filesystem, json_files, parquet_files, scratch
from martwright.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIME,
    from_records,
    schema_of,
)
from martwright.sources.warehouse import Warehouse
from martwright.sources.workbooks import read_workbooks
from tests.awkward_tables import TEXTS
from tests.support import rows_of, settings, table, write_file

ITEMS_SCHEMA = schema_of(id=BIGINT, name=TEXT, price=DOUBLE)

parametrize_writers = pytest.mark.parametrize(
    "write",
    [csv_files.write_csv, json_files.write_json_lines, parquet_files.write_parquet],
)


@parametrize_writers
def test_export_round_trips_values_and_overwrites_previous_export(
    spark, tmp_path, write
):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123_456)
    records = [
        (text, 2**63 - 1, 0.1 + 0.2, timestamp) for text in TEXTS if text != ""
    ] + [(None,) * 4]
    df = from_records(
        spark, records, schema_of(text=TEXT, id=BIGINT, amount=DOUBLE, time=TIME)
    )
    write(df, str(tmp_path / "export"))
    assert rows_of(write(df, str(tmp_path / "export"))) == rows_of(df)


@parametrize_writers
def test_export_does_not_overwrite_non_spark_files(spark, tmp_path, write):
    notes_path = write_file(tmp_path / "home" / "notes.txt", "keep me")
    for target in (notes_path, str(tmp_path / "home"), str(tmp_path)):
        with pytest.raises(FileExistsError, match="not written by a Spark job"):
            write(spark.range(1), target)
    assert Warehouse(spark, str(tmp_path)).replace("home", spark.range(1)).count() == 1
    assert (tmp_path / "home" / "notes.txt").read_text() == "keep me"


def test_json_arrays_accept_numeric_strings_and_missing_fields(spark, tmp_path):
    write_file(
        tmp_path / "a.json",
        '[\n  {"price": 2, "id": "1", "name": ""},\n  {"id": 2, "price": NaN}\n]',
    )
    write_file(tmp_path / "b.json", "[]")
    assert rows_of(json_files.read_json(spark, str(tmp_path), ITEMS_SCHEMA)) == [
        (1, "", 2.0),
        (2, None, None),
    ]


def test_read_json_reads_all_lines_and_rejects_mixed_formats(spark, tmp_path):
    write_file(tmp_path / "a.json", '{"id": 1}\n\n{"id": 2}\n')
    write_file(tmp_path / "b.json", '[{"id": 3}]\n[{"id": 4}, {"id": 5}]\n')
    assert [
        row[0]
        for row in rows_of(json_files.read_json(spark, str(tmp_path), ITEMS_SCHEMA))
    ] == [1, 2, 3, 4, 5]
    write_file(tmp_path / "c.json", '[\n{"id": 6}\n]')
    with pytest.raises(ValueError, match="both JSON arrays and JSON Lines"):
        json_files.read_json(spark, str(tmp_path), ITEMS_SCHEMA)


def test_read_json_raises_on_truncated_file(spark, tmp_path):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        json_files.read_json(
            spark, write_file(tmp_path / "a.json", '[{"id": 1}, {"id"'), ITEMS_SCHEMA
        ).collect()


@pytest.fixture
def workbook_folder(tmp_path):
    """Create two identical workbooks with shared strings, inline strings, rich text, empty cells and a formula."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "xl/workbook.xml": f"""<workbook {xmlns} xmlns:r="urn:links"><sheets>
            <sheet name="notes" sheetId="1" r:id="b"/><sheet name="items" sheetId="2" r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships><Relationship Id="a" Target="/xl/worksheets/sheet1.xml"/>
            <Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>""",
        "xl/sharedStrings.xml": f"""<sst {xmlns}><si><t>name</t></si>
            <si><r><t> Tea &amp;</t></r><r><t>_x000D_é</t></r><rPh><t>hint</t></rPh></si></sst>""",
        "xl/worksheets/sheet1.xml": f"""<worksheet {xmlns}><sheetData>
            <row><c r="A1" t="s"><v>0</v></c><c r="Z1" t="inlineStr"><is><t>price</t></is></c>
                 <c t="str"><v>id</v></c></row>
            <row><c r="A2" t="s"><v>1</v></c><c r="Z2"><f>1+0.5</f><v>1.5</v></c><c r="AA2"><v>7</v></c></row>
            <row><c r="A3" s="1"/></row>
            <row><c r="AA4" t="inlineStr"><is><t>8</t></is></c></row></sheetData></worksheet>""",
        "xl/worksheets/sheet2.xml": f"<worksheet {xmlns}><sheetData/></worksheet>",
    }
    for name in ("one.xlsx", "two.xlsx"):
        with zipfile.ZipFile(tmp_path / name, "w") as workbook:
            for member, content in parts.items():
                workbook.writestr(member, content)
    write_file(tmp_path / "readme.txt", "not a workbook")
    return str(tmp_path)


def test_read_workbooks_resolves_cells_by_sheet_name_and_header(spark, workbook_folder):
    expected = [(7, " Tea &\ré", 1.5)] * 2 + [(8, None, None)] * 2
    assert (
        rows_of(read_workbooks(spark, workbook_folder, "items", ITEMS_SCHEMA))
        == expected
    )
    assert read_workbooks(spark, workbook_folder, "notes", ITEMS_SCHEMA).collect() == []


@pytest.mark.parametrize(("from_1904", "serial"), [("false", 46_089), ("1", 44_627)])
def test_read_workbooks_supports_1900_and_1904_date_systems(
    spark, tmp_path, from_1904, serial
):
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    header_cells = "".join(
        f'<c t="str"><v>{name}</v></c>' for name in ("day", "as_text", "time", "price")
    )
    parts = {
        "xl/workbook.xml": f"""<workbook {xmlns} xmlns:r="urn:links"><workbookPr date1904="{from_1904}"/>
            <sheets><sheet name="sales" r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="sheet.xml"/></Relationships>',
        "xl/styles.xml": f"""<styleSheet {xmlns}><numFmts><numFmt numFmtId="164" formatCode="DD/MM/YYYY hh:mm"/>
            <numFmt numFmtId="165" formatCode='[Red]0.00 "USD"'/></numFmts><cellStyleXfs><xf/></cellStyleXfs>
            <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "xl/sheet.xml": f"""<worksheet {xmlns}><row>{header_cells}</row><row><c s="1"><v>{serial}</v></c>
            <c s="1"><v>{serial}</v></c><c s="2"><v>{serial}.1041666</v></c><c s="3"><v>9.5</v></c></row>
            </worksheet>""",
    }
    with zipfile.ZipFile(tmp_path / "sales.xlsx", "w") as workbook:
        for member, content in parts.items():
            workbook.writestr(member, content)
    sales_df = read_workbooks(
        spark,
        str(tmp_path),
        "sales",
        schema_of(day=DATE, as_text=TEXT, time=TIME, price=DOUBLE),
    )
    assert rows_of(sales_df) == [
        (date(2026, 3, 8), "2026-03-08", datetime(2026, 3, 8, 2, 30), 9.5)
    ]


def test_workbook_import_returns_column_profile(spark, tmp_path, workbook_folder):
    profile_df = import_table(
        spark, "franchises", workbook_folder, str(tmp_path / "tables"), "xlsx", "items"
    )
    assert rows_of(profile_df) == [
        ("franchise_id", "bigint", 4, 0),
        ("name", "string", 4, 2),
    ]


def test_read_workbooks_raises_on_missing_sheet(spark, workbook_folder):
    with pytest.raises(Exception, match="has no sheet named 'orders'"):
        read_workbooks(spark, workbook_folder, "orders", ITEMS_SCHEMA).collect()


def test_warehouse_supports_append_by_column_name_and_self_overwrite(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create("items", ITEMS_SCHEMA)
    warehouse.append(
        "items", from_records(spark, [("tea", 1)], schema_of(name=TEXT, id=INT))
    )
    warehouse.replace("items", warehouse.read("items").withColumn("id", col("id") + 1))

    stored_df = Warehouse(spark, str(tmp_path)).read("items")
    assert (stored_df.schema, rows_of(stored_df)) == (ITEMS_SCHEMA, [(2, "tea", None)])
    with pytest.raises(ValueError, match="no column named colour"):
        warehouse.append("items", stored_df.withColumn("colour", lit("red")))


def test_failed_write_leaves_no_readable_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(Exception, match="broke midway"):
        warehouse.replace(
            "numbers",
            spark.range(99).filter(
                assert_true(col("id") < 98, "broke midway").isNull()
            ),
        )
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    numbers_df = warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="broke midway"):
        warehouse.replace(
            "numbers",
            numbers_df.filter(assert_true(col("id") < 2, "broke midway").isNull()),
        )
    assert warehouse.read("numbers").count() == 3


def test_empty_overwrite_truncates_only_target_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for name in ("numbers", "neighbour"):
        warehouse.replace(name, spark.range(3))
    warehouse.replace("numbers", warehouse.read("numbers").filter("id < 0"))

    reopened = Warehouse(spark, str(tmp_path))
    assert (reopened.read("numbers").count(), reopened.read("neighbour").count()) == (
        0,
        3,
    )
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.replace("x/../..", spark.range(0))


def test_publish_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("treasured")
    with pytest.raises(FileExistsError, match="treasured"):
        Warehouse(spark, str(tmp_path)).publish_table("treasured", spark.range(0))
    assert spark.table("treasured").count() == 3


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(scratch, "make_temporary_folder", lambda spark, path: path)
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.create_scratch_dir(session).startswith("hdfs:///shared/")
    assert scratch.create_scratch_dir(session) != scratch.create_scratch_dir(session)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_path,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(make_fake_cluster_session({}))


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.make_temporary_folder(spark, str(tmp_path))
