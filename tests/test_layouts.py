"""CSV files with different headers end up in one table, each value in the
column that its own header names."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerflow.session import run_token
from ledgerflow.sources.catalog import ensure_schema
from ledgerflow.sources.layouts import column_names, land_layouts, set_aside


def _folder(**files: str) -> str:
    """A new folder of made-up CSV files."""
    folder = tempfile.mkdtemp(prefix="ledgerflow-csv-")
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


@pytest.fixture()
def table(spark):
    schema = f"csv_{run_token()}"
    ensure_schema(spark, schema)
    return f"{schema}.landed"


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_values_follow_their_own_header(spark, table):
    folder = _folder(
        a="id,amount\n1,10.5\n1,10.5\n",
        b=' AMOUNT , "Id",note\r\n7,2,"two\nlines, and a ""quote"""\r\n,3,\r\n',
        c="id,amount\n4,x\n",
        empty="",
        header_only="note,id\n",
    )
    rows = land_layouts(spark, folder, table, {"amount": "decimal(9,2)"})
    got = [(i, None if a is None else float(a), n) for i, a, n in _rows(rows, "id", "amount", "note")]
    assert got == [("1", 10.5, None), ("1", 10.5, None), ("2", 7.0, 'two\nlines, and a "quote"'), ("3", None, None), ("4", None, None)]
    assert sorted(rows.columns) == ["amount", "id", "note"]


def test_records_of_another_length_are_set_aside(spark, table):
    rows = land_layouts(spark, _folder(a="id,amount\n1,5\n2\n3,5,6\n4,\n"), table)
    assert _rows(rows, "id", "amount") == [("1", "5"), ("4", None)]
    assert [r[0].strip() for r in _rows(set_aside(spark, table), "_record")] == ["2", "3,5,6"]


def test_later_files_bring_and_lack_columns(spark, table):
    land_layouts(spark, _folder(a="id,amount\n1,5\n"), table, {"amount": "int"})
    land_layouts(spark, _folder(b="device,id\nphone,2\n"), table)
    rows = land_layouts(spark, _folder(c="amount,id\n6,3\n"), table, {"amount": "int"})
    assert _rows(rows, "id", "amount", "device") == [("1", 5, None), ("2", None, "phone"), ("3", 6, None)]


def test_unusable_headers_are_errors(spark, table):
    assert column_names('\ufeffA, "b" ') == ["a", "b"]
    for header in ("id,ID", "id,,x"):
        with pytest.raises(ValueError, match="blank or repeated"):
            column_names(header)
    with pytest.raises(ValueError, match="no CSV file"):
        land_layouts(spark, _folder(a=""), table)
