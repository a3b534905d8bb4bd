"""CSV exports: quoting, line breaks in quoted fields, header schema."""

from __future__ import annotations

from salescope.sources.csv import header_schema, read_sales_csv, schema_rows

# Made-up export rows: a quoted comma, a doubled quote, a line break inside
# quotes, a legacy SKU with leading zeros and padded text.
EXPORT = (
    'Order ID,SKU,Category,Qty,Amount,ship-state,promotion-ids\n'
    'SO-1,000012345,"Tops, misc",2,10.50," North ","A,B"\n'
    'SO-2,B-2,"Say ""hi""",,"",South,"line one\nline two"\n'
    'SO-3,,Tops,1.0,2,,\n'
)


def test_export_rows_keep_text(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT)
    got = [tuple(r) for r in read_sales_csv(spark, str(path)).collect()]
    assert got == [
        ("000012345", "Tops, misc", 2, 10.5, " North "),
        ("B-2", 'Say "hi"', None, None, "South"),
        (None, "Tops", 1, 2.0, None),
    ]


def test_header_schema(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT)
    rows = [tuple(r) for r in schema_rows(spark, header_schema(spark, str(path))).collect()]
    names = ["Order ID", "SKU", "Category", "Qty", "Amount", "ship-state", "promotion-ids"]
    assert rows == [(i + 1, n, "string", True) for i, n in enumerate(names)]
    header_only = tmp_path / "header.csv"
    header_only.write_text(EXPORT.splitlines()[0] + "\n")
    assert [tuple(r) for r in schema_rows(spark, header_schema(spark, str(header_only))).collect()] == rows


def test_unreadable_file_gives_no_rows(spark, tmp_path, caplog):
    schema = header_schema(spark, str(tmp_path / "missing.csv"))
    assert len(schema.fields) == 0
    assert schema_rows(spark, schema).count() == 0
    assert "cannot read a CSV header" in caplog.text
