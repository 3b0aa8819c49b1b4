"""Test data builders for rows, shapes, workbooks and tables. All permits, addresses and parcels are synthetic."""

import io
import itertools
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")
_POINT = pa.struct({"x": pa.float64(), "y": pa.float64()})
_SHAPE = pa.list_(pa.list_(pa.list_(_POINT)))
_LINE_FIELDS = {"line_id": _ID, "source_file": _TEXT, "received_at": _TIME}


def _string_fields(names: str) -> dict:
    return dict.fromkeys(names.split(), _TEXT)


TABLE_SCHEMAS = {
    "city_lines": _LINE_FIELDS
    | _string_fields(
        "permit_number geocode address subtype number_of_dwellings construction_type description"
    )
    | {"permit_issued_date": _TIME, "valuation": _ID},
    "county_lines": _LINE_FIELDS
    | _string_fields(
        "source_system permit_id geo_code issued_date property_address type_of_work description property_city"
    ),
    "override_lines": _LINE_FIELDS | _string_fields("line_text"),
    "workbooks": {"source_file": _TEXT, "received_at": _TIME, "content": pa.binary()},
    "sheet_rows": {"source_file": _TEXT, "row_no": _ID, "cells": pa.list_(_TEXT)},
    "parcels": {"fid": _ID, "geometry": _SHAPE} | _string_fields("parcelid geocode"),
    "addrs": {"fid": _ID, "addnum": pa.int32(), "geometry": _POINT}
    | _string_fields("fulladdress parcelid roadname"),
    "condos": {"fid": _ID, "name": _TEXT, "geometry": _SHAPE},
    "annexations": {
        "fid": _ID,
        "name": _TEXT,
        "annexed_on": pa.date32(),
        "geometry": _SHAPE,
    },
    "region_shapes": {"fid": _ID, "layer": _TEXT, "name": _TEXT, "geometry": _SHAPE},
    "source_features": {
        "record_id": _ID,
        "fid": _ID,
        "edited_at": _TIME,
        "srid": pa.int32(),
        "addnum": pa.int32(),
    }
    | _string_fields("layer parcelid geocode fulladdress roadname name")
    | {"geometry": _SHAPE, "position_xy": _POINT},
}

_ids = itertools.count(1)


def append_rows(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to a table directory as a new Parquet file."""
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table])),
        path / f"{next(_ids)}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def city_line(
    permit_number: str | None, dwellings: str | None = "1", year: int = 2016, **values
) -> dict:
    return {
        "line_id": next(_ids),
        "source_file": f"data/city_{year}.xlsx",
        "received_at": datetime(year, 12, 31),
        "permit_number": permit_number,
        "geocode": "G1",
        "permit_issued_date": datetime(year, 3, 7),
        "address": "1 ELM ST",
        "subtype": "BNSFR - House",
        "number_of_dwellings": dwellings,
    } | values


def county_line(description: str | None = "New SFR", **values) -> dict:
    return {
        "line_id": next(_ids),
        "source_file": "data/county_2016.xlsx",
        "received_at": datetime(2016, 12, 31),
        "source_system": "current",
        "permit_id": "C1",
        "geo_code": "G-1",
        "issued_date": "2016-03-07",
        "property_address": "1 Elm St",
        "type_of_work": "New Construction",
        "description": description,
        "property_city": "Bonner",
    } | values


def override_line(text: str, **values) -> dict:
    metadata = {
        "line_id": next(_ids),
        "source_file": "fixes.txt",
        "received_at": datetime(2016, 1, 1),
    }
    return metadata | {"line_text": text} | values


def point(x, y) -> dict:
    return {"x": None if x is None else float(x), "y": None if y is None else float(y)}


def ring(*vertices: tuple) -> list[dict]:
    return [point(*vertex) for vertex in (*vertices, vertices[0])]


def box(min_x, min_y, max_x, max_y) -> list[dict]:
    return ring((min_x, min_y), (max_x, min_y), (max_x, max_y), (min_x, max_y))


def parcel(fid: int, parcelid: str | None, *rings: list[dict]) -> dict:
    return {
        "fid": fid,
        "parcelid": parcelid,
        "geocode": parcelid,
        "geometry": [list(rings)],
    }


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook from its first sheet's XML. That sheet is stored after a second one that must be ignored."""

    def build_rels_xml(**targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f'<Relationships xmlns="urn:relationships">{"".join(relationships)}</Relationships>'

    parts = {
        "_rels/.rels": build_rels_xml(r1=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet sheetId="2" r:id="r2"/><sheet sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            r1=("worksheet", "worksheets/sheet1.xml"),
            r2=("worksheet", "/xl/worksheets/sheet2.xml"),
            r3=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": "<worksheet><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return content.getvalue()


def workbook(rows: list[list[str | None]]) -> bytes:
    """Build a workbook from rows of text, starting at cell A1."""

    def build_cell_xml(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    cells = (map(build_cell_xml, row) for row in rows)
    return workbook_from_xml("".join(f"<row>{''.join(row)}</row>" for row in cells))


def upload(file_name: str, content: bytes) -> dict:
    return {
        "source_file": f"inbox/{file_name}",
        "received_at": datetime(2017, 1, 1),
        "content": content,
    }
