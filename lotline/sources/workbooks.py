"""Parse Office Open XML workbooks into rows of cells on the executors, one file at a time.

Only raw cell values are read, as strings, so dates remain serial day numbers. All further processing is done in Spark.
"""

import io
import itertools
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lotline.runtime import register_modules_by_value
from lotline.sources import files

SHEET_SCHEMA = "source_file string, row_no bigint, cells array<string>, problem string"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_ARROW_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 1000
# Row limit of the XLSX format.
_MAX_SHEET_ROWS = 1 << 20
_CELL_REF_PATTERN = re.compile(r"([A-Z]{1,3})[0-9]+")
# Exceptions raised when parsing truncated, encrypted, incomplete or corrupt files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a directory with the ``workbooks`` schema. Zero-byte files have only ``source_file`` set."""
    return _load_workbook_files(spark.read, folder).unionByName(
        list_empty_files(spark, folder), allowMissingColumns=True
    )


def stream_workbook_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream files as they arrive under a directory, excluding zero-byte files (see ``list_empty_files``)."""
    return _load_workbook_files(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``source_file`` of each file that appears in the directory listing but that Spark's reader skips."""
    all_files = files.list_files(spark, str(folder)).toDF("source_file")
    return all_files.join(
        _load_workbook_files(spark.read, folder).select("source_file"),
        "source_file",
        "left_anti",
    )


def _load_workbook_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    df = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    return df.selectExpr(
        "path AS source_file",
        "CAST(modificationTime AS timestamp_ntz) AS received_at",
        "content",
    )


def parse_first_sheets(workbooks: DataFrame) -> DataFrame:
    """Return the non-empty rows of each workbook's first sheet, with blank cells as null.

    Each file also gets one status row with a null ``row_no``. Its ``problem`` column holds the read error, if any.
    """
    register_modules_by_value(__name__)
    sheet_rows = workbooks.select("source_file", "content").mapInArrow(
        _parse_workbook_batches, SHEET_SCHEMA
    )
    # A file must be unzipped by a single task, so repartition to parallelize downstream work on large files.
    return sheet_rows.repartition(
        "source_file", F.expr(f"coalesce(row_no DIV {_ROWS_PER_BATCH}, 0)")
    )


def get_unreadable_files(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.filter("problem IS NOT NULL").select(
        "source_file", F.col("problem").alias("reason")
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["source_file"].to_pylist(), batch["content"], strict=True
        ):
            row_batches, error = _parse_workbook(path, content.as_py())
            yield pa.RecordBatch.from_pylist(
                [{"source_file": path, "problem": error}], _ARROW_SCHEMA
            )
            yield from row_batches


def _parse_workbook(
    path: str, content: bytes | None
) -> tuple[list[pa.RecordBatch], str | None]:
    """Return a file's row batches or an error. Buffers the whole sheet (about 1M rows max) to avoid partial output."""
    if not path.lower().endswith(".xlsx"):
        return [], "not an .xlsx file"
    if not content:
        return [], "empty file"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            rows = (
                {"source_file": path, "row_no": row_no, "cells": cells}
                for row_no, cells in _iter_sheet_rows(package)
            )
            chunks = itertools.batched(rows, _ROWS_PER_BATCH)
            return [
                pa.RecordBatch.from_pylist(list(chunk), _ARROW_SCHEMA)
                for chunk in chunks
            ], None
    except _CORRUPT_FILE_ERRORS as error:
        return [], f"damaged file: {error}"


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]


def _iter_elements(
    package: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream elements with the given local name from an XML part, clearing each after use to free memory."""
    with package.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(name) and _local_name(element.tag) == name:
                yield element
                element.clear()


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, skipping phonetic hints."""
    children = ((_local_name(child.tag), child) for child in item)
    return "".join(
        child.text or "" if tag == "t" else _parse_rich_text(child)
        for tag, child in children
        if tag in ("t", "r")
    )


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    for child in cell:
        tag = _local_name(child.tag)
        if tag == "is":
            return _parse_rich_text(child)
        if tag == "v" and child.text:
            return (
                _get_shared_string(int(child.text), shared_strings)
                if cell.get("t") == "s"
                else child.text
            )
    return None


def _get_shared_string(index: int, shared_strings: list[str]) -> str:
    if not 0 <= index < len(shared_strings):
        raise IndexError(f"there is no shared string {index}")
    return shared_strings[index]


def _parse_column_number(cell_ref: str) -> int:
    if not (match := _CELL_REF_PATTERN.fullmatch(cell_ref)):
        raise ValueError(f"no cell is named {cell_ref!r}")
    column_no = 0
    for letter in match[1]:
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def _iter_sheet_rows(
    package: zipfile.ZipFile,
) -> Iterator[tuple[int, list[str | None]]]:
    members = package.namelist()
    workbook = (
        _read_relationships(package, "")["officeDocument"]
        if "_rels/.rels" in members
        else "xl/workbook.xml"
    )
    parts = _read_relationships(package, workbook)
    sheets = _iter_elements(package, workbook, "sheet")
    sheet_ids = [
        value
        for sheet in sheets
        for key, value in sheet.items()
        if _local_name(key) == "id"
    ]
    has_strings = parts.get("sharedStrings") in members
    shared_strings = (
        list(
            map(_parse_rich_text, _iter_elements(package, parts["sharedStrings"], "si"))
        )
        if has_strings
        else []
    )

    # A row or cell without an ``r`` (reference) attribute directly follows the previous one.
    row_no = 0
    for row in _iter_elements(package, parts[sheet_ids[0]], "row"):
        row_no, column_no, values = int(row.get("r", row_no + 1)), 0, {}
        if not 1 <= row_no <= _MAX_SHEET_ROWS:
            raise ValueError(f"no sheet has a row {row_no}")
        for cell in row:
            column_no = (
                _parse_column_number(cell.attrib["r"])
                if "r" in cell.attrib
                else column_no + 1
            )
            if value := _parse_cell_value(cell, shared_strings):
                values[column_no] = value
        if values:
            yield row_no, [values.get(column) for column in range(1, max(values) + 1)]
