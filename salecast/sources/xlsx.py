"""Extract raw cells from one .xlsx file. Runs in a Spark task; headers and types are handled downstream in Spark."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

# Exceptions raised by zipfile, ElementTree and this module's lookups for truncated, malformed or non-XLSX files.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)
LAST_ROW, LAST_COLUMN = 1_048_576, 16_384
PIECE_BYTES = 1 << 16
# Days between the two Excel date epochs: 1899-12-30 and 1904-01-01.
DAYS_TO_1904 = 1462

Cell = tuple[str, bool] | None


def read_first_sheet(content: bytes) -> tuple[dict[int, list[Cell]], int]:
    """Return the non-empty rows of the first sheet in tab order, keyed by row number, and its date offset in days.

    Each cell is a ``(text, is_numeric)`` tuple, or None if it is empty or contains an error.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        rels = [
            rel.attrib
            for rel in ElementTree.fromstring(
                archive.read("xl/_rels/workbook.xml.rels")
            )
        ]
        part_paths = {
            rel["Id"]: posixpath.normpath(posixpath.join("xl", rel["Target"])).lstrip(
                "/"
            )
            for rel in rels
        }
        shared_strings = [
            _extract_text(item)
            for rel in rels
            if rel["Type"].endswith("/sharedStrings")
            for item in _iter_elements(archive, part_paths[rel["Id"]], "{*}sst", "si")
        ]
        first_sheet = {
            _strip_namespace(name): value
            for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
        }
        rows, row_no = {}, 0
        for row in _iter_elements(
            archive, part_paths[first_sheet["id"]], "*/{*}sheetData", "row"
        ):
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no <= LAST_ROW:
                raise ValueError(f"{row_no} is not a row number")
            if any(cells := _parse_cells(row, shared_strings)):
                rows[row_no] = cells
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    )
    return rows, DAYS_TO_1904 if uses_1904_epoch else 0


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, parent_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the ``tag`` children of ``parent_path``, parsing incrementally and releasing completed elements."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part_path) as stream:
        while chunk := stream.read(PIECE_BYTES):
            for parent in document.findall(parent_path):
                yield from (
                    element
                    for element in parent[:-1]
                    if _strip_namespace(element.tag) == tag
                )
                del parent[:-1]
            parser.feed(chunk)
    parser.close()
    yield from document.iterfind(f"{parent_path}/{{*}}{tag}")


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic guides."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    return "".join(
        [
            element.findtext(namespace + "t", "")
            for element in (item, *item.findall(namespace + "r"))
        ]
    )


def _parse_cells(row: ElementTree.Element, shared_strings: list[str]) -> list[Cell]:
    namespace = row.tag.removesuffix("row")
    value_tag = namespace + "v"
    inline_tag = namespace + "is"
    cells_by_column, column = {}, 0
    for cell in row:
        column = _column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "s":
            text = text and shared_strings[int(text)]
        elif cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(inline_tag)))
        elif cell_type == "d":
            text = text and text.partition("T")[0]
        if text and cell_type != "e":
            cells_by_column[column] = (text, cell_type == "n")
    return list(map(cells_by_column.get, range(1, max(cells_by_column, default=0) + 1)))


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= LAST_COLUMN:
        raise ValueError(f"{address} is not a cell address")
    return number
