"""Build .xlsx files for tests and parse well-formed ones independently of the library's reader."""

import html
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

TRADE_HEADER = "date,time,company,seller id,buyer id,price,amount,product,origin_city,origin_state".split(
    ","
)
MARKET_HEADER = "date,company,origin_city,origin_state,destination_city,destination_state,product,price,cbot".split(
    ","
)

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML inserted after a cell's address, for cells that plain values cannot represent."""


def build_workbook(
    rows, shared_text=True, book_options="", sheet_end="</sheetData></worksheet>"
):
    """Build a workbook with ``rows`` in its first sheet. That sheet is stored as sheet2.xml; readers must ignore sheet1.xml."""
    shared_strings = []

    def render_cell(address, value):
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_text:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    body = ""
    for row_no, row in enumerate(rows, 1):
        cells = "".join(
            render_cell(f"{chr(ord('A') + col_idx)}{row_no}", value)
            for col_idx, value in enumerate(row)
        )
        body += f'<row r="{row_no}">{cells}</row>'
    targets = {
        "a": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "b": ("worksheet", "worksheets/sheet1.xml"),
    }
    if shared_text:
        targets["c"] = ("sharedStrings", "sharedStrings.xml")
    rels = "".join(
        f'<Relationship Id="{key}" Type="{_RELATIONSHIPS_NS}/{t}" Target="{p}"/>'
        for key, (t, p) in targets.items()
    )
    sheets = '<sheets><sheet name="Data" sheetId="2" r:id="a"/><sheet name="Old" sheetId="1" r:id="b"/></sheets>'
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{book_options}{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {_MAIN_XMLNS}><sheetData><row r="1"/></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{body}{sheet_end}",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def expected_rows(workbook):
    """Parse one ``workbooks`` record with regular expressions and return its typed rows with their statuses."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(workbook["content"]))
    except zipfile.BadZipFile:
        return []
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_file = re.search(
        rf'Id="{rel_id}"[^>]*(sheet\d+\.xml)', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = [
        _extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    cells_by_row = {}
    for column, row_no, attrs, inner_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>',
        parts[f"xl/worksheets/{sheet_file}"],
        re.S,
    ):
        if 't="e"' not in attrs:
            text = _extract_text(inner_xml)
            value = (
                shared_strings[int(text)]
                if 't="s"' in attrs
                else text if "inlineStr" in attrs else float(text)
            )
            cells_by_row.setdefault(int(row_no), {})[column] = (
                value if value != "" else None
            )

    header = [
        (name.lower().replace(" ", "_"), column)
        for column, name in cells_by_row.pop(1, {}).items()
    ]
    is_trades = workbook["kind"] == "trades"
    required = [
        name.replace(" ", "_")
        for name in (TRADE_HEADER if is_trades else MARKET_HEADER)
    ]
    if sorted(name for name, _ in header if name in required) != sorted(required):
        return []
    column_mapping = {
        "date": "trade_date" if is_trades else "quote_date",
        "time": "trade_time",
    }
    rows = []
    for row_no, cells in cells_by_row.items():
        raw = {name: cells.get(dict(header)[name]) for name in required}
        parsed = {name: _parse_value(name, value) for name, value in raw.items()}
        invalid_cols = {
            name for name in required if raw[name] is not None and parsed[name] is None
        }
        status = (
            "bad_date"
            if "date" in invalid_cols
            else "bad_number" if invalid_cols else "ok"
        )
        values = {
            column_mapping.get(name, name): value for name, value in parsed.items()
        }
        rows.append(
            {
                "file_id": workbook["file_id"],
                "row_no": row_no,
                **values,
                "status": status,
            }
        )
    return rows


def _extract_text(xml):
    return html.unescape(re.sub("<[^>]*>", "", xml))


def _parse_value(name, value):
    if name == "date" and isinstance(value, float):
        return date(1899, 12, 30) + timedelta(int(value))
    if name == "date" and value is not None:
        try:
            return datetime.strptime(
                value, "%Y-%m-%d %H:%M:%S" if " " in value else "%Y-%m-%d"
            ).date()
        except ValueError:
            return None
    if (
        name in ("price", "amount", "cbot", "seller_id", "buyer_id")
        and value is not None
    ):
        if isinstance(value, str) and not re.fullmatch(r"-?\d+(\.\d+)?", value):
            return None
        if name.endswith("_id"):
            return int(float(value)) if float(value).is_integer() else None
        return float(value)
    return value
