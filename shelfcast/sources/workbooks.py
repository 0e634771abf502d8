"""XLSX sheets as rows of text, streamed from the archive's XML inside a task.

Compressed sheets can only be read from their start, but inflating them is about a hundred times
faster than parsing them. Tasks that share a large workbook therefore each inflate their way to
their own share of the rows and parse only that.
"""

import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# What a damaged or foreign archive can raise while it is read from memory.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    OSError,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    RuntimeError,
)

# The built-in number formats that show a date or a time (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_EXCEL_EPOCH_1900 = datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = datetime(1904, 1, 1)

_BLOCK_BYTES = 1 << 16
_THROUGH_LAST_ROW = re.compile(rb"(?s).*</(?:\w+:)?row>")
_UNPARSED_SECTIONS = ((b"<![CDATA[", b"]]>"), (b"<!--", b"-->"), (b"<?", b"?>"))

Cells = dict[int, str]


class Workbook:
    """An open XLSX file."""

    def __init__(self, stream: BinaryIO):
        self._archive = zipfile.ZipFile(stream)
        self._book = self._parse("xl/workbook.xml")
        self._strings = [
            _extract_text(item) for item in self._each("xl/sharedStrings.xml", "si")
        ]
        self._date_styles = self._find_date_styles()
        counts_from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in self._book.iterfind("{*}workbookPr")
        )
        self._day_zero = _EXCEL_EPOCH_1904 if counts_from_1904 else _EXCEL_EPOCH_1900
        # Column letters, prices and invoice times recur from row to row.
        self._column_of = lru_cache(_column_number)
        self._text_for = lru_cache(maxsize=1 << 14)(self._value_text)

    def sheets(
        self, start: float = 0, end: float = 1
    ) -> Iterator[tuple[str, Iterator[Cells]]]:
        """Each sheet's name and its non-empty rows, as texts by column number.

        ``start`` and ``end`` select a share of the workbook. Adjoining shares have no row in
        common and miss none, except that every sheet begins with its first row, the header.
        """
        links = self._parse("xl/_rels/workbook.xml.rels")
        paths = {
            link.get("Id"): posixpath.join("/xl", link.attrib["Target"])
            for link in links
        }
        parts = []
        for sheet in self._book.iterfind("{*}sheets/{*}sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            path = posixpath.normpath(paths[attributes["id"]])
            parts.append((attributes["name"], self._archive.getinfo(path[1:])))

        total_bytes = sum(part.file_size for _, part in parts)
        first = int(start * total_bytes)
        last = int(end * total_bytes)
        for name, part in parts:
            if first <= part.file_size and last >= 0:
                yield name, self._rows(part, first, last)
            first = first - part.file_size
            last = last - part.file_size

    def _rows(self, part: zipfile.ZipInfo, first: int, last: int) -> Iterator[Cells]:
        """A sheet's header, and the rows of the blocks that begin in a range of its bytes."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        position = 0
        header = None
        for block in _iter_row_blocks(self._archive.open(part)):
            if position > last:
                return
            is_wanted = first <= position < last
            position = position + len(block)
            if is_wanted or header is None or position == part.file_size:
                parser.feed(block)
                for table in document.iterfind("*/{*}sheetData"):
                    rows = filter(None, map(self._cells, table))
                    if header is None and (header := next(rows, None)):
                        yield header
                    if is_wanted:
                        yield from rows
                    table.clear()
        parser.close()

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _each(self, part: str, tag: str) -> Iterator[Element]:
        """The elements called ``tag`` in an optional part, each dropped once it has been used."""
        if part in self._archive.namelist():
            suffix = "}" + tag
            for _, element in ElementTree.iterparse(self._archive.open(part)):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()

    def _find_date_styles(self) -> set[str]:
        shows_date = {str(number) for number in _DATE_FORMAT_IDS}
        for custom in self._each("xl/styles.xml", "numFmt"):
            if re.search(
                "(?i)[dhmsy]", _FORMAT_LITERALS.sub("", custom.get("formatCode", ""))
            ):
                shows_date.add(custom.get("numFmtId"))
        return {
            str(index)
            for styles in self._each("xl/styles.xml", "cellXfs")
            for index, style in enumerate(styles)
            if style.get("numFmtId") in shows_date
        }

    def _cells(self, row: Element) -> Cells:
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        inline_tag = namespace + "is"
        cells, column = {}, 0
        for cell in row:
            column = (
                self._column_of(cell.get("r", "").rstrip("0123456789")) or column + 1
            )
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                cells[column] = "".join(map(_extract_text, cell.findall(inline_tag)))
            elif value := cell.findtext(value_tag):
                cells[column] = self._text_for(value, kind, cell.get("s", "0"))
        return cells

    def _value_text(self, value: str, kind: str, style: str) -> str:
        if kind == "s":
            return self._strings[int(value)]
        if kind == "b":
            return str(value == "1")
        if kind == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        if kind != "n":
            return value
        if style in self._date_styles:
            elapsed = timedelta(
                seconds=int((Decimal(value) * 86400 + Decimal("0.5")) // 1)
            )
            return (self._day_zero + elapsed).isoformat(" ")
        if value.isdigit():
            return str(int(value))
        return f"{Decimal(repr(float(value) + 0.0)).normalize():f}"


def _iter_row_blocks(xml: BinaryIO) -> Iterator[bytes]:
    """Cut a sheet's XML after the ends of rows, at the same places for every reader."""
    pending = b""
    while more := xml.read(_BLOCK_BYTES):
        pending += more
        found = _THROUGH_LAST_ROW.match(pending)
        if found and all(
            found[0].rfind(a) <= found[0].rfind(b) for a, b in _UNPARSED_SECTIONS
        ):
            yield found[0]
            pending = pending[found.end() :]
    yield pending


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: Element) -> str:
    """A string item's text: plain, or joined from formatted runs. Phonetic hints are left out."""
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = (run.findtext(namespace + "t", "") for run in item.findall(namespace + "r"))
    return item.findtext(namespace + "t", "") + "".join(runs)
