"""Extract HTML table rows from scanner pages. Assumes that tables are never nested.

All quantifiers are possessive, which avoids backtracking and stack overflows on long pages.
"""

import html
import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    decode,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    unhex,
    when,
)

from tapefit.functions.literals import typed_literal

# The rest of a tag after its name. A ">" inside a quoted attribute value doesn't end it.
_TAG_END = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_ATTRIBUTE = r"""[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_TAG_REST = rf"/?[A-Za-z]{_TAG_END}"
_ROW_CONTENT = rf"(?:[^<]++|<(?!/?tr[\s/>])(?:{_TAG_REST})?+)*+"
_CELL_CONTENT = rf"(?:[^<]++|<(?!/?t[dh][\s/>])(?:{_TAG_REST})?+)*+"

COMMENT = r"<!--(?:[^-]++|-(?!->))*+(?:-->|\z)"
CLOSED_ROW = rf"(?i)<tr(?=[\s/>]){_TAG_END}({_ROW_CONTENT})</tr\s*+>"
CELL = rf"(?i)<t[dh](?=[\s/>]){_TAG_END}((?<=/>)|{_CELL_CONTENT})"
ANY_TAG = f"<{_TAG_REST}"
LINK = rf"(?i)<[a-z][^\s/>]*+(?:[\s/]*+(?!href[\s=/>]){_ATTRIBUTE})*+[\s/]*+href[\s=/>]"
ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]*+;?|[^&]++"

# Named HTML entities, plus the numeric ones that HTML decodes as Windows-1252. Spark map lookups
# are linear scans, so the entities for common characters are sorted first.
_ENTITY_NAMES = [*html.entities.html5, *(f"#{number};" for number in range(128, 160))]
ENTITIES = {
    entity: html.unescape(entity)
    for entity in sorted((f"&{name}" for name in _ENTITY_NAMES), key=html.unescape)
}


def extract_table_rows(page: Column, min_cells: int) -> Column:
    """Extract closed, uncommented rows with at least `min_cells` cells, as arrays of cell HTML."""
    visible = when(page.contains("<!--"), regexp_replace(page, COMMENT, "")).otherwise(
        page
    )
    rows = regexp_extract_all(visible, lit(CLOSED_ROW), 1)
    cells = transform(rows, lambda row: regexp_extract_all(row, lit(CELL), 1))
    return F.filter(cells, lambda row: size(row) >= min_cells)


def contains_link(cell: Column) -> Column:
    """Check whether a cell contains an element with an href attribute."""
    return cell.contains("<") & cell.rlike(LINK)


def cell_text(cell: Column) -> Column:
    """Return a cell's text with tags stripped and entities decoded. Whitespace is not trimmed."""
    untagged = when(cell.contains("<"), regexp_replace(cell, ANY_TAG, "")).otherwise(
        cell
    )
    pieces = transform(
        regexp_extract_all(untagged, lit(ENTITY_OR_TEXT), 0), _decode_entity
    )
    return when(cell.contains("&"), array_join(pieces, "")).otherwise(untagged)


def _decode_entity(piece: Column) -> Column:
    """Decode an HTML entity. Plain text and unknown entity names are returned unchanged."""
    named = typed_literal(ENTITIES, "map<string, string>")[piece]
    numeric = when(piece.startswith("&#"), _decode_numeric_entity(piece))
    return when(piece.startswith("&"), coalesce(named, numeric, piece)).otherwise(piece)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a decimal or hexadecimal entity. Invalid code points become U+FFFD."""

    def parse_int(pattern: str, base: int) -> Column:
        return conv(regexp_extract(entity, pattern, 1), base, 10).cast("int")

    code_point = coalesce(
        parse_int(r"#0*(\d{1,7})\b", 10), parse_int(r"(?i)#x0*(\w{1,6})\b", 16)
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return when(is_valid, character).otherwise("\ufffd")
