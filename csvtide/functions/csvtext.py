"""CSV tokenising as native Spark expressions over a column holding file text.

Records end at LF or CR LF outside double quotes.  A quoted field may hold
delimiters, line breaks and doubled quotes.  Splitting uses Java regular
expressions with possessive quantifiers, so matching never backtracks and
runs in time linear in the text; each record is split the same way into
fields.  The results are arrays inside the file's own row: parsing a file
needs no shuffle, and every file is parsed by whichever task reads it.

A quoted field that never closes swallows the rest of the text into its
record, which then holds an odd number of quote characters; that is how
an unclosed quote is detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# Candidate delimiters, in tie-break order.
DELIMITERS = [",", ";", "\t", "|"]

# One record after a leading LF: quoted runs, unquoted runs without line
# breaks, or a lone CR; an unclosed quote takes the rest of the text.  A CR
# right before the next LF belongs to the line break.
RECORD_PATTERN = r'\n((?:"[^"]*+"|[^"\r\n]++|\r(?!\n))*+(?:"[\s\S]*+)?)\r?(?=\n|\z)'

# Header line: the text before the first line break outside quotes.
_HEADER = r'^((?:"[^"]*+"|[^"\r\n]++|\r(?!\n))*+(?:"[\s\S]*+)?)'

_QUOTED = r'"[^"]*+"|"[\s\S]*+'


def _field_pattern(delimiter: str) -> str:
    d = "\\" + delimiter if delimiter == "|" else ("\\t" if delimiter == "\t" else delimiter)
    cls = "\\t" if delimiter == "\t" else delimiter
    return rf'{d}((?:"[^"]*+"|[^"{cls}]++)*+(?:"[\s\S]*+)?)'


def without_bom(body: Column) -> Column:
    """The text with one leading byte-order mark removed."""
    return F.regexp_replace(body, "^" + BOM, "")


def header_line(text: Column) -> Column:
    return F.regexp_extract(text, _HEADER, 1)


def count_in(bare: Column, ch: str) -> Column:
    return F.length(bare) - F.length(F.replace(bare, F.lit(ch), F.lit("")))


def detect_delimiter(header: Column) -> Column:
    """Most frequent candidate in the header outside quotes; ties go to the earlier one; ``,`` if none."""
    bare = F.regexp_replace(header, _QUOTED, "")
    counts = [count_in(bare, d) for d in DELIMITERS]
    best = F.greatest(*counts)
    choice = F.when(best == 0, F.lit(","))
    for d, c in zip(DELIMITERS, counts):
        choice = choice.when(c == best, F.lit(d))
    return choice


def line_ending(text: Column) -> Column:
    """``CRLF`` or ``LF`` from the first line break of the text; null without one."""
    pos = F.instr(text, "\n")
    return F.when(pos == 0, F.lit(None).cast("string")).when(
        (pos > 1) & (text.substr(pos - 1, F.lit(1)) == "\r"), F.lit("CRLF")
    ).otherwise(F.lit("LF"))


def drop_final_empty(raw: Column) -> Column:
    """Drop the empty record that follows a final line break."""
    n = F.size(raw)
    return F.when(F.get(raw, n - 1) == "", F.slice(raw, 1, n - 1)).otherwise(raw)


def split_fields(record: Column, delimiter: Column) -> Column:
    """Raw field texts of one record for the file's delimiter (quotes kept)."""
    out = None
    for d in DELIMITERS:
        expr = F.regexp_extract_all(F.concat(F.lit(d), record), F.lit(_field_pattern(d)), 1)
        out = F.when(delimiter == d, expr) if out is None else out.when(delimiter == d, expr)
    return out


def unquote(field: Column) -> Column:
    """Field value: outer quotes removed and doubled quotes collapsed; quoted or not, empty is null."""
    quoted = field.rlike(r'^"[\s\S]*"\z') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
