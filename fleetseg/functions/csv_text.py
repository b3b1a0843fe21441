"""Split one CSV line held in a string column into its fields.

Rules: fields are separated by commas; a field that starts with a double quote
is quoted and ends at the next lone quote, with ``""`` standing for one literal
quote and commas inside it being text; characters after the closing quote and
before the next comma are appended as written; a quote inside an unquoted field
is literal; an unclosed quote runs to the end of the line.  Nothing is trimmed.
An empty field, quoted or not, becomes NULL, and an empty line has one NULL
field.

The split is two regular expressions evaluated in the JVM: one pass tokenises
the line, and each token is unquoted with ``transform``.  The patterns use only
possessive quantifiers, so the JVM's regex engine neither backtracks nor
recurses, however long a field is and however many quotes it holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field preceded by its separating comma (the line is given a leading comma).
FIELD_TOKEN = r',("[^"]*+(?:""[^"]*+)*+"?[^,]*+|[^,]*+)'
# The body of a quoted token up to (not including) its closing quote.
QUOTED_BODY = r'^"([^"]*+(?:""[^"]*+)*+)'


def _unquote(token: Column) -> Column:
    body = F.regexp_extract(token, QUOTED_BODY, 1)
    # Text after the closing quote, if the quote is closed at all.
    tail = token.substr(F.length(body) + 3, F.length(token))
    quoted = F.concat(F.regexp_replace(body, '""', '"'), tail)
    return F.when(token.startswith('"'), quoted).otherwise(token)


def raw_fields(line: Column) -> Column:
    """ARRAY<STRING> of the fields of ``line`` with empty fields as ``''``.

    A line without any double quote is split by a plain, code-generated
    ``split``; only lines with a quote go through the tokenizer.  Use
    :func:`field` to read a field with the empty-is-NULL rule applied.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_TOKEN), 1)
    return F.when(line.contains('"'), F.transform(tokens, _unquote)).otherwise(F.split(line, ",", -1))


def csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of the fields of ``line`` with empty fields as NULL; NULL when the line is NULL."""
    return F.transform(raw_fields(line), lambda value: F.nullif(value, F.lit("")))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a :func:`raw_fields` or :func:`csv_fields` array.

    NULL when the field is absent or empty.
    """
    return F.nullif(F.get(fields, index), F.lit(""))
