"""Checks and field extraction for raw JSON text columns.

Spark's JSON reader accepts a leading object and ignores what follows it, and
by default it also accepts single quotes and NaN.  ``is_json_object`` is
stricter: after trimming white space the text must be exactly one JSON object.
It parses an array of the text and a mark that the text cannot hold, and
requires just these two elements: a bracket in the text that closed the array
early would leave the mark out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}

WHITE_SPACE = " \t\n\x0b\f\r"

#: Text and signs up to a number outside strings, then the number if it has a fraction or an exponent.
_FRACTION = r'\G((?:[^"0-9-]++|-?[0-9]++(?![.eE])|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9]++[.eE][0-9.eE+-]*+)'


def trimmed(text) -> Column:
    """Strip surrounding white space (space, tab, line breaks, form feed)."""
    return F.btrim(_c(text), F.lit(WHITE_SPACE))


def is_json_object(text) -> Column:
    """True when the trimmed text is exactly one JSON object, false otherwise (never null)."""
    t = trimmed(text)
    mark = F.md5(t.cast("binary"))
    wrapped = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    ok = t.startswith("{") & (F.size(wrapped) == 2) & (F.try_element_at(wrapped, F.lit(2)) == mark)
    return F.coalesce(ok, F.lit(False))


def parse_object(text, schema: str) -> Column:
    """Parse trimmed text with a declared schema, in strict mode.

    String fields keep a JSON string as is and render any other JSON value
    (a number, say) as its JSON text; integer fields accept only integer
    numbers; missing keys and JSON nulls give null.

    Spark writes 7.10 as 7.1, so a text that holds such numbers is read once
    more with these in quotes.
    """
    t = trimmed(text)
    exact = F.when(t.rlike(r":\s*-?[0-9]+[.eE]"),
                   F.from_json(F.regexp_replace(t, _FRACTION, '$1"$2"'), schema, STRICT_JSON))
    read = F.struct(F.from_json(t, schema, STRICT_JSON).alias("typed"), exact.alias("exact"))

    def field(row: Column, name: str, is_text: bool) -> Column:
        typed, number = row["typed"][name], row["exact"][name]
        return F.when(number.rlike(r"^-?[0-9]+[.eE][0-9.eE+-]*$"), number).otherwise(typed) if is_text else typed

    fields = [(f.name, isinstance(f.dataType, StringType)) for f in StructType.fromDDL(schema)]
    return F.transform(F.array(read), lambda row: F.struct(*(field(row, *f).alias(f[0]) for f in fields)))[0]


def object_has_key(text, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(trimmed(text)), F.lit(key)), F.lit(False))


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x
