"""CSV formatting in the report dialect, as column expressions.

Dialect: comma separator; null and '' are both an empty field; a field is
wrapped in double quotes exactly when it holds a comma, a double quote, CR
or LF, and inner quotes are doubled; nothing is trimmed or re-encoded.
Formatting runs inside Spark's generated code, so writing a report never
leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","
QUOTE = '"'
_NEEDS_QUOTES = '[,"\r\n]'


def csv_field(value: Column) -> Column:
    """One field: text as is, quoted when needed; null and '' are empty."""
    text = value.cast("string")
    quoted = F.concat(F.lit(QUOTE), F.replace(text, F.lit(QUOTE), F.lit(QUOTE * 2)), F.lit(QUOTE))
    return (F.when(text.isNull(), F.lit(""))
             .when(text.rlike(_NEEDS_QUOTES), quoted)
             .otherwise(text))


def csv_line(values: Sequence[Column]) -> Column:
    """A whole record line (without the line end)."""
    return F.concat_ws(SEPARATOR, *[csv_field(v) for v in values])


def csv_header(labels: Sequence[str]) -> str:
    """The header line for ``labels``, quoted by the same rule as the fields."""
    out = []
    for label in labels:
        if any(ch in label for ch in ',"\r\n'):
            label = QUOTE + label.replace(QUOTE, QUOTE * 2) + QUOTE
        out.append(label)
    return SEPARATOR.join(out)
