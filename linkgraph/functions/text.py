"""Scalar expressions over titles, lines and numbers.

All but two are built-in Spark expressions and stay inside whole-stage codegen.
``java_double_text`` and ``nfc`` are Arrow-batched pandas UDFs: Spark has no
shortest round-trip double formatter and no Unicode normaliser, and both are
applied only to output rows or to distinct red-link titles.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A token is a maximal run of characters other than space, tab, LF, CR and form
# feed. Vertical tab and no-break space are ordinary title characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(value: Column | str) -> Column:
    """Split a line into its tokens; never yields an empty token."""
    return F.regexp_extract_all(_col(value), F.lit(TOKEN_PATTERN), 0)


def has_token(value: Column | str) -> Column:
    """True when the line holds at least one token."""
    return _col(value).rlike(TOKEN_PATTERN)


def empty_strings() -> Column:
    """A typed empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def score_key(score: Column | str) -> Column:
    """A score rounded to 12 significant digits, the ordering key of rankings.

    Rounding makes the order of nearly tied pages independent of the order in
    which floating-point shares were summed; exact ties then fall back to the
    title.
    """
    return F.format_string("%.11e", _col(score)).cast("double")


def namespace(title: Column | str) -> Column:
    """Text before the first ':' when that colon follows at least one character, else ''."""
    t = _col(title)
    return F.when(F.instr(t, ":") > 1, F.substring_index(t, ":", 1)).otherwise(F.lit(""))


def upper_first(title: Column | str) -> Column:
    """Upper-case the first character by its one-character (simple) mapping.

    Characters whose upper case needs several characters (such as a sharp s)
    have no simple mapping and stay as they are.
    """
    t = _col(title)
    head = F.substring(t, 1, 1)
    up = F.upper(head)
    first = F.when(F.length(up) == 1, up).otherwise(head)
    return F.concat(first, F.substring(t, 2, 1 << 30))


def _java_text(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    _, digits, exp = Decimal(repr(abs(x))).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    exp += len("".join(map(str, digits))) - len(text)
    point = len(text) + exp - 1  # decimal exponent of the first digit
    if 1e-3 <= abs(x) < 1e7:
        if point >= 0:
            whole = text[: point + 1].ljust(point + 1, "0")
            frac = text[point + 1 :] or "0"
            return f"{sign}{whole}.{frac}"
        return f"{sign}0.{'0' * (-point - 1)}{text}"
    return f"{sign}{text[0]}.{text[1:] or '0'}E{point}"


@F.pandas_udf(StringType())
def java_double_text(values: pd.Series) -> pd.Series:
    """Print doubles as Java does, with the shortest digits that read back exactly.

    Plain notation with at least one fractional digit for 0.001 <= |x| < 10^7
    (``0.15``, ``1.0``), otherwise ``mantissa E exponent`` (``7.5E-4``).
    """
    return values.map(lambda v: None if v is None else _java_text(float(v)))


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each title."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Ship this module's UDF code with each task, so Python workers need only
# pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
