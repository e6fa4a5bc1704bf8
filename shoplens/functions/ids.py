"""Comma-joined id lists, as the action log stores orders and payments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitudes of a bigint, for positive and negative ids.
_MAX_POSITIVE = "9223372036854775807"
_MAX_NEGATIVE = "9223372036854775808"


def _at_most(bound: str) -> str:
    """Regex for digit strings as long as ``bound`` and not above it, built digit by
    digit: a smaller digit at some position and anything after it, or all of
    ``bound`` itself."""
    options = []
    for i, digit in enumerate(bound):
        if digit != "0":
            rest = len(bound) - i - 1
            options.append(bound[:i] + f"[0-{int(digit) - 1}]" + (f"[0-9]{{{rest}}}" if rest else ""))
    options.append(bound)
    return "(?:" + "|".join(options) + ")"


def _magnitude(bound: str) -> str:
    # Leading zeros, then up to one digit fewer than the bound, or as many and not above it.
    return f"0*(?:[0-9]{{1,{len(bound) - 1}}}|{_at_most(bound)})"


# One list entry: white space, an integer that fits a bigint, white space, between
# commas or the ends of the text.
_ID_TOKEN = (
    r"(?:^|,)\s*((?:\+?" + _magnitude(_MAX_POSITIVE) + r")|(?:-" + _magnitude(_MAX_NEGATIVE) + r"))\s*(?=,|$)"
)


def split_ids(col: Column | str) -> Column:
    """Comma list to ``array<bigint>``: tokens are trimmed, empty or non-integer
    tokens (and ones that overflow a bigint) are dropped, order and repeats kept.
    A null list stays null and an empty string gives an empty array.

    Built from a regular-expression extraction and one cast, both of which run in
    Spark's generated code."""
    raw = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(raw, F.lit(_ID_TOKEN), 1).cast("array<bigint>")
