"""Output labels: composite keys, exact per-mille shares and JSON series."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    # Integer division, exact for any bigint operands.
    return F.call_function("div", a, b)


def compose_key(cols: list[Column | str], sep: str = ":") -> Column:
    """Join parts into one text label such as ``1-2`` or ``date:area:city:ad``.
    Parts are copied unchanged; keep the separate key columns for lookups."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def share_permille(n: Column | str, total: Column | str) -> Column:
    """``1000 * n / total`` rounded half up to an integer, in exact integer math."""
    n, total = _col(n).cast("long"), _col(total).cast("long")
    return _div(n * 2000 + total, total * 2).cast("int")


def permille_text(permille: Column | str) -> Column:
    """Per-mille as percent text with one decimal: 212 gives ``21.2%``."""
    p = _col(permille).cast("long")
    return F.concat(_div(p, F.lit(10)).cast("string"), F.lit("."), (p % 10).cast("string"), F.lit("%"))


def share_percent(n: Column | str, total: Column | str) -> Column:
    """``n`` as a share of ``total`` in percent text with one decimal, rounded half
    up: 1 of 8 gives ``12.5%``."""
    return permille_text(share_permille(n, total))


def pairs_to_json(pairs: Column | str, key: str = "k", value: str = "n") -> Column:
    """Array of (key, count) structs to a compact JSON list of one-entry objects,
    ``[{"4":9},{"1":7}]``, keeping the array's order."""
    return F.to_json(F.transform(_col(pairs), lambda x: F.create_map(x[key].cast("string"), x[value])))
