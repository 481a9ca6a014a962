"""Exact arithmetic: truncating division, exact rounding and the sales repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col

_DEC = "decimal(38,0)"


def _idiv(n: Column, d: Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``), as a long."""
    return F.call_function("div", n, d)


def div_trunc(n: ColumnOrName, d: ColumnOrName) -> Column:
    """``n / d`` truncated toward zero as a long; NULL when ``d`` is 0 or NULL.

    Operands are integers; the division runs on 64-bit longs.
    """
    n, d = _col(n), _col(d)
    return F.when(d != 0, _idiv(n.cast("long"), d.cast("long")))


def _half_away(n: Column, d: Column, scale: int) -> Column:
    """Integer nearest to ``n * scale / d``, halves away from zero, as a long."""
    nd, dd = n.cast(_DEC), d.cast(_DEC)
    q = _idiv(F.abs(nd) * F.lit(2 * scale) + F.abs(dd), F.abs(dd) * F.lit(2))
    return F.when((nd < 0) != (dd < 0), -q).otherwise(q)


def round_ratio(n: ColumnOrName, d: ColumnOrName, places: int = 2) -> Column:
    """``n / d`` rounded half away from zero to ``places`` decimals, exactly.

    Both operands are integers; the rounding is done in integer arithmetic, so
    no binary floating-point error decides a half.  The result is a double;
    NULL when ``d`` is 0 or NULL.
    """
    n, d = _col(n), _col(d)
    scale = 10 ** places
    return F.when(d != 0, _half_away(n, d, scale).cast("double") / F.lit(float(scale)))


def scaled_ratio(n: ColumnOrName, d: ColumnOrName, digits: int = 9) -> Column:
    """``n / d`` as a whole number of ``10**-digits`` units, halves away from zero.

    Lets a mean of means be added up in integers before its final rounding.  The
    result is a long, so ``|n / d| * 10**digits`` must stay below 9.2e18 (any
    32-bit value with 9 digits).  NULL when ``d`` is 0 or NULL.
    """
    n, d = _col(n), _col(d)
    return F.when(d != 0, _half_away(n, d, 10 ** digits))


def repair_sales(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Quantity times the absolute price when both are known, else the raw amount.

    A product beyond the range of an amount counts as unknown.
    """
    sales, qty, price = _col(sales), _col(qty), _col(price)
    return F.coalesce((qty.cast("long") * F.abs(price.cast("long"))).try_cast("int"), sales)


def repair_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """The raw price when above 0, else raw sales divided by quantity, truncated.

    NULL when the quantity is 0, either operand is NULL or the quotient is beyond the
    range of a price.  Reads raw values
    only, so it is evaluated beside :func:`repair_sales` in one projection.
    """
    sales, qty, price = _col(sales), _col(qty), _col(price)
    return F.when(price > 0, price).otherwise(div_trunc(sales, qty).try_cast("int"))
