"""Column expressions of the sales fact and the reports.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Money is computed in exact decimals and rounded half up once per line.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY

MICROS_PER_DAY = 86_400_000_000
FREIGHT_TAX_THRESHOLD = Decimal("500")
FREIGHT_TAX_RATE = Decimal("0.10")

# French month names, lower case, January to December, as the report labels periods.
FRENCH_MONTHS = ("janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
                 "septembre", "octobre", "novembre", "décembre")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(ts: datetime) -> Column:
    """A zone-free timestamp literal (independent of the session and Python time zones)."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(d: date | datetime) -> Column:
    day = d.date() if isinstance(d, datetime) else d
    return F.lit(day.isoformat()).cast("date")


def date_key(order_date: Column | str) -> Column:
    """TempsID: the order date as the integer yyyymmdd."""
    d = _c(order_date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(temps_id: Column | str) -> Column:
    """The calendar date a yyyymmdd key encodes."""
    k = _c(temps_id)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def year_of_key(temps_id: Column | str) -> Column:
    return (_c(temps_id) / 10000).cast("int")


def month_of_key(temps_id: Column | str) -> Column:
    return ((_c(temps_id) / 100) % 100).cast("int")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def rounded_discount(discount: Column | str) -> Column:
    """The discount fraction rounded half up to 4 decimals (it is stored single-precision)."""
    return _c(discount).cast("decimal(5,4)")


def net_amount(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """MontantVente = quantity x line price x (1 - discount), rounded half up to 4 decimals.

    Freight and freight tax are not part of it.
    """
    gross = gross_amount(quantity, unit_price)
    return F.round(gross * (F.lit(1).cast("decimal(1,0)") - rounded_discount(discount)), 4).cast(MONEY)


def gross_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity x line price before any discount, exact; NULL for quantities over ten digits."""
    return _c(quantity).try_cast("decimal(10,0)") * _c(unit_price).cast(MONEY)


def small_integer(value: Column | str) -> Column:
    """The value as a smallint; fails the job instead of storing another number when it does not fit."""
    v = _c(value).cast("bigint")
    return F.when(v.isNull() | v.between(-32768, 32767), v).otherwise(
        F.raise_error(F.concat(F.lit("out of the smallint range: "), v.cast("string")))).cast("smallint")


def freight_tax(freight: Column | str, threshold: Decimal = FREIGHT_TAX_THRESHOLD,
                rate: Decimal = FREIGHT_TAX_RATE) -> Column:
    """TaxeTransport: rate x the whole freight when it reaches the threshold, else 0."""
    f = _c(freight)
    taxed = F.round(f * F.lit(rate), 4)
    return F.when(f >= F.lit(threshold), taxed).otherwise(F.lit(0)).cast(MONEY)


def is_delivered(shipped_date: Column | str) -> Column:
    """EstLivree: a ship date exists."""
    return _c(shipped_date).isNotNull()


def floored_days(start: Column | str, end: Column | str) -> Column:
    """(end - start) in whole days, floored: one hour early is -1, 23 hours late is 0."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def delivery_delay(shipped_date: Column | str, required_date: Column | str) -> Column:
    """DelaiLivraison: shipped - required in floored days; 0 when either date is unknown."""
    return F.coalesce(floored_days(required_date, shipped_date), F.lit(0)).cast("int")


def calendar_period(ts: Column | str) -> tuple[Column, Column]:
    """Annee and Mois of a timestamp or date."""
    return F.year(_c(ts)).cast("int"), F.month(_c(ts)).cast("int")


def month_name(month: Column | str) -> Column:
    """NomMois: the lower-case French name of a month number 1..12."""
    m = _c(month)
    return F.when(m.between(1, 12), F.element_at(F.array(*[F.lit(n) for n in FRENCH_MONTHS]), m))


def safe_ratio(numerator: Column, denominator: Column, otherwise=None) -> Column:
    """numerator / denominator as a double; ``otherwise`` (NULL by default) when it is 0 or NULL."""
    den = denominator.cast("double")
    result = F.when(den != 0, numerator.cast("double") / den)
    return result if otherwise is None else F.coalesce(result, F.lit(otherwise).cast("double"))
