"""Numeric column expressions: lenient number parsing and Python-style rounding.

Everything here builds a ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed value is a number only when it is an optional sign, digits and an
# optional decimal point followed by digits ("12", "-3", "0.25").  Flagged
# readings such as "T", "21.1s" or "10V", and "NA", "-", "", "NaN", "1e3",
# "0x10" are not numbers.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Veltkamp splitting constant 2^27 + 1, used to split a double into two
# halves whose products are exact (Dekker's exact product).
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: Column | str) -> Column:
    """True where ``text`` is a plain decimal literal, False otherwise (NULL stays NULL)."""
    return _col(text).rlike(NUMBER_PATTERN)


def parse_number(text: Column | str) -> Column:
    """Text to double when it is a plain decimal literal, else NULL.

    The pattern guard runs first, so the cast never sees text it could reject
    under ANSI mode, and values such as ``NaN`` or ``Infinity`` never reach an
    aggregate.
    """
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def py_round(x: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals exactly as Python's ``round`` does.

    Python rounds the exact binary value of the double to the nearest multiple
    of 10^-places and breaks exact ties to even.  Spark's ``round`` and
    ``bround`` both work from the already rounded product ``x * 10^places``
    and differ on values such as 0.35 (Python gives 0.3).  Here the rounding
    error of that product is recovered exactly with Dekker's split product,
    so the tie test sees the true value:

    - ``p = x*s`` (rounded), ``f = floor(p)``
    - ``e`` = exact(x*s) - p
    - round up when ``p - f > 0.5``, or ``p - f == 0.5`` and (``e > 0``, or
      ``e == 0`` and ``f`` is odd).

    The quotient ``f / s`` is the double nearest to the decimal result, which
    is what Python returns.  A negative input that rounds to zero keeps its
    sign (``round(-0.04, 1)`` is ``-0.0``).  NULL stays NULL.  Numbers too large
    to hold a fraction stay as they are.
    """
    v = _col(x)
    s = F.lit(float(10 ** places))
    p = v * s
    f = F.floor(p).cast("double")
    c = F.lit(_SPLITTER) * v
    hi = c - (c - v)
    err = (hi * s - p) + (v - hi) * s
    frac = p - f
    half = F.lit(0.5)
    odd = F.pmod(f, F.lit(2.0)) == F.lit(1.0)
    up = (frac > half) | ((frac == half) & ((err > 0) | ((err == 0) & odd)))
    q = F.when(up, f + F.lit(1.0)).otherwise(f) / s
    # copysign: a zero result carries the sign of the input, like Python.
    large = F.abs(v) >= F.lit(min(2.0**52, 2.0**62 / 10**places))
    return F.when(large, v).when(q == 0, v * F.lit(0.0)).otherwise(q)


def nonzero(x: Column | str) -> Column:
    """NULL when the value is NULL or exactly zero (the report convention for
    optional readings), else the value itself."""
    v = _col(x)
    return F.when(v != 0, v)


def round_or_null(x: Column | str, places: int) -> Column:
    """Round like Python, but give NULL where the unrounded value is NULL or 0.

    The zero test comes before rounding: 0.04 rounds to 0.0, while 0.0 gives NULL.
    """
    return py_round(nonzero(x), places)


def round_half_up(x: Column | str) -> Column:
    """Round to an integer with ties going upward (``floor(x + 0.5)``), as a bigint."""
    return F.floor(_col(x) + F.lit(0.5)).cast("bigint")


# Every mean and total adds up whole parts and billionths by themselves.  Whole numbers
# stay exact in a double up to 2**53, so a total below 9 * 10**15 is exact for inputs
# with up to nine decimals; a larger one is rounded like any double, and never overflows.
EXACT_SCALE = 1_000_000_000
_EXACT_BELOW = 2.0**53


def _parts(x: Column) -> tuple[Column, Column]:
    """The nearest whole number of a double, and the rest in billionths as a long."""
    whole = F.rint(x)
    # An infinite value has no rest.
    return whole, F.rint(F.nanvl(x - whole, F.lit(0.0)) * F.lit(float(EXACT_SCALE))).cast("long")


def _shared_out(whole: Column, rest: Column, n: Column) -> Column:
    """Summed parts divided by ``n``, from the exact number of billionths where there is one."""
    billionths = (whole.cast("decimal(20,0)") * F.lit(EXACT_SCALE).cast("decimal(10,0)") + rest.cast("decimal(20,0)")).cast("double")
    return F.when(F.abs(whole) < _EXACT_BELOW, billionths / (n * F.lit(float(EXACT_SCALE)))).otherwise(whole / n)


def exact_avg(x: Column | str) -> Column:
    """Mean of the non-NULL values, independent of row order and partitioning.

    A plain double sum depends on the order in which partial sums merge, so a
    mean that is exactly a rounding tie (27.15 from 27.1 and 27.2) could round
    either way from one run to the next.  Sums of whole numbers do not, and they
    are divided once.  Inputs count to nine decimals.
    """
    v = _col(x)
    whole, rest = _parts(v)
    return F.when(F.count(v) > 0, _shared_out(F.sum(whole), F.sum(rest), F.count(v)))


def exact_sum(x: Column | str) -> Column:
    """Sum of the non-NULL values, exact and order-independent like :func:`exact_avg` (NULL when none)."""
    whole, rest = _parts(_col(x))
    return _shared_out(F.sum(whole), F.sum(rest), F.lit(1))


# --- mergeable state of an exact mean or sum -------------------------------------
#
# A running table can keep, per key, the state below and fold new rows into
# it without rereading old rows: ``n`` non-NULL values, ``s`` the sum of their
# whole parts and ``d`` the sum of their billionths.


def exact_state(x: Column | str, prefix: str) -> list[Column]:
    """Aggregates giving the mergeable state of the non-NULL values of ``x``."""
    v = _col(x)
    whole, rest = _parts(v)
    return [
        F.count(v).alias(f"{prefix}_n"),
        F.coalesce(F.sum(whole), F.lit(0.0)).alias(f"{prefix}_s"),
        F.coalesce(F.sum(rest), F.lit(0).cast("long")).alias(f"{prefix}_d"),
    ]


def merge_exact_state(prefix: str) -> list[Column]:
    """Aggregates folding several states of the same key into one."""
    return [F.sum(f"{prefix}_{part}").alias(f"{prefix}_{part}") for part in "nsd"]


def state_mean(prefix: str) -> Column:
    """The mean a state stands for; NULL when it holds no value."""
    n = F.col(f"{prefix}_n")
    return F.when(n > 0, _shared_out(F.col(f"{prefix}_s"), F.col(f"{prefix}_d"), n))


def state_sum(prefix: str) -> Column:
    """The sum a state stands for; NULL when it holds no value."""
    return F.when(F.col(f"{prefix}_n") > 0, _shared_out(F.col(f"{prefix}_s"), F.col(f"{prefix}_d"), F.lit(1)))
