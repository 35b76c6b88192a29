"""Scalar column expressions.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``
so that it stays inside whole-stage code generation; none of them runs Python
per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses the shop declares valid, in the order they are documented.
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")

# Payment methods the orders mart breaks amounts down by.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

# Frequency segment labels, from the most to the least frequent buyer, and the
# order counts at which the first three start (lower bounds inclusive).
FREQUENCY_LABELS = ("High Frequency", "Medium Frequency", "Low Frequency", "One Time")
FREQUENCY_CUTS = (10, 5, 2)

# Value segment labels, from the highest to the lowest lifetime value, and the
# currency amounts at which the first three start (lower bounds inclusive).
VALUE_LABELS = ("High Value", "Medium Value", "Low Value", "Minimal Value")
VALUE_CUTS = (200, 100, 50)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_from_cents(cents: Column | str) -> Column:
    """Integer cents to currency units, exactly: 1050 -> 10.50."""
    return (col_of(cents).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def cents_as_double(amount: Column | str) -> Column:
    """A two-place currency amount as whole cents in a double (exact)."""
    return (col_of(amount) * 100).cast("double")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col_of(d), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (note Spark's reversed datediff)."""
    return F.datediff(col_of(end), col_of(start))


def months_between_starts(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from the month of ``start`` to that of ``end``."""
    s, e = col_of(start), col_of(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, NULL when either side is NULL or ``b`` is 0."""
    return F.try_divide(col_of(a).cast("double"), F.nullif(col_of(b).cast("double"), F.lit(0.0)))


def tiered_label(value: Column | str, cuts: Sequence, labels: Sequence[str]) -> Column:
    """Label of the first tier whose lower bound ``value`` reaches.

    ``labels`` has one more entry than ``cuts``; the last label takes every
    value below the last cut and NULL.
    """
    v = col_of(value)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(v >= F.lit(cut), F.lit(label)) if expr is None else expr.when(v >= F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[len(cuts)]))


def frequency_segment(number_of_orders: Column | str, cuts: Sequence[int] = FREQUENCY_CUTS) -> Column:
    return tiered_label(number_of_orders, cuts, FREQUENCY_LABELS)


def value_segment(lifetime_value: Column | str, cuts: Sequence = VALUE_CUTS) -> Column:
    return tiered_label(lifetime_value, cuts, VALUE_LABELS)


def increase_flag(amount: Column | str, previous: Column | str) -> Column:
    """1 when there is a previous amount and ``amount`` is strictly above it."""
    a, p = col_of(amount), col_of(previous)
    return F.when(p.isNotNull() & a.isNotNull() & (a > p), F.lit(1)).otherwise(F.lit(0))


def vector_length(a: Column | str, b: Column | str) -> Column:
    """Euclidean length sqrt(a^2 + b^2)."""
    x, y = col_of(a).cast("double"), col_of(b).cast("double")
    return F.sqrt(x * x + y * y)


def trig_feature(a: Column | str, b: Column | str) -> Column:
    """sin(a / 1000) * cos(b / 1000), in radians."""
    return F.sin(col_of(a).cast("double") / 1000.0) * F.cos(col_of(b).cast("double") / 1000.0)


def unit_random(salt: str, *keys: Column | str) -> Column:
    """A reproducible pseudo-random double in [0, 1) from a salt and keys.

    Built from a 64-bit hash, so the value of a row does not depend on
    partitioning and is the same when a lost task is recomputed.
    """
    h = F.xxhash64(F.lit(salt), *[col_of(k) for k in keys])
    return (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))


def uniform_int(lo: int, hi: int, salt: str, *keys: Column | str) -> Column:
    """A reproducible pseudo-random integer in [lo, hi], both ends included."""
    h = F.xxhash64(F.lit(salt), *[col_of(k) for k in keys])
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("long")


def round_half_even(x: Column | str, places: int) -> Column:
    """Round half to even, as Python's ``round`` does for exact halves."""
    return F.bround(col_of(x), places)


def greeting_message(name: Column | str, craft: Column | str, greeting: str) -> Column:
    """'<name> is currently in space flying on the <craft>! <greeting>'.

    NULL when the name or the craft is NULL.
    """
    return F.concat(col_of(name), F.lit(" is currently in space flying on the "),
                    col_of(craft), F.lit("! " + greeting))


def all_divisible(c: Column | str, moduli: Sequence[int]) -> Column:
    """True when ``c`` is divisible by every modulus."""
    cond = F.lit(True)
    for m in moduli:
        cond = cond & (col_of(c) % F.lit(int(m)) == 0)
    return cond
