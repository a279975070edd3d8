"""Rounding and ratio expressions for doubles."""


def round_half_away_from_zero(value: str) -> str:
    """Round to an integer-valued double, with ties away from zero. Never returns -0.0.

    ``rint`` with a tie correction is exact and avoids the decimal conversion inside ``round``.
    """
    value = f"({value})"
    is_tie = f"abs({value} - rint({value})) = 0.5D"
    return f"if({is_tie}, {value} + signum({value}) * 0.5D, rint({value}) + 0D)"


def round_measure(value: str, digits: int) -> str:
    """Round to ``digits`` decimal places using double arithmetic, with ties away from zero.

    This uses the binary floating-point value, so 1.005 rounds to 1.0; Spark's ``round`` gives 1.01.
    """
    return from_minor_units(
        round_half_away_from_zero(f"({value}) * {10**digits}D"), digits
    )


def to_minor_units(value: str, digits: int) -> str:
    """Convert a value with ``digits`` decimal places to minor units, such as cents.

    Sums of integer-valued doubles are exact and order-independent up to 2**53, and cannot overflow.
    """
    return f"rint(({value}) * {10**digits}D)"


def from_minor_units(units: str, digits: int) -> str:
    """Convert minor units back to the original scale; the inverse of ``to_minor_units``."""
    return f"(({units}) / {10**digits}D)"


def rounded_quotient(units: str, divisor: str, digits: int) -> str:
    """Divide whole minor ``units`` by an integer, then round and rescale to ``digits`` decimals.

    Dividing only once ensures that only true ties land on .5. Returns null if ``divisor`` is 0.
    """
    return from_minor_units(
        round_half_away_from_zero(f"try_divide({units}, {divisor})"), digits
    )


def percentage(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the latter is 0."""
    return f"try_divide(({numerator}) * 100D, {denominator})"


def percent_change(value: str, baseline: str) -> str:
    """Return the percent change from ``baseline`` to ``value``, or null if ``baseline`` is 0."""
    return f"(try_divide(({value}) - ({baseline}), {baseline}) * 100D)"


def total(value: str, where: str = "true") -> str:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    return f"coalesce(sum(if({where}, {value}, NULL)), 0)"
