"""Parsing, comparison and formatting of monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pursewatch.schemas import MONEY_TYPE

_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_amount(text: Column | str) -> Column:
    """Parse an amount to two decimal places, rounding half away from zero; null if not numeric.

    Pound signs, thousands separators, quotes and surrounding spaces are ignored, so '-£1,234.50'
    and '1e3' are valid, while '', '(100)' and 'NaN' are not.
    """
    cleaned = F.trim(F.translate(text, '£,"', ""))
    amount = cleaned.try_cast(MONEY_TYPE)
    # Check as a double: a decimal cast would expand every zero of a number such as 1e-999999999.
    is_near_zero = F.abs(cleaned.try_cast("double")) < 0.001
    return F.when(cleaned.rlike(_NUMBER_PATTERN + r"\z"), amount).when(
        cleaned.rlike(_NUMBER_PATTERN + r"[eE][+-]?[0-9]++\z"),
        F.when(is_near_zero, 0).otherwise(amount),
    )


def parse_credit(text: Column | str) -> Column:
    """Parse a credit such as '(100.00)' or '100.00 CR' as a negative amount; null if invalid."""
    pattern = r"^(?:\(([^+eE-]*)\)|([^+eE-]*)CR)\z"
    amount_text = F.regexp_replace(
        F.regexp_substr(F.trim(text), F.lit(pattern)), pattern, "$1$2"
    )
    return -parse_amount(amount_text)


def pounds(amount: Column | str) -> Column:
    """Format an amount in whole pounds, as '£1,234' or '£-1,234', rounding half to even."""
    return F.concat(F.lit("£"), F.format_number(amount, 0))


def percent_or_null(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions to give a percentage (double); null for a zero denominator."""
    return F.expr(f"try_divide(double({numerator}), double({denominator})) * 100")


def percent(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions to give a percentage (double); 0 for a zero denominator."""
    return F.coalesce(percent_or_null(numerator, denominator), F.lit(0.0))


def format_one_decimal(number: Column | str) -> Column:
    """Format a number to one decimal place without thousands separators, rounding half to even."""
    return F.replace(F.format_number(number, 1), F.lit(","))


def share_above(numerator: str, denominator: str, threshold: Decimal) -> Column:
    """Check whether ``numerator / denominator > threshold``; false for a zero denominator.

    Multiplying instead of dividing keeps the test exact: a ratio at the threshold never passes.
    """
    return F.expr(
        f"int(sign({denominator})) * ({numerator}) > {threshold:f} * abs({denominator})"
    )
