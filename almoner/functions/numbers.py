"""Parse numbers from manually entered text. Unparseable values become null and never fail the job.

Values are validated by regex before casting: Spark's casts are more permissive than these rules, and a failed
``try_cast`` throws internally, which costs as much as parsing dozens of valid values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
WHITE_SPACE = r"\p{IsWhite_Space}"

# The scale is large enough that 99.999... is not rounded to 100.
_HIGH_PRECISION_TYPE = "decimal(38,30)"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_BARE_DECIMAL_PATTERN = rf"\A{_MANTISSA}\z"
_PLAIN_NUMBER_PATTERN = (
    rf"\A{WHITE_SPACE}*+({_MANTISSA}(?:{_EXPONENT})?){WHITE_SPACE}*+\z"
)
_CURRENCY_DECORATION = rf"[A-Za-z(){WHITE_SPACE}]++"


def parse_plain_number(
    text: Column, decimal_type: str = _HIGH_PRECISION_TYPE
) -> Column:
    """Parse ASCII digits with an optional sign, decimal point, exponent and surrounding whitespace."""
    number_text = F.regexp_extract(text, _PLAIN_NUMBER_PATTERN, 1)
    # Check the magnitude first, because a decimal cast would expand all the zeros of 1e-999999999.
    magnitude = F.abs(number_text.try_cast("double"))
    bounded_text = F.when(magnitude < 1e-39, "0").when(magnitude < 1e39, number_text)
    return (
        F.when(text.rlike(_BARE_DECIMAL_PATTERN), text)
        .when(text.rlike(_PLAIN_NUMBER_PATTERN), bounded_text)
        .try_cast(decimal_type)
    )


def parse_amount(text: Column) -> Column:
    """Dollars, rounded to cents, from a plain number or from currency text such as ``Currency(11, 12)``.

    Currency text loses its letters, parentheses and white space, and its comma is the decimal point.
    So ``1,234`` is 1.23 and ``(7)`` is 7.00, while ``1,234.50`` and ``$5`` cannot be read.
    """
    cleaned_text = F.replace(
        F.regexp_replace(text, _CURRENCY_DECORATION, ""), F.lit(","), F.lit(".")
    )
    return (
        F.when(text.rlike(_BARE_DECIMAL_PATTERN), text.try_cast(MONEY_TYPE))
        .when(text.rlike(_PLAIN_NUMBER_PATTERN), parse_plain_number(text, MONEY_TYPE))
        .otherwise(
            F.get(
                F.regexp_extract_all(cleaned_text, F.lit(_BARE_DECIMAL_PATTERN), 0), 0
            ).try_cast(MONEY_TYPE)
        )
    )


def parse_year(text: Column) -> Column:
    """Parse a year from 0 to 9999, truncating any fraction. Spreadsheets export years as ``2019.0``."""
    year = F.call_function("div", parse_plain_number(text), F.lit(1))
    fallback_year = F.when(year.between(0, 9999), year).cast("int")
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.cast("int")).otherwise(
        fallback_year
    )


def parse_count(text: Column) -> Column:
    """Parse an integer count, accepting forms such as ``120.0``. Return null for non-integer values."""
    number = parse_plain_number(text, "decimal(38,19)")
    return F.when(number % 1 == 0, number.try_cast("bigint"))


def parse_percent(text: Column) -> Column:
    """Parse a plain number with an optional trailing percent sign."""
    return parse_plain_number(F.regexp_replace(text, r"%\z", ""))
