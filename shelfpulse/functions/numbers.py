"""Parse prices, ratings and counts from scraped product page text.

Each `*_digits` function extracts the number as a string, or null if there is none; each `parse_*`
function also casts it to its column type. Extracted digits that cast to null indicate an overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    rint,
    size,
    transform,
    translate,
    when,
)

from shelfpulse.functions.columns import ColumnOrName, evaluate_once
from shelfpulse.functions.text import first_match

_UNSIGNED_NUMBER = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PERCENTAGE = r"\A([0-9]+(?:\.[0-9]+)?)%\z"

# A comma is the decimal separator if exactly two digits follow it, or if it comes after a period.
_DECIMAL_COMMA = r",[0-9]{2}\z|\..*,[0-9]*\z"


def price_digits(text: ColumnOrName) -> Column:
    """Normalize `US$1,234.56` or `1.234,56 EUR` to `1234.56`; return null for ranges and words."""
    stripped = regexp_replace(text, r"[^0-9.,]", "")
    normalized = when(
        stripped.rlike(_DECIMAL_COMMA), translate(stripped, ",.", ".")
    ).otherwise(translate(stripped, ",", ""))
    return first_match(normalized, rf"\A{_UNSIGNED_NUMBER}\z")


def parse_price(text: ColumnOrName) -> Column:
    """Parse a price, rounding half up to two decimal places."""
    return price_digits(text).try_cast("decimal(10,2)")


def rating_digits(text: ColumnOrName) -> Column:
    """Extract the first number, stopping at a comma: `4.4 out of 5` -> `4.4`, `4,4` -> `4`."""
    return first_match(text, r"[0-9]+\.?[0-9]*")


def parse_rating(text: ColumnOrName) -> Column:
    return rating_digits(text).try_cast("decimal(3,2)")


def count_digits(text: ColumnOrName) -> Column:
    """Strip all non-digit characters: `35,231` and `35.231` both return `35231`."""
    return first_match(regexp_replace(text, r"[^0-9]", ""), r".+")


def parse_count(text: ColumnOrName) -> Column:
    return count_digits(text).try_cast("int")


def parse_stars(text: ColumnOrName) -> Column:
    """Parse a star rating, rounded half to even and clamped to 1-5; null unless fully numeric."""
    stars = first_match(text, rf"\A[+-]?{_UNSIGNED_NUMBER}\z").cast("double")
    return when(stars < 1, 1).when(stars > 5, 5).otherwise(rint(stars)).cast("int")


def parse_star_shares(distribution: ColumnOrName) -> Column:
    """Parse JSON like `{"5_star": "70%", ...}` into an array of percentages for 1 to 5 stars.

    Returns null unless all five are present and parseable and at least one is above zero.
    """
    keys = [f"{stars}_star" for stars in range(1, 6)]
    # Wrap the object in an array so that trailing content is not silently ignored.
    parsed = from_json(
        concat(lit("["), distribution, lit("]")),
        f"array<struct<{', '.join(f'`{key}`: string' for key in keys)}>>",
        {"allowSingleQuotes": "false"},
    )

    def extract_shares(record: Column) -> Column:
        texts = array(*(record[key] for key in keys))
        return transform(
            texts, lambda text: first_match(text, _PERCENTAGE, 1).cast("double")
        )

    def validate_shares(records: Column) -> Column:
        values = get(records, 0)
        is_complete = (size(records) == 1) & forall(
            values, lambda value: value.isNotNull()
        )
        return when(is_complete & (array_max(values) > 0), values)

    return evaluate_once(transform(parsed, extract_shares), validate_shares)
