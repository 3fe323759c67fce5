"""Review date parsing and date helpers that are independent of the session time zone."""

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    find_in_set,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    split,
    translate,
    when,
)

from shelfpulse.functions.columns import ColumnOrName, as_column, evaluate_once
from shelfpulse.functions.text import first_match

# Full month names in calendar order for the two supported page languages.
SPANISH_MONTHS = "enero,febrero,marzo,abril,mayo,junio,julio,agosto,septiembre,octubre,noviembre,diciembre"
ENGLISH_MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"

UNDATED = "undated"

_DAY = "(?<day>[0-9]{1,2})"
_YEAR = "(?<year>[0-9]{4})"

# Date patterns in priority order, mapped to their month names.
_DATE_FORMATS = {
    rf"(?iU){_DAY}\s+de\s+(?<month>\w+)\s+de\s+{_YEAR}": SPANISH_MONTHS,
    rf"(?U)(?<!\w)(?<month>\w+)\s+{_DAY},?\s+{_YEAR}": ENGLISH_MONTHS,
    rf"(?<month>[0-9]{{1,2}})/{_DAY}/{_YEAR}": None,
}


def stated_date(text: ColumnOrName) -> Column:
    """The date in `4 de enero de 2026`, `January 4, 2026` or `01/04/2026` as `year-month-day`.

    It may name no real day. Null if no form applies; a form whose month name is unknown leaves the
    text to the next one.
    """
    return coalesce(*(_parse_date_format(text, *fmt) for fmt in _DATE_FORMATS.items()))


def to_calendar_date(date_text: ColumnOrName) -> Column:
    """Cast a `stated_date` result to a date; null if invalid (31 February, month 13, year 0)."""
    date_text = as_column(date_text)
    return when(~date_text.startswith("0000"), date_text.try_cast("date"))


def timestamp_literal(moment: datetime) -> Column:
    return lit(moment.isoformat(" ")).cast("timestamp_ntz")


def month_label(moment: ColumnOrName) -> Column:
    """Return the `YYYY-MM` partition value, or `undated` for a null timestamp."""
    return coalesce(
        date_format(as_column(moment).cast("date"), "yyyy-MM"), lit(UNDATED)
    )


def hour_start(moment: ColumnOrName) -> Column:
    midnight = as_column(moment).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment))


def _parse_date_format(
    text: ColumnOrName, pattern: str, month_names: str | None
) -> Column:
    reordered = regexp_replace(
        first_match(text, pattern), pattern, "${year}-${month}-${day}"
    )
    if month_names is None:
        return reordered

    def replace_month_name(parts: Column) -> Column:
        name = translate(parts[1], ascii_uppercase, ascii_lowercase)
        month = find_in_set(name, lit(month_names))
        return when(month > 0, concat_ws("-", parts[0], month, parts[2]))

    return evaluate_once(split(reordered, "-"), replace_month_name)
