"""Reading period labels such as 'IV кв 2024', 'II кв. 2025', 'I пол 2025' or '03.2025'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetcat.functions.text import squeeze_spaces

# Roman numerals used for quarters and half-years in period labels.
ROMAN_NUMBERS = {"I": 1, "II": 2, "III": 3, "IV": 4}

# Label forms after normalisation: quarter 'IV кв 2024', half-year 'II пол 2025', month '03.2025'.
QUARTER_PATTERN = r"^(I|II|III|IV) кв ([0-9]{4})$"
HALF_YEAR_PATTERN = r"^(I|II) пол ([0-9]{4})$"
MONTH_PATTERN = r"^([0-9]{2})\.([0-9]{4})$"


def normalize_label(col: Column | str) -> Column:
    """Trim, make white-space runs one space, and read the abbreviation 'кв.' as 'кв'."""
    return F.replace(squeeze_spaces(col), F.lit("кв."), F.lit("кв"))


def _roman(text: Column) -> Column:
    mapping = F.create_map(*[x for k, v in ROMAN_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[text]


def quarter_of(label: Column) -> tuple[Column, Column]:
    """(year, quarter) of a normalised quarter label, nulls when the label is not a quarter."""
    m = label.rlike(QUARTER_PATTERN)
    year = F.when(m, F.regexp_extract(label, QUARTER_PATTERN, 2).cast("int"))
    quarter = F.when(m, _roman(F.regexp_extract(label, QUARTER_PATTERN, 1))).cast("int")
    return year, quarter


def parse_period(raw: Column | str) -> Column:
    """Struct(grain, year, number, period_start) of a raw period label; grain 'unknown' when unreadable."""
    label = normalize_label(raw)
    is_q = label.rlike(QUARTER_PATTERN)
    is_h = label.rlike(HALF_YEAR_PATTERN)
    month_no = F.regexp_extract(label, MONTH_PATTERN, 1).try_cast("int")
    is_m = label.rlike(MONTH_PATTERN) & month_no.between(1, 12)
    grain = (F.when(is_q, "quarter").when(is_h, "half_year").when(is_m, "month").otherwise("unknown"))
    year = (F.when(is_q, F.regexp_extract(label, QUARTER_PATTERN, 2))
            .when(is_h, F.regexp_extract(label, HALF_YEAR_PATTERN, 2))
            .when(is_m, F.regexp_extract(label, MONTH_PATTERN, 2))).cast("int")
    number = (F.when(is_q, _roman(F.regexp_extract(label, QUARTER_PATTERN, 1)))
              .when(is_h, _roman(F.regexp_extract(label, HALF_YEAR_PATTERN, 1)))
              .when(is_m, month_no)).cast("int")
    first_month = (F.when(is_q, (number - 1) * 3 + 1)
                   .when(is_h, (number - 1) * 6 + 1)
                   .when(is_m, number))
    start = F.when(grain != "unknown", F.make_date(year, first_month, F.lit(1)))
    return F.struct(grain.alias("grain"), year.alias("year"), number.alias("number"),
                    start.alias("period_start"))
