"""Column expressions shared by the jobs. All are built-in Spark expressions.

Invalid input gives NULL (``try_*`` functions), never an error, so the jobs run the
same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewatch import config

# Accented letters of Spanish text and their plain forms, in matching order.
ACCENTED = "áéíóúàèìòùäëïöüâêîôûñÁÉÍÓÚÀÈÌÒÙÄËÏÖÜÂÊÎÔÛÑ"
PLAIN = "aeiouaeiouaeiouaeiounAEIOUAEIOUAEIOUAEIOUN"

# UTF-8 text read as Latin-1 (mis-decoded), and the letter it stands for.
MISDECODED = (
    ("Ã¡", "á"), ("Ã©", "é"), ("Ã­", "í"), ("Ã³", "ó"), ("Ãº", "ú"),
    ("Ã±", "ñ"), ("Ã\u0081", "Á"), ("Ã‰", "É"), ("Ã“", "Ó"), ("Ãš", "Ú"), ("Ã‘", "Ñ"),
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c) -> Column:
    """Replace accented letters with their plain forms; case is kept."""
    return F.translate(col_of(c), ACCENTED, PLAIN)


def repair_misdecoded(c) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 ('RegiÃ³n' -> 'Región')."""
    out = col_of(c)
    for bad, good in MISDECODED:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def fold_text(c) -> Column:
    """Matching key for labels typed by hand: trimmed, lower case, no accents."""
    return F.lower(strip_accents(F.trim(col_of(c))))


def monday(c) -> Column:
    """Monday of the date's Monday-to-Sunday week."""
    return F.trunc(col_of(c), "week")


def month_start(c) -> Column:
    return F.trunc(col_of(c), "month")


def sunday_ending_week(c) -> Column:
    """Sunday that ends the date's Monday-to-Sunday week."""
    return F.date_add(monday(c), 6)


def product_id_from_text(c) -> Column:
    """Integer between the first '(' and the first ')' after it; NULL otherwise.

    'Paper (123) A4 (75 g)' gives 123 and 'Paper' gives NULL. Text that is not only
    digits, or does not fit 64 bits, gives NULL.
    """
    inner = F.trim(F.regexp_extract(col_of(c), r"^[^(]*\(([^)]*)\)", 1))
    return F.when(inner.rlike(r"^[0-9]+$"), inner.try_cast("bigint"))


def plain_number(c) -> Column:
    """Number written with '.' as decimal mark ('12345.0', '12.34')."""
    return F.trim(col_of(c)).try_cast("double")


def local_number(c) -> Column:
    """Number written with '.' thousands and ',' decimals, maybe with '$'.

    '1.234,5' gives 1234.5 and '$21.500' gives 21500.
    """
    text = F.regexp_replace(F.trim(col_of(c)), r"[$\s]", "")
    text = F.replace(text, F.lit("."), F.lit(""))
    text = F.replace(text, F.lit(","), F.lit("."))
    return F.when(text != "", text.try_cast("double"))


# Date layouts found in supplier statements, tried in this order.
STATEMENT_DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "d/M/yyyy", "dd-MM-yyyy")


def parse_date_text(c, formats=STATEMENT_DATE_FORMATS) -> Column:
    """First layout that gives a valid date; a trailing time of day is ignored."""
    text = F.regexp_extract(F.trim(col_of(c)), r"^([^\sT]+)", 1)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def dotted_tax_id(c) -> Column:
    """Tax id as 'NN.NNN.NNN' from its first eight digits, without check digit.

    Digits are taken before any '-', with dots removed; fewer than eight gives NULL.
    """
    digits = F.regexp_replace(F.split_part(col_of(c), F.lit("-"), F.lit(1)), r"[^0-9]", "")
    return F.when(
        F.length(digits) >= 8,
        F.concat_ws(".", F.substring(digits, 1, 2), F.substring(digits, 3, 3),
                    F.substring(digits, 6, 3)),
    )


def event_timestamp(date_col, time_col) -> Column:
    """Date at a 'HH:mm:ss' time of day, midnight when the time is NULL."""
    text = F.concat_ws(" ", F.date_format(col_of(date_col), "yyyy-MM-dd"),
                       F.coalesce(col_of(time_col), F.lit(config.MIDNIGHT)))
    # Straight to a timestamp without zone: by way of the session's zone, midnights that a
    # clock change skips would move.
    return text.try_cast("timestamp_ntz")


def time_or_midnight(c) -> Column:
    return F.coalesce(col_of(c), F.lit(config.MIDNIGHT))


def wmean_parts(rate, weight):
    """Numerator and denominator of a weighted mean that drops null rates."""
    r, w = col_of(rate), col_of(weight)
    return F.sum(r * w), F.sum(F.when(r.isNotNull(), w))


def wmean(rate, weight) -> Column:
    """sum(rate * weight) / sum(weight over rows with a rate); NULL when empty or 0."""
    num, den = wmean_parts(rate, weight)
    return F.try_divide(num, den)


def display_number(c, decimals: int = 1) -> Column:
    """Number rounded half-even, with '.' thousands and ',' decimals ('1.234,5').

    Adding 0.0 turns a negative zero into zero, so tiny losses print as '0,0'.
    """
    rounded = F.bround(col_of(c), decimals) + F.lit(0.0)
    return F.translate(F.format_number(rounded, decimals), ",.", ".,")


def money_millions_text(c) -> Column:
    """Money in millions: '$1.234,5'."""
    return F.when(col_of(c).isNotNull(),
                  F.concat(F.lit("$"), display_number(col_of(c) / F.lit(1e6), 1)))


def percent_text(c) -> Column:
    """Ratio as a percentage: '12,3%'."""
    return F.when(col_of(c).isNotNull(),
                  F.concat(display_number(col_of(c) * F.lit(100.0), 1), F.lit("%")))
