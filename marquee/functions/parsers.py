"""Column expressions that turn landed text into typed values.

Every parser is a built-in Spark expression (no Python UDF), so it runs inside
whole-stage code generation on the executors.  Null, the unknown-value sentinel
and anything unparseable all give null; nothing here can fail a job, even under
ANSI mode, because every cast is a ``try_cast`` guarded by a full-match pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The details service writes this text for an unknown value.
UNKNOWN = "N/A"

# A plain decimal number: optional sign, digits with an optional point and fraction.
_DECIMAL_RE = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$"
# An optionally signed run of digits, surrounding white space allowed.
_INTEGER_RE = r"^\s*([+-]?\d+)\s*$"
# The English month abbreviations the details service writes in release dates.
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_RELEASED_RE = rf"^\d{{2}} ({_MONTHS}) \d{{4}}$"
_ISO_DAY_RE = r"^\d{4}-\d{2}-\d{2}$"

RATING_TYPE = "decimal(18,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c, sentinel: str = UNKNOWN) -> Column:
    """Exact ``sentinel`` becomes null; every other text is unchanged."""
    return F.nullif(_col(c), F.lit(sentinel))


def _integer_text(c: Column, to_type: str) -> Column:
    """An optionally signed integer (white space around allowed) cast to ``to_type``."""
    digits = F.regexp_extract(c, _INTEGER_RE, 1)
    return F.when(c.rlike(_INTEGER_RE), digits.try_cast(to_type))


def parse_rating(c) -> Column:
    """A plain decimal number as ``decimal(18,6)``, rounded half away from zero.

    ``nan``, ``inf``, fractions such as ``7.5/10`` and ``N/A`` give null.
    """
    c = _col(c)
    number = F.regexp_extract(c, _DECIMAL_RE, 1)
    return F.when(c.rlike(_DECIMAL_RE), number.try_cast(RATING_TYPE))


def parse_votes(c) -> Column:
    """A count with thousands separators (``1,234,567``) as a 64-bit integer."""
    return _integer_text(F.regexp_replace(_col(c), ",", ""), "bigint")


def parse_runtime(c) -> Column:
    """The first white-space-separated token, when it is a 32-bit integer.

    ``142 min`` gives 142 and ``1 h 30 min`` gives 1; ``90min`` gives null.
    """
    first = F.regexp_extract(_col(c), r"^\s*(\S+)", 1)
    return _integer_text(first, "int")


def parse_box_office(c) -> Column:
    """A dollar amount with every ``$`` and ``,`` removed, as a 64-bit integer.

    Other currencies and amounts with cents give null; large amounts never wrap.
    """
    return _integer_text(F.regexp_replace(_col(c), r"[$,]", ""), "bigint")


def parse_year(c) -> Column:
    """A year as a 32-bit integer; ranges such as ``2019–2021`` give null."""
    return _integer_text(_col(c), "int")


def utc_midnight(day: Column) -> Column:
    """The instant of midnight UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def parse_release_date(c) -> Column:
    """Text written exactly ``yyyy-MM-dd`` and forming a real date, at midnight UTC."""
    c = _col(c)
    day = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.rlike(_ISO_DAY_RE), utc_midnight(day))


def parse_released(c) -> Column:
    """Text written like ``05 May 2020`` (two-digit day), at midnight UTC."""
    c = _col(c)
    day = F.try_to_date(c, "dd MMM yyyy")
    return F.when(c.rlike(_RELEASED_RE), utc_midnight(day))


def iso_date_text(c) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, with no fraction or offset.

    The text is built from the instant's UTC calendar fields, so the session
    time zone never changes it.
    """
    micros = F.unix_micros(_col(c))
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    second_of_day = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("int")
    clock = [F.lpad(x.cast("int").cast("string"), 2, "0")
             for x in (second_of_day / 3600, second_of_day % 3600 / 60, second_of_day % 60)]
    return F.concat(day.cast("string"), F.lit("T"), clock[0], F.lit(":"), clock[1], F.lit(":"), clock[2])


def label_fallback(title, name) -> Column:
    """``title``, or ``name`` when the title is null or exactly empty."""
    title, name = _col(title), _col(name)
    return F.when(title.isNull() | (title == F.lit("")), name).otherwise(title)


def int32_elements(c) -> Column:
    """Each array element as a 32-bit integer; out-of-range elements become null."""
    return F.transform(_col(c), lambda x: x.try_cast("int"))


def document_id(c) -> Column:
    """A film id as plain decimal text (the serving document id)."""
    return _col(c).cast("string")
