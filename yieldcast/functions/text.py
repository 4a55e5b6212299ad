"""SQL expressions for strict string parsing. Values that do not match the format become null.

A plain cast is too lenient for sensor exports: it accepts ``NaN``, ``1e3``, ``12d`` and dates with
trailing text.
"""

from __future__ import annotations

DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
YEAR_PATTERN = "(?!0000)[0-9]{4}"


def matches(text: str, pattern: str) -> str:
    """Check that ``text`` fully matches ``pattern``. Unlike ``$``, a trailing newline counts."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def is_plain_decimal(text: str) -> str:
    """Check that ``text`` is digits with an optional sign, fraction and surrounding spaces."""
    return matches(text, f" *+{DECIMAL_PATTERN} *+")


def plain_decimal(text: str) -> str:
    """Parse a plain decimal as a double, or return null if it has too many integer digits."""
    in_range = matches(text, f" *+(?![+-]?0*+[0-9]{{309}}){DECIMAL_PATTERN} *+")
    return f"IF({in_range}, try_cast({text} AS DOUBLE), NULL)"


def exact_date(text: str, separator: str = "-") -> str:
    """Parse a valid ``yyyy-MM-dd`` date whose fields are delimited by ``separator``."""
    matches_format = matches(
        text, separator.join([YEAR_PATTERN, "[0-9]{2}", "[0-9]{2}"])
    )
    return f"IF({matches_format}, try_cast(replace({text}, '{separator}', '-') AS DATE), NULL)"


def parse_date_parts(month: str, day: str) -> str:
    """Parse a date from a ``yyyy-MM`` month and a one- or two-digit day."""
    matches_format = (
        f"{matches(month, YEAR_PATTERN + '-[0-9]{2}')} AND {matches(day, '[0-9]{1,2}')}"
    )
    return f"IF({matches_format}, try_cast(concat({month}, '-', {day}) AS DATE), NULL)"


def exact_timestamp(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp without a time zone."""
    matches_format = matches(
        text, YEAR_PATTERN + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    )
    return f"IF({matches_format}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def exact_hour(text: str) -> str:
    """Parse a two-digit hour of the day (00-23)."""
    return f"IF({matches(text, '[01][0-9]|2[0-3]')}, try_cast({text} AS INT), NULL)"


def clock_seconds(text: str) -> str:
    """Convert an ``h:m:s`` string with one or two digits per field to total seconds."""
    hours = f"substring_index({text}, ':', 1)"
    minutes = f"substring_index(substring_index({text}, ':', 2), ':', -1)"
    seconds = f"substring_index({text}, ':', -1)"
    total = " + ".join(
        f"{multiplier} * try_cast({part} AS BIGINT)"
        for multiplier, part in ((3600, hours), (60, minutes), (1, seconds))
    )
    return f"IF({matches(text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')}, {total}, NULL)"


def format_decimal(value: str) -> str:
    """Format a double as the shortest decimal string with a fractional part and no exponent.

    A plain cast switches to scientific notation below 0.001, which affects longitudes near zero.
    """
    text = f"string(abs({value}))"
    digits = (
        f"trim(TRAILING '0' FROM replace(substring_index({text}, 'E', 1), '.', ''))"
    )
    exponent = f"try_cast(substring_index({text}, 'E', -1) AS INT)"
    padded = f"rpad({digits}, greatest(length({digits}), {exponent} + 2), '0')"
    return f"""concat(IF({value} < 0, '-', ''), CASE
        WHEN {value} = 0 OR abs({value}) >= 1e-3D AND abs({value}) < 1e7D THEN {text}
        WHEN abs({value}) < 1 THEN concat('0.', repeat('0', -{exponent} - 1), {digits})
        ELSE overlay({padded} PLACING '.' FROM {exponent} + 2 FOR 0) END)"""


def location_key(lat: str = "lat", lon: str = "lon") -> str:
    """Build a location key such as ``24.0--0.35``; null if either coordinate is null."""
    return f"concat({format_decimal(lat)}, '-', {format_decimal(lon)})"
