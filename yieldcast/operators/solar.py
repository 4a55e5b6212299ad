"""Day length, sunrise, sunset, noon zenith and air mass, parsed from stored pages or computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.html import span_contents, visible_text
from yieldcast.functions.text import clock_seconds, plain_decimal
from yieldcast.operators.keyed import with_pushdown_barrier, keys_with_day_part
from yieldcast.sources.schemas import PLANT_DAY

OUTPUT_CLASS = "CalculatorTextboxOutput"

# A calculator page shows the day number followed by these fields, in this order.
PAGE_FIELD_PARSERS = {
    "sun_light_hr": clock_seconds,
    "sun_rise": clock_seconds,
    "sun_set": clock_seconds,
    "zenith_angle": plain_decimal,
    "air_mass_noon": plain_decimal,
}
SOLAR_COLUMNS = tuple(PAGE_FIELD_PARSERS)

# The sun's centre lies this many degrees below the horizon when its upper rim appears.
HORIZON_DIP = 0.833


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's solar fields. ``reason`` holds the parse error, or null if valid."""
    keys = ["fetch_id", *PLANT_DAY]
    spans = F.explode(F.array(span_contents("html", OUTPUT_CLASS))).alias("spans")
    raw_fields = pages.select(*keys, spans).selectExpr(
        *keys,
        "coalesce(array_size(spans), 0) AS n_spans",
        *(
            f"{visible_text(f'get(spans, {i})')} AS {name}"
            for i, name in enumerate(SOLAR_COLUMNS, 1)
        ),
    )
    parse_exprs = [
        f"{parse(name)} AS {name}" for name, parse in PAGE_FIELD_PARSERS.items()
    ]
    any_missing = " OR ".join(f"{name} IS NULL" for name in SOLAR_COLUMNS)
    return with_pushdown_barrier(
        raw_fields, [*keys, "n_spans"], *parse_exprs
    ).selectExpr(
        *keys,
        *SOLAR_COLUMNS,
        f"""CASE WHEN n_spans = 0 THEN 'no_figures'
                 WHEN n_spans <= {len(SOLAR_COLUMNS)} THEN 'cut_short'
                 WHEN {any_missing} THEN 'unreadable' END AS reason""",
    )


def build_solar_table(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per plant-day, taken from its latest valid page."""
    latest = [F.max_by(name, "fetch_id").alias(name) for name in SOLAR_COLUMNS]
    return (
        parsed_pages.where("reason IS NULL")
        .groupBy(*keys_with_day_part(PLANT_DAY, parsed_pages))
        .agg(*latest)
    )


def find_invalid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages that failed to parse and are excluded by ``build_solar_table``."""
    return parsed_pages.where("reason IS NOT NULL").drop(*SOLAR_COLUMNS)


def find_pending_requests(panel: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Return the panel rows that have no valid page, with their calculator request parameters."""
    page_counts = parsed_pages.groupBy(*PLANT_DAY).agg(
        F.count("*").alias("n_pages"), F.count("reason").alias("n_bad")
    )
    pending = panel.join(page_counts, list(PLANT_DAY), "left").where(
        "n_pages <=> n_bad"
    )
    return pending.selectExpr(
        *panel.columns,
        "year(obs_date) AS year_no",
        "month(obs_date) AS month_no",
        "day(obs_date) AS day_no",
        "lat + 15 AS tilt_angle",
        "angle + 180 AS azimuth_angle",
        "coalesce(n_bad, 0L) AS n_failed",
    )


def with_solar_geometry(panel: DataFrame) -> DataFrame:
    """Add the five solar columns, computed from ``lat``, ``lon`` and ``obs_date``.

    The sun's position at noon, local mean time, uses the PSA algorithm (Blanco-Muriel et al., Solar
    Energy 70, 2001), and air mass follows Kasten and Young (Applied Optics 28, 1989). Sunrise and
    sunset are in seconds after local mean midnight, and are null during polar day and night.
    """
    steps = [
        {
            "_hour": "IF(abs(lat) <= 90 AND abs(lon) <= 180, 12 - lon / 15, NULL)",
            "_phi": "radians(lat)",
        },
        {"_days": "datediff(obs_date, DATE '2000-01-01') + (_hour - 12) / 24"},
        {
            "_node": "2.1429D - 0.0010394594D * _days",
            "_anomaly": "6.2400600D + 0.0172019699D * _days",
        },
        {
            "_longitude": """4.8950630D + 0.017202791698D * _days + 0.03341607D * sin(_anomaly)
                + 0.00034894D * sin(2 * _anomaly) - 0.0001134D - 0.0000203D * sin(_node)""",
            "_obliquity": "0.4090928D - 6.2140e-9D * _days + 0.0000396D * cos(_node)",
        },
        {
            "_sin_declination": "sin(_obliquity) * sin(_longitude)",
            "_ascension": "atan2(cos(_obliquity) * sin(_longitude), cos(_longitude))",
            "_sidereal": "radians((6.6974243242D + 0.0657098283D * _days + _hour) * 15 + lon)",
        },
        {
            "_hour_angle": "pmod(_sidereal - _ascension + pi(), 2 * pi()) - pi()",
            "_level": "sin(_phi) * _sin_declination",
            "_swing": "cos(_phi) * sqrt(1 - _sin_declination * _sin_declination)",
        },
        {"_cos_zenith": "_level + _swing * cos(_hour_angle)"},
        {
            "_zenith": "acos(IF(abs(_cos_zenith) > 1, sign(_cos_zenith), _cos_zenith))",
            "_cos_half_day": f"try_divide(sin(radians(-{HORIZON_DIP}D)) - _level, _swing)",
        },
        {
            "zenith_angle": "degrees(_zenith + 6371.01D / 149597890 * sin(_zenith))",
            "_half_day": "IF(abs(_cos_half_day) <= 1, acos(_cos_half_day), NULL)",
        },
        {
            "sun_rise": "bigint(rint(43200 * (1 - (_hour_angle + _half_day) / pi())))",
            "sun_set": "bigint(rint(43200 * (1 - (_hour_angle - _half_day) / pi())))",
            "air_mass_noon": """IF(zenith_angle < 90, 1 / (cos(radians(zenith_angle))
                + 0.50572D * pow(96.07995D - zenith_angle, -1.6364D)), NULL)""",
        },
        {"sun_light_hr": "sun_set - sun_rise"},
    ]
    df = panel
    for step in steps:
        df = df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in step.items()))
    return df.select(*panel.columns, *SOLAR_COLUMNS)
