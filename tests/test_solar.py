"""Tests for solar calculator page parsing and solar geometry. All pages are synthetic."""

from itertools import product
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    to_pandas_df,
    reports,
    table,
    to_sorted_tuples,
    write_inputs,
)
from yieldcast.functions.html import span_contents
from yieldcast.operators import solar
from yieldcast.plans import cleaning
from yieldcast.session import create_small_dataframe

SPAN_TEXTS = ("32", "11:00:01", "6:30:00", "17:30:01", "+41.5", "1.33")
EXPECTED_VALUES = (39601, 23400, 63001, 41.5, 1.33)
SPAN_TEMPLATE = '<span class="CalculatorTextboxOutput">{}</span>'


def page(layout: str = SPAN_TEMPLATE, texts=SPAN_TEXTS) -> str:
    return "<body>" + "".join(layout.format(text) for text in texts) + "</body>"


def parse_and_collect(spark, pages: list[str | None]):
    rows = [{"fetch_id": fetch_id, "html": html} for fetch_id, html in enumerate(pages)]
    return (
        solar.parse_pages(table(spark, "solar_pages", rows))
        .orderBy("fetch_id")
        .collect()
    )


def test_parses_values_across_html_layouts(spark):
    layouts = [
        SPAN_TEMPLATE,
        "<span id=o class='wide CalculatorTextboxOutput x' title='a>b'>\n\t{} </span >",
        '<SPAN CLASS = "CalculatorTextboxOutput"><b>{}</b></SPAN>',
        SPAN_TEMPLATE.format("<span class='unit'>{}</span>"),
        f"<span>label {SPAN_TEMPLATE}</span>",
        '<span class="CalculatorTextboxOutputNote">0</span>' + SPAN_TEMPLATE,
        '<span data-class="CalculatorTextboxOutput">0</span>' + SPAN_TEMPLATE,
        '<div class="CalculatorTextboxOutput">0</div>' + SPAN_TEMPLATE,
        "<i>padding</i>" * 20_000 + SPAN_TEMPLATE,
    ]
    pages = [*map(page, layouts), page(texts=(*SPAN_TEXTS, "ignored"))]
    assert [row[3:] for row in parse_and_collect(spark, pages)] == [
        (*EXPECTED_VALUES, None)
    ] * len(pages)


def test_parses_deeply_nested_spans(spark):
    layouts = [
        SPAN_TEMPLATE.format("<span>" * n + "{}" + "</span>" * n) for n in (2, 5, 300)
    ]
    layouts += [
        SPAN_TEMPLATE.format("<span></span><span><span>{}</span></span>"),
        f"<span>unclosed {SPAN_TEMPLATE}",
    ]
    pages = [
        page(layout, texts)
        for layout in layouts
        for texts in (SPAN_TEXTS, (*SPAN_TEXTS, "9.9"))
    ]
    assert [row[3:] for row in parse_and_collect(spark, pages)] == [
        (*EXPECTED_VALUES, None)
    ] * len(pages)


def test_simple_pages_are_parsed_without_depth_tracking(spark):
    null_array = F.lit(None).cast("array<string>")
    with mock.patch.object(F, "flatten", return_value=null_array):
        parsed_rows = parse_and_collect(
            spark, [page(), page(SPAN_TEMPLATE.format("<span>{}</span>"))]
        )
    assert [row.reason for row in parsed_rows] == [None, "no_figures"]


def test_span_contents_match_with_and_without_depth_tracking(spark):
    fragments = [
        '<span class="x">1</span>',
        '<SPAN class="x"></span>',
        '<span class="xy">2</span>',
    ]
    fragments += ['<span class="x">', "<span>", "</span>", "<b title='", "3"]
    pages_df = create_small_dataframe(
        spark,
        [["".join(combo)] for combo in product(fragments, repeat=3)],
        "html string",
    )
    nested_html = F.concat(F.lit("<span><span></span></span>"), "html")
    parsed_rows = pages_df.select(
        span_contents("html", "x"), span_contents(nested_html, "x")
    ).collect()
    assert [row[0] for row in parsed_rows] == [row[1] for row in parsed_rows]


def test_non_nested_spans_are_parsed_without_depth_tracking(spark):
    layout = (
        "<SPAN id=o class='wide CalculatorTextboxOutput' hidden>\n<b>{}</b></span >"
    )
    with mock.patch.object(
        F, "flatten", return_value=F.lit(None).cast("array<string>")
    ):
        (parsed_row,) = parse_and_collect(spark, [page(layout)])
    assert parsed_row[3:] == (*EXPECTED_VALUES, None)


def test_attribute_parsing_matches_with_and_without_depth_tracking(spark):
    attributes = [
        "",
        " class='a x'",
        ' class="x"',
        ' class="xy"',
        " data-class='x'",
        " id=o",
        " b",
        '"',
    ]
    attributes += [
        """ t="a class='x' b\"""",
        ' t="a class="',
        " t='>'",
        " t='<span>'",
        " x y='z'",
    ]
    bodies = ["1</span>", '<b t="2">"></b></SPAN >', "3</span b>", "4"]
    layout = '<span{}{}>{}<span b class="x">5</span>'
    rows = [
        [layout.format(*combo)] for combo in product(attributes, attributes, bodies)
    ]
    pages_df = create_small_dataframe(spark, rows, "html string")
    nested_html = F.concat(F.lit("<span><span></span></span>"), "html")
    parsed_rows = pages_df.select(
        span_contents("html", "x"), span_contents(nested_html, "x")
    ).collect()
    assert [row[0] for row in parsed_rows] == [row[1] for row in parsed_rows]


def test_invalid_pages_report_failure_reason(spark):
    expected_reasons = {
        None: "no_figures",
        page(SPAN_TEMPLATE.lower()): "no_figures",
        page()[:-12]: "cut_short",
        page()[:-14] + "<b>x</b>" * 50_000: "cut_short",
        page(texts=(*SPAN_TEXTS[:5], "NaN")): "unreadable",
        page(texts=("32", "11:00", *SPAN_TEXTS[2:])): "unreadable",
    }
    assert [
        row.reason for row in parse_and_collect(spark, list(expected_reasons))
    ] == list(expected_reasons.values())


def test_latest_valid_page_is_used_and_missing_days_stay_pending(
    spark, tmp_path, out, store
):
    responses = [
        (0, page(texts=(*SPAN_TEXTS[:5], "9"))),
        (0, page()),
        (0, "error"),
        (1, None),
        (1, ""),
    ]
    pages = [
        {"fetch_id": fetch_id, "plant_id": 1, "obs_date": day(offset), "html": html}
        for fetch_id, (offset, html) in enumerate(responses)
    ]
    panel = reports({1: range(3)}, lat=lambda *_: 24.0, angle=lambda *_: float("inf"))
    inputs = write_inputs(tmp_path, solar_pages=pages, panel_train=panel, panel_test=[])

    assert to_sorted_tuples(cleaning.solar_page_extract(spark, inputs, out)) == [
        (1, day(0), *EXPECTED_VALUES)
    ]
    assert to_sorted_tuples(store.table("solar_bad_pages").read(), "fetch_id") == [
        (2,),
        (3,),
        (4,),
    ]
    pending_df = cleaning.solar_pending_requests(spark, inputs)
    assert to_sorted_tuples(
        pending_df, "day_no", "tilt_angle", "azimuth_angle", "n_failed"
    ) == [
        (2, 39, None, 2),
        (3, 39, None, 0),
    ]


def almanac_elevation(df: pd.DataFrame, seconds) -> np.ndarray:
    """Compute solar elevation at a local mean time using Astronomical Almanac approximations."""
    days_since_2000 = (pd.to_datetime(df.obs_date) - pd.Timestamp("2000-01-01")).dt.days
    days = days_since_2000 - 0.5 + seconds / 86_400 - df.lon / 360
    mean_longitude = np.radians(280.460 + 0.9856474 * days)
    anomaly = np.radians(357.528 + 0.9856003 * days)
    longitude = mean_longitude + np.radians(
        1.915 * np.sin(anomaly) + 0.020 * np.sin(2 * anomaly)
    )
    obliquity = np.radians(23.439 - 0.0000004 * days)
    lat = np.radians(df.lat)
    right_ascension = np.arctan2(
        np.cos(obliquity) * np.sin(longitude), np.cos(longitude)
    )
    declination = np.arcsin(np.sin(obliquity) * np.sin(longitude))
    hour_angle = (seconds / 43_200 - 1) * np.pi + mean_longitude - right_ascension
    cos_term = np.cos(lat) * np.cos(declination) * np.cos(hour_angle)
    return np.degrees(np.arcsin(np.sin(lat) * np.sin(declination) + cos_term))


def compute_geometry(spark, input_dir, observations) -> pd.DataFrame:
    panel = pd.DataFrame(observations, columns=["lat", "lon", "obs_date"]).reset_index(
        names="row_id"
    )
    inputs = write_inputs(
        input_dir, panel_train=panel.to_dict("records"), panel_test=[]
    )
    return to_pandas_df(cleaning.solar_geometry(spark, inputs), "row_id").join(
        panel[["lat", "lon"]]
    )


def test_geometry_matches_almanac(spark, tmp_path):
    days = map(day, range(0, 365, 13))
    geometry = compute_geometry(
        spark, tmp_path, product([-60, -23.4, 0, 24.1, 60], [-180, -0.35, 121], days)
    )

    np.testing.assert_allclose(
        geometry.zenith_angle, 90 - almanac_elevation(geometry, 43_200), atol=0.03
    )
    for crossing_time, direction in ((geometry.sun_rise, 1), (geometry.sun_set, -1)):
        assert (
            almanac_elevation(geometry, crossing_time - 90 * direction) < -0.833
        ).all()
        assert (
            almanac_elevation(geometry, crossing_time + 90 * direction) > -0.833
        ).all()
    assert (geometry.sun_light_hr == geometry.sun_set - geometry.sun_rise).all()
    high_sun = geometry[geometry.zenith_angle < 60]
    np.testing.assert_allclose(
        high_sun.air_mass_noon, 1 / np.cos(np.radians(high_sun.zenith_angle)), 0.003
    )


def test_geometry_handles_polar_and_invalid_coordinates(spark, tmp_path):
    positions = [(90, 0), (-80, 0), (91, 0), (0, 181), (np.nan, 0), (0, np.inf)]
    geometry = compute_geometry(
        spark, tmp_path, [(*position, day(171)) for position in positions]
    )
    assert geometry[list(solar.SOLAR_COLUMNS)].count(axis=1).tolist() == [
        2,
        1,
        0,
        0,
        0,
        0,
    ]
    assert geometry.zenith_angle[0] == pytest.approx(90 - 23.44, abs=0.02)
