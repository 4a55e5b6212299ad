"""Tests for joining large panels to their sources, co-partitioned by day."""

import re

import pytest

from tests.support import assert_same_rows, day, reports, to_sorted_tuples, write_inputs
from yieldcast.operators import merge, solar, weather
from yieldcast.plans import preparation
from yieldcast.session import create_small_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_day_partitioned_merge_shuffles_each_table_once_and_matches_keyed_joins(
    spark, capsys
):
    dates = [None, day(-30_000), *map(day, range(5))]
    station_schema = ", ".join(f"{kind}_station string" for kind in merge.SUFFIXES)
    plants = [
        (1, "a", "b", "a"),
        (1, "a", "b", "a"),
        (2, None, "a", "c"),
        (None, "b", "b", "b"),
    ]
    rows = [(date, *plant) for date in dates for plant in plants]
    panel_df = create_small_dataframe(
        spark, rows, f"obs_date date, plant_id long, {station_schema}"
    )

    def make_source(key_schema: str, join_keys: list):
        rows = [
            (key, date, f"{key} {date}") for key in join_keys for date in dates[:-1]
        ]
        return create_small_dataframe(
            spark, rows, f"{key_schema}, obs_date date, reading string"
        )

    station_sources = [
        make_source("station string", ["a", "b", None]) for _ in merge.SUFFIXES
    ]
    sources = merge.Sources(
        *station_sources, make_source("plant_id long", [1, 3, None])
    )
    by_day_df, by_key_df = (
        merge.merge_sources(panel_df, sources, n_partitions)
        for n_partitions in (3, None)
    )
    by_day_df.explain()

    assert capsys.readouterr().out.count("Exchange") == 5
    assert by_day_df.schema == by_key_df.schema
    assert to_sorted_tuples(by_day_df) == to_sorted_tuples(by_key_df)


@pytest.mark.parametrize(
    ("n_rows", "n_days", "is_dealt"),
    [(9000, 900, True), (9000, 2, False), (90, 90, False)],
)
def test_only_large_panels_with_many_days_are_partitioned_by_day(
    spark, monkeypatch, n_rows, n_days, is_dealt
):
    monkeypatch.setattr(merge, "ROWS_PER_PART", 500)
    panel_df = spark.range(n_rows).selectExpr(
        f"date_from_unix_date(id % {n_days}) AS obs_date"
    )
    n_partitions = merge.choose_day_partition_count(panel_df)
    assert n_partitions >= 18 if is_dealt else n_partitions is None


@pytest.fixture
def revised_inputs(tmp_path) -> str:
    """Write eight days of synthetic inputs with two versions of each source record."""
    versions = list(
        enumerate(
            ((day(offset), 10 * offset + k) for k in (1, 2) for offset in range(8)), 3
        )
    )
    stations = {f"{kind}_station": "a" for kind in merge.SUFFIXES}
    irrad_lines = {2: ["Date", *weather.IRRAD_MEASURES]} | {
        line_no: [f"{date:%Y/%m/%d}", *[str(value)] * len(weather.IRRAD_MEASURES)]
        for line_no, (date, value) in versions
    }

    def make_page(*values: object) -> str:
        return "".join(
            f'<span class="{solar.OUTPUT_CLASS}">{text}</span>' for text in values
        )

    pages = [
        (fetch_id, date, make_page(1, *["1:2:3"] * 3, value, 1))
        for fetch_id, (date, value) in versions
    ]
    pages += [(98, day(0), make_page("cut short")), (99, None, pages[0][2])]
    return write_inputs(
        tmp_path,
        panel_train=reports({1: range(6), 2: range(6)}),
        panel_test=reports({1: range(6, 9)}),
        plants=[{"plant_id": 1, "cluster_name": "S", **stations}],
        temp_weather=[
            {
                "file_name": "a.csv",
                "line_no": line_no,
                "sta_name": "a",
                "temp_avg": str(value),
            }
            | {"obs_month": f"{date:%Y-%m}", "obs_time": str(date.day)}
            for line_no, (date, value) in versions
        ],
        irrad_weather_lines=[
            {"file_name": "a.csv", "line_no": line_no, "line_text": ",".join(fields)}
            for line_no, fields in irrad_lines.items()
        ],
        air_readings=[
            {"station": "a", "file_name": "2021-01.csv", "item_name": "CO"}
            | {"reading_time": f"{date} {hour:02d}:00:00", "reading": str(value)}
            for hour, (date, value) in versions * 2
        ],
        air_wide=[],
        solar_pages=[
            {"fetch_id": fetch_id, "plant_id": 1, "obs_date": date, "html": html}
            for fetch_id, date, html in pages
        ],
    )


def test_source_cleaning_reuses_merge_partitioning(
    spark, revised_inputs, monkeypatch, capsys
):
    by_key_df = preparation.merge_sources(spark, revised_inputs)
    monkeypatch.setattr(merge, "ROWS_PER_PART", 5)
    by_day_df = preparation.merge_sources(spark, revised_inputs)
    by_day_df.explain()
    plan = capsys.readouterr().out

    assert not re.findall(
        r"Exchange hashpartitioning\(\w+#\w+, obs_date#\d+, \d+\)", plan
    )
    assert plan.count("Exchange shufflepartitionidpassthrough") == 5
    merged = by_day_df.toArrow()
    assert_same_rows(merged, by_key_df)
    matched = merged.sort_by(
        [("plant_id", "ascending"), ("obs_date", "ascending")]
    ).slice(0, 8)
    for name in ("temp_avg_t", "irradiance_i", "zenith_angle"):
        assert matched[name].to_pylist() == [10 * offset + 2 for offset in range(8)]
    assert matched["co_median"].to_pylist() == [
        10 * offset + 1.5 for offset in range(8)
    ]
