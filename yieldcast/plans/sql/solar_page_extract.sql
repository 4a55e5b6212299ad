WITH spans AS (
    SELECT fetch_id, plant_id, obs_date, list_transform(
        regexp_extract_all(html, '(?s)<span\s(?:[^>]*\s)?class\s*=\s*["''](?:[^"'']*\s)?'
            || 'CalculatorTextboxOutput(?:\s[^"'']*)?["''][^>]*>(.*?)</span>', 1),
        lambda span: regexp_replace(regexp_replace(span, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')
    ) AS texts
    FROM solar_pages
), good AS (
    SELECT *, list_transform(texts[2:4], lambda clock: list_dot_product(
        try_cast(string_split(clock, ':') AS DOUBLE[]), [3600, 60, 1])::BIGINT) AS seconds
    FROM spans
    WHERE regexp_full_match(array_to_string(texts[2:6], '|') || '|',
        '([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\|){3}([+-]?[0-9]+(\.[0-9]+)?\|){2}')
)
SELECT plant_id, obs_date, seconds[1] AS sun_light_hr, seconds[2] AS sun_rise, seconds[3] AS sun_set,
       texts[5]::DOUBLE AS zenith_angle, texts[6]::DOUBLE AS air_mass_noon
FROM good
QUALIFY row_number() OVER (PARTITION BY plant_id, obs_date ORDER BY fetch_id DESC) = 1
