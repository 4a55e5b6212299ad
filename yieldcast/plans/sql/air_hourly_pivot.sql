SELECT station, reading_ts, reading_ts::DATE AS obs_date, hour(reading_ts)::INT AS obs_hour,
       max(value) FILTER (item_name = 'CO') AS co,
       max(value) FILTER (item_name = 'NO2') AS no2,
       max(value) FILTER (item_name = 'O3') AS o3,
       max(value) FILTER (item_name = 'PM10') AS pm10,
       max(value) FILTER (item_name = 'PM2.5') AS pm25,
       max(value) FILTER (item_name = 'SO2') AS so2
FROM {air_cell_values} GROUP BY ALL
