SELECT * FROM silver WHERE velocity > 0 AND baro_altitude >= 0
