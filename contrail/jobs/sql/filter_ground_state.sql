SELECT * FROM silver WHERE on_ground = false
