SELECT * FROM silver WHERE snapshot_time = (SELECT max(snapshot_time) FROM silver)
