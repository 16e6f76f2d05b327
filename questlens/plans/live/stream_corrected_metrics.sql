SELECT * FROM live_minutes
