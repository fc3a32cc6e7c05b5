-- Each gain at every tick whose five-minute window holds it.
SELECT * FROM {{ten_minute_windows}} WHERE in_five_minutes AND gain IS NOT NULL
