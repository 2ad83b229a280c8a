-- uses: fct_event_hourly
SELECT * FROM fct_event_hourly
