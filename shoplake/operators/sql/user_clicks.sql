SELECT * FROM click_history WHERE userid IS NOT NULL AND event_timestamp IS NOT NULL
