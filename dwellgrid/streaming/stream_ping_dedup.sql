-- uses: valid_pings
SELECT DISTINCT imsi, ping_time, x, y FROM valid_pings
