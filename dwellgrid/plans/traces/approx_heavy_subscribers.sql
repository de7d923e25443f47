-- uses: valid_pings
SELECT date, imsi, count(*) AS estimated_pings,
       (sum(count(*)) OVER (PARTITION BY date))::BIGINT AS day_pings
FROM valid_pings
GROUP BY date, imsi
QUALIFY 500 * estimated_pings >= day_pings
