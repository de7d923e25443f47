-- uses: subscriber_location
WITH across AS (
    SELECT cx, cy, round(cx / 250)::BIGINT + unnest(range(-4, 5)) AS node_x FROM subscriber_location
), nodes AS (
    SELECT *, round(cy / 250)::BIGINT + unnest(range(-4, 5)) AS node_y FROM across
), measured AS (
    SELECT *, sqrt((cx - 250 * node_x) ** 2 + (cy - 250 * node_y) ** 2) AS d FROM nodes
)
SELECT node_x, node_y, count(*) AS n_locations,
       sum(3 / (pi() * 0.75 ** 2) * (1 - (d / 750) ** 2) ** 2) AS density
FROM measured
WHERE d < 750
GROUP BY ALL
