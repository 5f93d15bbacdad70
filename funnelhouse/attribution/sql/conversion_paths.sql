-- uses: visitor_journeys
SELECT array_to_string(channels, ' > ') AS path, count(*) AS visitors, count(*) FILTER (converted) AS converters,
       converters / visitors AS conv_rate
FROM visitor_journeys
GROUP BY 1
HAVING converters > 0
