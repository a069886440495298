-- Open businesses with the others of a shared category within five kilometres, by comparing all with all.
WITH b AS (
  SELECT business_id, stars, radians(latitude) AS lat, radians(longitude) AS lon,
         list_filter(list_transform(string_split(categories, ','), lambda x: trim(x)), lambda x: x <> '') AS items
  FROM businesses
  WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
), p AS (SELECT * FROM b WHERE len(items) > 0),
d AS (
  SELECT x.business_id, y.business_id AS other, x.stars AS own_stars, y.stars,
         2 * 6371 * asin(sqrt(pow(sin((x.lat - y.lat) / 2), 2) + cos(x.lat) * cos(y.lat) * pow(sin((x.lon - y.lon) / 2), 2))) AS km
  FROM p x JOIN p y ON x.business_id <> y.business_id AND list_has_any(x.items, y.items)
), r AS (
  SELECT business_id, count(*) AS rivals, arg_min(other, {'km': km, 'id': other}) AS nearest_id, min(km) AS nearest_km,
         avg(stars) AS rivals_avg_stars, count(*) FILTER (stars > own_stars) AS better_rated
  FROM d WHERE km <= 5 GROUP BY business_id
)
SELECT p.business_id, coalesce(rivals, 0), nearest_id, nearest_km, rivals_avg_stars, coalesce(better_rated, 0)
FROM p LEFT JOIN r USING (business_id)
