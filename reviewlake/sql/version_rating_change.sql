WITH valid AS (
  SELECT * FROM reviews
  WHERE product IS NOT NULL AND stars IS NOT NULL AND regexp_full_match(version, '[0-9]+(\.[0-9]+)*')
),
per AS (
  SELECT product, version, CAST(count(*) AS BIGINT) AS rows, avg(stars) AS avg_stars,
         list_transform(string_split(version, '.'),
                        lambda p: {'len': length(ltrim(p, '0')), 'digits': ltrim(p, '0')}) AS k
  FROM valid GROUP BY product, version
)
SELECT product, version, rows, avg_stars,
       lag(version) OVER w AS prev_version,
       avg_stars - lag(avg_stars) OVER w AS delta
FROM per
WINDOW w AS (PARTITION BY product ORDER BY k, version)
