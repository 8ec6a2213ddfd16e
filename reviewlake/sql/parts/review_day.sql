CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
          THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS DATE)
