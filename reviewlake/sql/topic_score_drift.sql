WITH per_run AS (
  SELECT market, id, topic_table, label, scored_at, max(score) AS score
  FROM topic_scores WHERE id IS NOT NULL AND score IS NOT NULL
  GROUP BY market, id, topic_table, label, scored_at
),
pairs AS (
  SELECT topic_table, label,
         lag(scored_at) OVER w AS prev_run, scored_at AS run,
         lag(score) OVER w AS prev_score, score
  FROM per_run
  WINDOW w AS (PARTITION BY market, id, topic_table, label ORDER BY scored_at)
)
SELECT topic_table, label, prev_run, run, CAST(count(*) AS BIGINT) AS pairs,
       avg(prev_score) AS mean_prev_score, avg(score) AS mean_score,
       avg(abs(score - prev_score)) AS mean_abs_change
FROM pairs WHERE prev_run IS NOT NULL
GROUP BY topic_table, label, prev_run, run
