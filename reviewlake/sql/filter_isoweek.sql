SELECT * FROM reviews
WHERE {{review_day}} IS NOT NULL AND week({{review_day}}) = 48
