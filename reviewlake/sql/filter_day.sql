SELECT * FROM reviews
WHERE {{review_day}} = DATE '2024-11-29'
