SELECT comment_id, dt, CASE WHEN accord > 0 THEN (fast + accord + quality + attitude) / 4 ELSE (fast + quality + attitude) / 3 END AS composite
FROM order_review
