SELECT * FROM weekly ORDER BY date_week
