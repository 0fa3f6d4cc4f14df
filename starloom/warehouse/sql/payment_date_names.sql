SELECT payment_id, dayname(payment_date) AS day_of_week, monthname(payment_date) AS month_name FROM payments
