SELECT (last_update::DATE - payment_date::DATE - (last_update::TIME < payment_date::TIME)::INT)::INT AS delay_days,
       count(*) AS payment_count, sum(amount)::DECIMAL(18,2) AS revenue,
       count(*) FILTER (date_trunc('month', last_update) > payment_date) AS crossed_month,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS share_arrived
FROM payments
GROUP BY delay_days
