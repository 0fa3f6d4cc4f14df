-- uses: payments_with_copy
SELECT s.store_id, forecast_day, coalesce(sum(amount), 0)::DECIMAL(18,2) AS revenue
FROM (SELECT store_id, DATE '2026-12-01' + unnest(range(28))::INT AS forecast_day FROM stores) s
LEFT JOIN payments_with_copy p ON p.store_id = s.store_id AND payment_date::DATE = forecast_day
GROUP BY ALL
