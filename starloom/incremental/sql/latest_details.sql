SELECT * FROM customer_changes
WHERE op <> 'D'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
