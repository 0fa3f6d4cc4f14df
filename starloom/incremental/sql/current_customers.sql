-- uses: latest_edits
SELECT customer_id, first_name, last_name, coalesce(email, '') AS email,
       CASE WHEN active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status, address_id,
       change_id AS last_change_id,
       (SELECT count(DISTINCT change_id) FROM customer_changes c WHERE c.customer_id = kept.customer_id) AS change_count
FROM (SELECT * FROM latest_edits WHERE op <> 'D'
      UNION ALL BY NAME
      SELECT * FROM customers ANTI JOIN latest_edits USING (customer_id)) kept
