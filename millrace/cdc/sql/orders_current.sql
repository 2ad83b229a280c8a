-- uses: last_effects
SELECT id, customer_id, status, amount FROM last_effects WHERE source_table = 'orders' AND NOT deleted
