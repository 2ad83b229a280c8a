-- uses: last_effects
SELECT id, email, full_name, status FROM last_effects WHERE source_table = 'customers' AND NOT deleted
