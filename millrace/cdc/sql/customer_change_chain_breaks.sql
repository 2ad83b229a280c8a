-- uses: chain_breaks
SELECT * EXCLUDE (source_table) FROM chain_breaks WHERE source_table = 'customers'
