-- uses: journal_stores
SELECT store_code, (row_number() OVER (ORDER BY receipts DESC, store_code))::INT AS store_rank,
       store_name, brand, receipts
FROM journal_stores
QUALIFY store_rank <= 10
