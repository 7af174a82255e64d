-- uses: item_net_allocation
SELECT source_database, business_date, item_name,
       sum(qty)::DECIMAL(18, 4) AS qty, sum(item_net) AS item_net
FROM item_net_allocation
GROUP BY ALL
