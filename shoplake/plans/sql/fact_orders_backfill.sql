SELECT * FROM {{order_fact_by_date}}
