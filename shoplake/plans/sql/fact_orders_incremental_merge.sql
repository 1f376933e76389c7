WITH older AS (
    SELECT * EXCLUDE (snapshot_date)
    FROM {{order_fact_by_date}}
    WHERE snapshot_date = (SELECT DISTINCT snapshot_date FROM order_snapshots ORDER BY 1 DESC LIMIT 1 OFFSET 1)
), newer AS {{current_order_fact}}
SELECT 'unchanged' AS change_type, * FROM (FROM newer INTERSECT FROM older)
UNION ALL
SELECT if(order_id IN (SELECT order_id FROM older), 'update', 'insert'), * FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT 'delete', * FROM older ANTI JOIN newer USING (order_id)
