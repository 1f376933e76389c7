SELECT
    window_start, url,
    view_count AS operational_count, count_before AS stale_warehouse_count, view_count AS warehouse_count
FROM {{page_views_crash_recovery}}
