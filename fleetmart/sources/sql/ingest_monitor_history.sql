SELECT h.itemid AS source_itemid, host_code AS hostid, item_key AS itemid,
    make_timestamp(clock * 1000000 + floor(ns / 1000)::BIGINT) AS clock_utc, value
FROM monitor_history h LEFT JOIN monitor_items i ON h.itemid = i.itemid
