SELECT (if(is_file, 7, 3)::BIGINT << 60) + source_id * (1 << 21) + doc_index AS snapshot_id,
       coalesce(arrived_time, updated_time, TIMESTAMP '1970-01-01') AS arrived_at, order_id,
       customer_id, created_at, updated_at, payment_status, order_status, items, shipments
FROM accepted_documents
