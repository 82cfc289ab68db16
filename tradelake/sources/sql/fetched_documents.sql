-- When each document of each source was fetched.
SELECT 'port' AS source, doc_id, period, fetched_at, file_name FROM port_reports
UNION ALL SELECT 'fx', doc_id, period, fetched_at, file_name FROM fx_docs
UNION ALL SELECT 'trade', doc_id, period, fetched_at, file_name FROM trade_docs
UNION ALL SELECT 'crop', doc_id, period, fetched_at, file_name FROM crop_docs
