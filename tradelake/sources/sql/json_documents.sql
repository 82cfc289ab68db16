-- Every response of the three JSON sources. document is null unless the body is a JSON object.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
FROM (
    SELECT 'fx' AS source, * FROM fx_docs
    UNION ALL SELECT 'trade', * FROM trade_docs
    UNION ALL SELECT 'crop', * FROM crop_docs
)
