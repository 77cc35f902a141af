SELECT source_schema, source_table, target_schema, target_table, key_columns, chunks, error IS NULL AS valid, error FROM (SELECT *, CASE WHEN source_schema IS NULL OR source_schema = '' OR source_table IS NULL OR source_table = '' THEN 'source name is empty' WHEN target_schema IS NULL OR target_schema = '' OR target_table IS NULL OR target_table = '' THEN 'target name is empty' WHEN key_columns IS NULL OR len(key_columns) = 0 THEN 'no key columns' WHEN list_bool_or(list_transform(key_columns, lambda k: k IS NULL OR k = '')) THEN 'empty key column name' WHEN chunks < 1 THEN 'chunks must be at least 1, got ' || CAST(chunks AS VARCHAR) END AS error FROM (SELECT DISTINCT upper(trim(source_schema)) AS source_schema, upper(trim(source_table)) AS source_table, lower(trim(target_schema)) AS target_schema, lower(trim(target_table)) AS target_table, list_transform(key_columns, lambda k: trim(k)) AS key_columns, CAST(coalesce(chunks, 100) AS INTEGER) AS chunks FROM table_map))
