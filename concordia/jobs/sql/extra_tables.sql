SELECT DISTINCT schema_name AS target_schema, table_name AS target_table FROM cat_columns c WHERE side = 'PG' AND NOT EXISTS (SELECT 1 FROM (SELECT s AS source_schema, t AS source_table, CASE WHEN target_table IS NULL THEN 'public' ELSE target_schema END AS target_schema, CASE WHEN target_table IS NULL THEN lower(t) ELSE target_table END AS target_table, CASE WHEN target_table IS NULL THEN catalog_key ELSE key_columns END AS key_columns, CAST(CASE WHEN target_table IS NULL THEN 100 ELSE chunks END AS INTEGER) AS chunks FROM (SELECT k.s, k.t, k.key_columns AS catalog_key, m.target_schema, m.target_table, m.key_columns, m.chunks, row_number() OVER (PARTITION BY k.s, k.t ORDER BY m.chunks DESC NULLS LAST, m.target_schema, m.target_table) AS rn FROM (SELECT schema_name AS s, table_name AS t, list(column_name ORDER BY position) AS key_columns FROM cat_constraints WHERE side = 'ORA' AND lower(schema_name) = 'app' AND kind = 'P' GROUP BY schema_name, table_name) k LEFT JOIN (SELECT * FROM (SELECT source_schema, source_table, target_schema, target_table, key_columns, chunks, error IS NULL AS valid, error FROM (SELECT *, CASE WHEN source_schema IS NULL OR source_schema = '' OR source_table IS NULL OR source_table = '' THEN 'source name is empty' WHEN target_schema IS NULL OR target_schema = '' OR target_table IS NULL OR target_table = '' THEN 'target name is empty' WHEN key_columns IS NULL OR len(key_columns) = 0 THEN 'no key columns' WHEN list_bool_or(list_transform(key_columns, lambda k: k IS NULL OR k = '')) THEN 'empty key column name' WHEN chunks < 1 THEN 'chunks must be at least 1, got ' || CAST(chunks AS VARCHAR) END AS error FROM (SELECT DISTINCT upper(trim(source_schema)) AS source_schema, upper(trim(source_table)) AS source_table, lower(trim(target_schema)) AS target_schema, lower(trim(target_table)) AS target_table, list_transform(key_columns, lambda k: trim(k)) AS key_columns, CAST(coalesce(chunks, 100) AS INTEGER) AS chunks FROM table_map))) WHERE valid) m ON upper(trim(m.source_schema)) = upper(trim(k.s)) AND upper(trim(m.source_table)) = upper(trim(k.t))) WHERE rn = 1) p WHERE lower(trim(p.target_schema)) = lower(trim(c.schema_name)) AND lower(trim(p.target_table)) = lower(trim(c.table_name)))
