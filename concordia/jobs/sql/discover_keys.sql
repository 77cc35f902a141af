SELECT schema_name, table_name, list(column_name ORDER BY position) AS key_columns FROM cat_constraints WHERE side = 'ORA' AND lower(schema_name) = 'app' AND kind = 'P' GROUP BY schema_name, table_name
