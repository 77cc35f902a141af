SELECT constraint_name AS fk_name, first(schema_name) AS child_schema, first(table_name) AS child_table, list(column_name ORDER BY position) AS child_columns, first(ref_schema) AS parent_schema, first(ref_table) AS parent_table, list(ref_column ORDER BY position) AS parent_columns FROM cat_constraints WHERE side = 'PG' AND lower(schema_name) = 'public' AND kind = 'R' GROUP BY constraint_name
