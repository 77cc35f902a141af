SELECT side, schema_name, table_name, column_name, position, CASE WHEN b IN ('number','float','binary_float','binary_double','smallint','integer','bigint','numeric','real','double precision') THEN 'number' WHEN b = 'date' OR starts_with(b, 'timestamp') THEN 'datetime' WHEN contains(b, 'char') OR contains(b, 'clob') OR b IN ('character varying','character','text') THEN 'text' ELSE 'other' END AS type_class FROM (SELECT *, regexp_replace(lower(trim(regexp_replace(data_type, '\([^)]*\)', '', 'g'))), '\s+', ' ', 'g') AS b FROM cat_columns)
