-- The JSON type behind each type name that DuckDB reports.
SELECT * FROM (VALUES
    ('VARCHAR', 'string'), ('BIGINT', 'number'), ('UBIGINT', 'number'), ('DOUBLE', 'number'),
    ('BOOLEAN', 'boolean'), ('NULL', 'null'), ('OBJECT', 'object'), ('ARRAY', 'array')
) AS names(sql_type, json_type)
