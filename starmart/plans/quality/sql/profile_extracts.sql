WITH profiles AS (
    SELECT 'raw_clientes' AS table_name,
           [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM raw_clientes
    UNION ALL BY NAME
    SELECT 'raw_produtos' AS table_name,
           [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM raw_produtos
    UNION ALL BY NAME
    SELECT 'raw_lojas' AS table_name,
           [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM raw_lojas
    UNION ALL BY NAME
    SELECT 'raw_vendas' AS table_name,
           [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM raw_vendas
)
SELECT table_name, column_name, if(column_name = 'ordem', 'bigint', 'string') AS data_type,
       counts[1] AS row_count, counts[2] AS non_null, counts[3] AS distinct_values
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
