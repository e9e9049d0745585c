WITH profiles AS (
    SELECT 'dim_cliente' AS table_name, {type: typeof(min(COLUMNS(*))), rows: count(*),
           filled: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*))} FROM dim_cliente
    UNION ALL BY NAME
    SELECT 'dim_produto' AS table_name, {type: typeof(min(COLUMNS(*))), rows: count(*),
           filled: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*))} FROM dim_produto
    UNION ALL BY NAME
    SELECT 'dim_loja' AS table_name, {type: typeof(min(COLUMNS(*))), rows: count(*),
           filled: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*))} FROM dim_loja
    UNION ALL BY NAME
    SELECT 'dim_tempo' AS table_name, {type: typeof(min(COLUMNS(*))), rows: count(*),
           filled: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*))} FROM dim_tempo
    UNION ALL BY NAME
    SELECT 'fato_vendas' AS table_name, {type: typeof(min(COLUMNS(*))), rows: count(*),
           filled: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*))} FROM fato_vendas
)
SELECT table_name, column_name,
       replace(replace(lower(profile.type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       profile.rows AS row_count, profile.filled AS non_null, profile.kinds AS distinct_values
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE profile)
