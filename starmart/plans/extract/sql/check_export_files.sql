-- uses: export_headers, export_data_lines
WITH kinds(kind, required) AS (VALUES
    ('clientes', ['Id Cliente', 'Nome Completo', 'Genero', 'Data de Nacimento']),
    ('produtos', ['Id Produto', 'Nome Produto', 'Categoria', 'Marca', 'Preço Unit.',
                  'Custo Unit.']),
    ('lojas', ['Id Loja', 'Cidade']),
    ('vendas', ['Data Venda', 'Id Cliente', 'Id Produto', 'Id Loja', 'Qtd. Vendida',
                'Qtd. Devolvida', 'Preco Unitario'])
), files AS (
    SELECT arquivo, kinds.kind, required,
           coalesce([if(name = 'Localidade', 'Cidade', name) FOR name IN names], []) AS present
    FROM (SELECT DISTINCT arquivo FROM export_lines)
    JOIN kinds ON starts_with(arquivo, kind)
    LEFT JOIN export_headers USING (arquivo)
), counts AS (
    SELECT arquivo,
           count(*) FILTER (is_record) AS records,
           count(*) FILTER (NOT is_record) AS malformed,
           min(ordem) FILTER (NOT is_record) AS first_malformed
    FROM export_data_lines
    GROUP BY ALL
)
SELECT arquivo, kind, coalesce(records, 0) AS records, coalesce(malformed, 0) AS malformed_lines,
       first_malformed,
       coalesce(array_to_string([name FOR name IN required IF NOT list_contains(present, name)],
                                '|'), '') AS missing_columns,
       missing_columns = '' AND malformed_lines = 0 AS passed
FROM files LEFT JOIN counts USING (arquivo)
