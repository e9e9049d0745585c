-- uses: cell_values
SELECT ordem, i.id AS id_cliente,
       coalesce(nome_completo, 'Não Informado') AS nome_cliente,
       CASE WHEN upper(g.trimmed) IN ('M', 'MASCULINO') THEN 'Masculino'
            WHEN upper(g.trimmed) IN ('F', 'FEMININO') THEN 'Feminino' END AS genero,
       b.day AS data_nascimento
FROM raw_clientes r
JOIN cell_values i ON i.cell = r.id_cliente AND i.id IS NOT NULL
LEFT JOIN cell_values g ON g.cell = r.genero
LEFT JOIN cell_values b ON b.cell = r.data_de_nacimento
QUALIFY ordem = min(ordem) OVER (PARTITION BY i.id)
