-- uses: cell_values
SELECT ordem, i.id AS id_loja,
       format('Loja {} - {}', i.id, coalesce(c.trimmed, 'Não Informado')) AS nome_loja,
       coalesce(c.trimmed, 'Não Informado') AS cidade,
       coalesce(e.trimmed, 'Não Informado') AS estado,
       coalesce(nullif(p.trimmed, ''), 'Não Encontrado') AS pais
FROM raw_lojas r
JOIN cell_values i ON i.cell = r.id_loja AND i.id IS NOT NULL
LEFT JOIN cell_values c ON c.cell = r.cidade
LEFT JOIN cell_values e ON e.cell = r.estado
LEFT JOIN cell_values p ON p.cell = r.pais
QUALIFY ordem = min(ordem) OVER (PARTITION BY i.id)
