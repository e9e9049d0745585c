SELECT row_number() OVER (ORDER BY min(sk_loja)) AS sk_localizacao,
       coalesce(l.cidade, 'Não Informado') AS cidade,
       coalesce(l.estado, 'Não Informado') AS estado,
       NULL::VARCHAR AS sigla_estado,
       first(pais ORDER BY sk_loja) AS pais
FROM dim_loja l
GROUP BY 2, 3
