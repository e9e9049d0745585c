-- uses: typed_sales
SELECT ordem, day AS data_venda, sk_tempo, id_cliente, id_produto, id_loja,
       measures.qtd_vendida, measures.qtd_devolvida
FROM typed_sales
