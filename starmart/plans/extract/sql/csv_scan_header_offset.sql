-- uses: export_data_lines
SELECT ordem, arquivo,
       cells[list_position(names, 'Id Loja')] AS id_loja,
       cells[coalesce(list_position(names, 'Cidade'), list_position(names, 'Localidade'))]
           AS cidade,
       cells[list_position(names, 'Estado')] AS estado,
       cells[list_position(names, 'Pais')] AS pais
FROM export_data_lines
WHERE kind = 'lojas' AND is_record
  AND NOT regexp_full_match(id_loja, '[\t-\r\x85\pZ]*Id Loja[\t-\r\x85\pZ]*')
