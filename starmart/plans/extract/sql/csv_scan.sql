-- uses: export_data_lines
SELECT ordem, arquivo,
       cells[list_position(names, 'Id Cliente')] AS id_cliente,
       cells[list_position(names, 'Nome Completo')] AS nome_completo,
       cells[list_position(names, 'Genero')] AS genero,
       cells[list_position(names, 'Data de Nacimento')] AS data_de_nacimento
FROM export_data_lines
WHERE kind = 'clientes' AND is_record
