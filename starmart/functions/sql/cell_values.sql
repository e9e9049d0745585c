-- Every distinct cell of the extracted records, read as each type. Numbers are worked out digit by
-- digit: a number is 0.<digits> times ten to the power of <point>.
WITH cells AS (
    SELECT unnest([id_cliente, genero, data_de_nacimento]) AS cell FROM raw_clientes
    UNION SELECT unnest([id_produto, preco_unit, custo_unit]) FROM raw_produtos
    UNION SELECT unnest([id_loja, cidade, estado, pais]) FROM raw_lojas
    UNION SELECT unnest([data_venda, id_cliente, id_produto, id_loja, qtd_vendida, qtd_devolvida,
                         preco_unitario]) FROM raw_vendas
), trimmed AS (
    SELECT cell, regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed
    FROM cells
), pieces AS (
    SELECT *,
           regexp_extract(replace(trimmed, '.,', '.'), '^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$',
                          ['sign', 'units', 'fraction', 'exponent']) AS n,
           regexp_extract(trimmed, '^(\d{4})-(\d\d)-(\d\d)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$',
                          ['y', 'm', 'd']) AS iso,
           regexp_extract(trimmed, '^(\d\d?)/(\d\d?)/(\d{4})$', ['m', 'd', 'y']) AS slashed
    FROM trimmed
), numbers AS (
    SELECT cell, trimmed,
           coalesce(n.units || n.fraction <> '', false) AS is_numeral,
           is_numeral AND NOT contains(trimmed, ',') AS is_number,
           if(n.sign = '-', -1, 1) AS sign,
           trim(n.units || n.fraction, '0') AS digits,
           if(digits = '', 0, least(greatest(
               length(ltrim(n.units || n.fraction, '0')) - length(n.fraction)
               + coalesce(try_cast(n.exponent AS DOUBLE), 0), -25), 25))::INT AS point,
           concat(iso.y, slashed.y, '-', iso.m, slashed.m, '-', iso.d, slashed.d) AS ymd
    FROM pieces
), scaled AS (
    SELECT *,
           ('0' || rpad(digits, greatest(point + 7, 0), '0'))::HUGEINT AS ten_millionths,
           sign * (ten_millionths // 10000000) AS whole,
           (ten_millionths + 5) // 10 AS millionths
    FROM numbers
)
SELECT cell, trimmed,
       if(is_number AND length(digits) <= point, try_cast(whole AS BIGINT), NULL) AS id,
       if(is_number, try_cast(whole AS INT), NULL) AS quantity,
       (try_cast(if(is_numeral, sign * millionths, NULL) AS DECIMAL(19, 0))
        * 0.000001)::DECIMAL(19, 6) AS amount,
       is_numeral AND ten_millionths + 50000 >= 100000000000000000000 AS exceeds_money,
       if(ymd LIKE '0000-%', NULL, try_cast(ymd AS DATE)) AS day
FROM scaled
