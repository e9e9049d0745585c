-- uses: typed_sales
SELECT DISTINCT sk_tempo, day AS data, year(day)::INT AS ano, month(day)::INT AS mes,
       day(day)::INT AS dia, quarter(day)::INT AS trimestre,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
        'Domingo'][isodow(day)] AS nome_dia_semana,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(day)] AS nome_mes,
       if(month(day) <= 6, 1, 2) || 'º Semestre' AS semestre,
       quarter(day) || 'º Trimestre' AS nome_trimestre
FROM typed_sales
WHERE day IS NOT NULL
