SELECT * FROM dim_tempo_antiga
UNION ALL BY NAME
SELECT * FROM dim_tempo ANTI JOIN dim_tempo_antiga USING (sk_tempo)
