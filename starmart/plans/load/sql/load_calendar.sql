-- uses: build_dim_calendar
SELECT * FROM dim_tempo
UNION ALL
SELECT * FROM build_dim_calendar ANTI JOIN dim_tempo USING (sk_tempo)
