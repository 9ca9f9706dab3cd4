-- uses: composite_score
SELECT symbol, overall_score,
    if(
        max(rank) OVER () = 1,
        100,
        100 * (overall_score - min(overall_score) OVER ()) / (max(overall_score) OVER () - min(overall_score) OVER ())
    ) AS score_0_100,
    rank() OVER (ORDER BY rank DESC) + (count(*) OVER (PARTITION BY rank) - 1) / 2 AS mean_rank,
    round_even(mean_rank / count(*) OVER () * 100 * 100, 0) / 100 AS score_pct
FROM composite_score
