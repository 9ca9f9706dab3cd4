-- uses: composite_score
WITH rescored AS (
    SELECT scenario, symbol,
        if(scenario = 'no_water', 0, 0.60) * water_score
        + if(scenario = 'no_env', 0, 0.15) * env_score_pillar
        + if(scenario = 'no_social', 0, 0.15) * social_score_pillar
        + if(scenario = 'no_gov', 0, 0.10) * gov_score_pillar AS overall_score
    FROM (SELECT *, unnest(['base', 'no_water', 'no_env', 'no_social', 'no_gov']) AS scenario FROM composite_score)
)
SELECT *, dense_rank() OVER (PARTITION BY scenario ORDER BY round(overall_score, 10) DESC) AS rank FROM rescored
