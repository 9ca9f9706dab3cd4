-- uses: rule_scores
SELECT * EXCLUDE (winsorized) FROM rule_scores WHERE NOT winsorized
