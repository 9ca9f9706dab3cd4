-- One row per labelled company and ranker feature.
-- uses: model_features
SELECT symbol, sector, target_rank, feature, value
FROM model_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, sector, target_rank))))
