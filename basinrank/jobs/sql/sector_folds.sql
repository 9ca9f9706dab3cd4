-- uses: companies, current_profiles
WITH RECURSIVE members AS (
    SELECT symbol, coalesce(sector, 'UNK') AS sector
    FROM companies JOIN return_labels USING (symbol) LEFT JOIN current_profiles USING (symbol)
    WHERE isfinite(target)
), sectors AS (
    SELECT sector, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, sector) AS turn
    FROM members
    GROUP BY sector
    HAVING count(*) >= 2
    QUALIFY count(*) OVER () >= 2 AND sum(count(*)) OVER () >= 6
), dealt (turn, fold, loads) AS (
    SELECT 0::BIGINT, NULL::BIGINT, [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT sectors.turn, list_position(loads, list_min(loads)) - 1,
        [loads[slot] + if(slot = list_position(loads, list_min(loads)), size, 0) FOR slot IN range(1, 6)]
    FROM dealt JOIN sectors ON sectors.turn = dealt.turn + 1
)
SELECT symbol, sector, fold FROM members JOIN sectors USING (sector) JOIN dealt USING (turn)
