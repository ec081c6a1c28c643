-- Spellings that are equal but for Unicode form, case and spacing.
WITH counted AS (
    SELECT spelling, count(*) AS row_count,
           trim(regexp_replace(lower(nfc_normalize(spelling)), ' +', ' ', 'g'), ' ') AS normalised
    FROM (SELECT player_name AS spelling FROM batting_stats
          UNION ALL SELECT bowler_name FROM bowling_stats
          UNION ALL SELECT player_name FROM batting_cards
          UNION ALL SELECT bowler_name FROM bowling_cards)
    GROUP BY spelling
)
SELECT spelling, row_count, count(*) OVER player AS spellings,
       first_value(spelling) OVER (player ORDER BY row_count DESC, spelling) AS preferred
FROM counted
WHERE normalised <> ''
WINDOW player AS (PARTITION BY normalised)
QUALIFY spellings > 1
