-- What importing the raw card files does to each career table.
WITH sources AS (
    SELECT card_kind, player_name AS name, coalesce(runs, wickets, 0) AS score, true AS is_card
    FROM parsed_cards
    UNION ALL
    SELECT 'batting', player_name, coalesce(total_runs, 0), false FROM batting_stats
    UNION ALL
    SELECT 'bowling', bowler_name, coalesce(total_wickets, 0), false FROM bowling_stats
),
players AS (
    SELECT card_kind, name,
           count(*) FILTER (is_card) AS card_count,
           name IS NOT NULL AND card_count > 0 AS is_imported,
           bool_or(NOT is_card) AS is_stored,
           if(is_imported, sum(score) FILTER (is_card), sum(score) FILTER (NOT is_card)) AS total
    FROM sources
    GROUP BY card_kind, name
)
SELECT card_kind,
       coalesce(sum(card_count), 0)::BIGINT AS cards,
       coalesce(sum(card_count) FILTER (name IS NULL), 0)::BIGINT AS nameless_cards,
       count(*) FILTER (is_imported AND is_stored) AS updated,
       count(*) FILTER (is_imported AND NOT is_stored) AS inserted,
       count(name) AS players_after,
       coalesce(sum(total), 0)::BIGINT AS total_after
FROM (VALUES ('batting'), ('bowling')) AS kinds (card_kind) LEFT JOIN players USING (card_kind)
GROUP BY card_kind
