WITH messages AS (
    SELECT review_score < 3 AS is_low,
           list_distinct(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\pL+')) AS terms
    FROM ingest_order_reviews
    WHERE review_comment_message IS NOT NULL
), counts AS (
    SELECT term, count(*) FILTER (is_low) AS low_count, count(*) FILTER (NOT is_low) AS other_count
    FROM (SELECT is_low, unnest(terms) AS term FROM messages)
    GROUP BY term
    HAVING count(*) >= 5
)
SELECT *, ln(((low_count + 1) / (SELECT count(*) + 2 FROM messages WHERE is_low))
             / ((other_count + 1) / (SELECT count(*) + 2 FROM messages WHERE NOT is_low))) AS log_ratio
FROM counts
