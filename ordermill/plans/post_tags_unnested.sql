-- One row per raw tag token with its 1-based position.
SELECT post_id, creation_date,
       CAST(generate_subscripts(string_split(tags, '|'), 1) AS INTEGER) AS pos,
       unnest(string_split(tags, '|')) AS tag
FROM question_posts
WHERE tags IS NOT NULL
