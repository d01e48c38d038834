-- Occurrences of every raw tag token (split on a literal pipe, empty tokens kept).
SELECT tag, count(*) AS c
FROM (SELECT unnest(string_split(tags, '|')) AS tag FROM question_posts WHERE tags IS NOT NULL)
GROUP BY tag
