-- The ten most frequent raw tags on posts from 2014 on, ties by tag.
SELECT tag, count(*) AS c
FROM (SELECT unnest(string_split(tags, '|')) AS tag FROM question_posts
      WHERE tags IS NOT NULL AND creation_date >= TIMESTAMP '2014-01-01 00:00:00')
GROUP BY tag
ORDER BY c DESC, tag
LIMIT 10
