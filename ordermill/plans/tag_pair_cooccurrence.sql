-- Posts per unordered pair of distinct normalised tags.
WITH sets AS (
  SELECT post_id,
         list_distinct(list_filter(list_transform(string_split(coalesce(tags, ''), '|'),
             lambda t: lower(regexp_replace(t, '^\s+|\s+$', '', 'g'))), lambda t: t <> '')) AS s
  FROM question_posts
), tags AS (
  SELECT post_id, unnest(s) AS tag FROM sets
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag
