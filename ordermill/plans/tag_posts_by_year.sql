-- Posts per year and normalised tag.
WITH sets AS (
  SELECT post_id, year(creation_date) AS year,
         list_distinct(list_filter(list_transform(string_split(coalesce(tags, ''), '|'),
             lambda t: lower(regexp_replace(t, '^\s+|\s+$', '', 'g'))), lambda t: t <> '')) AS s
  FROM question_posts
)
SELECT CAST(year AS INTEGER) AS year, tag, count(*) AS posts
FROM (SELECT year, unnest(s) AS tag FROM sets)
GROUP BY year, tag
