-- The five most used normalised tags per year, ties by tag.
WITH sets AS (
  SELECT post_id, year(creation_date) AS year,
         list_distinct(list_filter(list_transform(string_split(coalesce(tags, ''), '|'),
             lambda t: lower(regexp_replace(t, '^\s+|\s+$', '', 'g'))), lambda t: t <> '')) AS s
  FROM question_posts
), counts AS (
  SELECT year, tag, count(*) AS posts FROM (SELECT year, unnest(s) AS tag FROM sets) GROUP BY year, tag
), ranked AS (
  SELECT year, row_number() OVER (PARTITION BY year ORDER BY posts DESC, tag) AS rank, tag, posts FROM counts
)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, tag, posts FROM ranked WHERE rank <= 5
