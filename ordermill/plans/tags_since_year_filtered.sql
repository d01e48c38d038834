-- Posts from 2014 on with their raw tag arrays.
SELECT post_id, creation_date, string_split(tags, '|') AS tag_list
FROM question_posts
WHERE creation_date >= TIMESTAMP '2014-01-01 00:00:00'
