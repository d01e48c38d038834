-- Person ids held by at least two distinct people rows.
SELECT id, count(DISTINCT (firstname, middlename, lastname, gender, salary)) AS versions, count(*) AS row_count
FROM people
WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT (firstname, middlename, lastname, gender, salary)) >= 2
