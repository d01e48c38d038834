-- Every people row, as given.
SELECT firstname, middlename, lastname, id, gender, salary FROM people
