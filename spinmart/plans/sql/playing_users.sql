-- Every name and level seen in a play, with or without a user id.
SELECT DISTINCT userid, firstname, lastname, gender, level FROM {{plays}}
