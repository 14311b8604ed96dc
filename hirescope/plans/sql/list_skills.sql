-- Every skill name with its position by lower-case name, ties by name.
SELECT row_number() OVER (ORDER BY lower(name) COLLATE "binary", name COLLATE "binary")::INTEGER AS position, name
FROM skills
