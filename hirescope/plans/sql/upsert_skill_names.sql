-- The skills table after adding unseen dictionary names with ids above the maximum, in dictionary order.
SELECT id, name FROM skills
UNION ALL
SELECT ((SELECT coalesce(max(id), 0) FROM skills) + row_number() OVER (ORDER BY sp.position))::INTEGER, sp.skill
FROM skill_patterns sp WHERE sp.skill NOT IN (SELECT name FROM skills)
