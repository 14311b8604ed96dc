-- Companies whose gb postings are linked to Python, with the number of postings and the newest date.
SELECT p.company, count(DISTINCT p.id) AS job_count, max(p.posted_date) AS newest
FROM job_postings p JOIN job_skills l ON l.job_id = p.id JOIN skills s ON s.id = l.skill_id
WHERE lower(trim(p.country)) = 'gb' AND s.name = 'Python'
GROUP BY p.company
