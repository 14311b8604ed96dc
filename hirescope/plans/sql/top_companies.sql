-- Ten companies with the most raw rows, spellings differing in case or accents merged.
SELECT min(company COLLATE "binary") AS company, count(*)::BIGINT AS open_postings
FROM job_postings WHERE company IS NOT NULL AND company <> ''
GROUP BY company COLLATE NOCASE.NOACCENT
ORDER BY open_postings DESC, company COLLATE "binary" ASC LIMIT 10
