"""hirescope: job-market analytics on Spark.

Load landed job postings, clean and deduplicate them, tag skills, answer
demand and salary questions, build features, train and apply a salary model,
and monitor drift. Named queries live in ``hirescope.plans.catalog.QUERIES``.
"""

__version__ = "0.1.0"
