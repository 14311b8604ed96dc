"""Feature encoding shared by training, drift monitoring and scoring.

A posting's features are one 0/1 flag per vocabulary skill and two country
flags. They are carried in long form (a sorted ``skills`` array plus the
flags) and turned into a vector only for model fitting, so one encoder
serves the training matrix, the drift sample and salary requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.hashing import fold_of, is_test_row
from hirescope.functions.money import log_salary, salary_mid, salary_usd
from hirescope.functions.text import market, regex_trim
from hirescope.operators.demand import skill_sets

MODEL_MARKETS = ("gb", "us")
COUNTRY_FLAGS = ("country_gb", "country_us")


def feature_vocabulary(mentions: DataFrame) -> DataFrame:
    """(position, name): mentioned skills in binary order, then the country flags.

    The names are bounded by the skills dictionary, so numbering them in one
    ordered window is cheap; the two flag rows hang off the same aggregate.
    """
    names = mentions.select(F.col("skill").alias("name")).distinct()
    ranked = names.select(F.row_number().over(Window.orderBy("name")).cast("int").alias("position"), "name")
    n = F.col("n")
    flags = [F.struct((n + F.lit(i + 1)).cast("int").alias("position"), F.lit(flag).alias("name"))
             for i, flag in enumerate(COUNTRY_FLAGS)]
    tail = (names.agg(F.count(F.lit(1)).alias("n"))
            .select(F.explode(F.array(*flags)).alias("f")).select("f.*"))
    return ranked.unionByName(tail)


def skill_names_of(vocabulary: list[str]) -> list[str]:
    return [v for v in vocabulary if v not in COUNTRY_FLAGS]


def country_flag_columns(code: Column) -> list[Column]:
    return [F.coalesce((code == F.lit(flag.split("_", 1)[1])).cast("int"), F.lit(0)).alias(flag)
            for flag in COUNTRY_FLAGS]


def model_rows(postings: DataFrame) -> DataFrame:
    """gb/us postings with both salary bounds: id, market and the log USD target."""
    code = market(F.col("country"))
    rows = (postings.select("id", code.alias("country"), "salary_min", "salary_max")
            .filter(F.col("country").isin(*MODEL_MARKETS)
                    & F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()))
    usd = salary_usd(salary_mid(), F.col("country"))
    return rows.select("id", "country", log_salary(usd).alias("log_salary_usd"))


def attach_skills(rows: DataFrame, mentions: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Add the sorted mentioned skill names of each row's posting ([] when none).

    Mentions are first semi-joined to the rows' ids, so a small sample (the
    drift sample) only aggregates its own postings' mentions. With a
    ``vocabulary``, skills outside it are ignored.
    """
    wanted = mentions.join(rows.select(F.col("id").alias("job_id")), "job_id", "left_semi")
    sets = skill_sets(wanted).withColumnRenamed("job_id", "id")
    joined = rows.join(sets, "id", "left")
    skills = F.coalesce(F.col("skills"), F.array().cast("array<string>"))
    if vocabulary is not None:
        allowed = F.array(*[F.lit(v) for v in skill_names_of(vocabulary)]).cast("array<string>")
        skills = F.sort_array(F.array_intersect(skills, allowed))
    return joined.withColumn("skills", skills)


def training_matrix(postings: DataFrame, mentions: DataFrame) -> DataFrame:
    """(id, country, log_salary_usd, skills, country_gb, country_us) for the postings given."""
    rows = model_rows(postings)
    return (attach_skills(rows, mentions)
            .select("id", "country", "log_salary_usd", "skills", *country_flag_columns(F.col("country"))))


def recent_postings(postings: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` highest-id gb/us postings, salary or not (a bounded top-k)."""
    code = market(F.col("country"))
    return (postings.select("id", code.alias("country"))
            .filter(F.col("country").isin(*MODEL_MARKETS))
            .orderBy(F.col("id").desc()).limit(n))


def current_features(recent: DataFrame, mentions: DataFrame, vocabulary: list[str],
                     country_from_tags: bool = False) -> DataFrame:
    """Encode sampled postings against a frozen vocabulary; flags from each posting's market.

    ``country_from_tags=True`` instead sets the country flags only for postings
    that have a mention, as a monitor that derives the market from the skill
    join does; untagged postings then get 0 for both flags.
    """
    encoded = attach_skills(recent, mentions, vocabulary)
    code = F.col("country")
    if country_from_tags:
        code = F.when(F.size("skills") > 0, code)
    return encoded.select("id", "skills", *country_flag_columns(code))


def encode_requests(requests: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Validate request markets and match requested names to vocabulary skills.

    Names are trimmed of all white space and lower-cased, then compared with
    lower-cased vocabulary names; aliases, country flags, NULL, '' and
    unknown names do not match. Matches come back in vocabulary order.
    """
    code = market(F.col("country"))
    requested = F.transform(F.coalesce(F.col("skills"), F.array().cast("array<string>")),
                            lambda s: F.lower(regex_trim(s)))
    requested = F.array_compact(requested)
    names = F.array(*[F.lit(v) for v in skill_names_of(vocabulary)]).cast("array<string>")
    # The outer lambda holds the cleaned names, so they are cleaned once a request and not once a skill.
    matched = F.transform(F.array(requested), lambda wanted: F.filter(
        names, lambda v: F.array_contains(wanted, F.lower(v))))[0]
    error = F.when(~F.coalesce(code.isin(*MODEL_MARKETS), F.lit(False)), F.lit("unsupported country"))
    return requests.select("request_id", code.alias("country"), matched.alias("skills_matched"),
                           error.alias("error"))


def split_train_test(rows: DataFrame) -> DataFrame:
    """Add ``is_test``: a seeded 20% hold-out decided by the id alone."""
    return rows.withColumn("is_test", is_test_row(F.col("id")))


def assign_folds(train: DataFrame) -> DataFrame:
    """Add ``fold`` 0..4 to training rows from a second seeded hash of the id."""
    return train.withColumn("fold", fold_of(F.col("id")))


def flag_columns(vocabulary: list[str]) -> list[Column]:
    """One named 0/1 column per vocabulary feature, from ``skills`` and the country flags."""
    cols = []
    for name in vocabulary:
        if name in COUNTRY_FLAGS:
            cols.append(F.col(name).cast("int").alias(name))
        else:
            cols.append(F.array_contains("skills", F.lit(name)).cast("int").alias(name))
    return cols


def feature_vector(vocabulary: list[str]) -> Column:
    """Dense feature vector in vocabulary order, for model fitting and scoring."""
    from pyspark.ml.functions import array_to_vector
    values = []
    for name in vocabulary:
        if name in COUNTRY_FLAGS:
            values.append(F.col(name).cast("double"))
        else:
            values.append(F.array_contains("skills", F.lit(name)).cast("double"))
    return array_to_vector(F.array(*values))
