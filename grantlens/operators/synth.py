"""Synthetic access datasets whose vocabularies come from real tables.

Names, departments, titles and application names are taken from the given tables
exactly as written; everything else follows fixed generation rules.  Every draw is a
hash of the seed and the row's ids (see :mod:`grantlens.functions.random`), so the
same seed gives the same rows at any partition count.  Vocabularies are numbered
with a distributed dense index and picked by an equi-join on the drawn index, never
collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from grantlens.config import AS_OF, SEED
from grantlens.functions.dates import DateLike, as_date
from grantlens.functions.random import dense_index, uniform, uniform_int

# Generation rules of the synthetic dataset.
SYNTH_APPLICATIONS = 25
RETIRED_APP_IDS = (23, 24, 25)
SHARED_APP_IDS = (8, 9, 18, 19)
SHARED_OWNER = "IT Ops"
ACCESS_LEVELS = ("User", "Admin", "Viewer", "Manager")  # the first k levels are granted, k in 2..4
HIRE_RANGE = (_dt.date(2021, 1, 1), _dt.date(2024, 12, 31))
ONBOARD_RANGE = (_dt.date(2020, 1, 1), _dt.date(2022, 12, 31))
LEAVE_AFTER_HIRE_DAYS = (100, 500)
STATUS_SHARES = (("active", 8), ("leaver", 1), ("mover", 1))  # tenths of the employees
GRANT_PROBABILITY = 0.75
STALE_PROBABILITY = 0.15
RECENT_USE_DAYS = (1, 60)
STALE_USE_DAYS = (185, 400)
LEAVER_KEEP_PROBABILITY = 0.5


def _date_between(seed: int, salt: str, bounds, *cols) -> F.Column:
    lo, hi = bounds
    return F.date_add(F.lit(lo), uniform_int(seed, salt, 0, (hi - lo).days, *cols))


def _vocab_rows(employees: DataFrame) -> DataFrame:
    return employees.where(F.col("name").isNotNull() & F.col("department").isNotNull()
                           & F.col("job_title").isNotNull())


def _words(name: F.Column) -> F.Column:
    return F.filter(F.split(name, " "), lambda w: w != F.lit(""))


def departments(employees: DataFrame) -> DataFrame:
    """Distinct departments of the vocabulary rows, numbered."""
    return dense_index(_vocab_rows(employees).select("department").distinct(), "department", "d_idx")


def synth_employees(employees: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """``n`` employees, ids 1..n, with an exact 80/10/10 status split for n a multiple of 10."""
    spark = employees.sparkSession
    rows = _vocab_rows(employees)
    words = rows.select(_words(F.col("name")).alias("w")).where(F.size("w") > 0)
    firsts = dense_index(words.select(F.element_at("w", 1).alias("first")).distinct(), "first", "f_idx")
    lasts = dense_index(words.select(F.element_at("w", -1).alias("last")).distinct(), "last", "l_idx")
    depts = departments(employees)
    titles = dense_index(rows.select("department", "job_title").distinct(), "job_title", "t_idx",
                         partition_by=("department",))
    # Vocabulary sizes are three numbers; the vocabularies themselves stay distributed.
    n_first, n_last, n_dept = (firsts.count(), lasts.count(), depts.count())
    if min(n_first, n_last, n_dept) == 0:
        raise ValueError("the employees table has no row with name, department and job title")
    n_title = titles.groupBy("department").agg(F.count(F.lit(1)).alias("n_title"))
    slot = F.pmod(F.col("employee_id") + F.lit(int(seed)), F.lit(10))
    status = F.when(slot < 8, F.lit("active")).when(slot == 8, F.lit("leaver")).otherwise(F.lit("mover"))
    base = (spark.range(1, int(n) + 1).select(F.col("id").alias("employee_id"))
            .select("employee_id", status.alias("status"),
                    F.floor(uniform(seed, "first", "employee_id") * F.lit(n_first)).alias("f_idx"),
                    F.floor(uniform(seed, "last", "employee_id") * F.lit(n_last)).alias("l_idx"),
                    F.floor(uniform(seed, "department", "employee_id") * F.lit(n_dept)).alias("d_idx"),
                    _date_between(seed, "hire", HIRE_RANGE, "employee_id").alias("hire_date")))
    with_dept = (base.join(firsts, "f_idx").join(lasts, "l_idx").join(F.broadcast(depts), "d_idx")
                 .join(F.broadcast(n_title), "department"))
    with_title = (with_dept
                  .withColumn("t_idx", F.floor(uniform(seed, "title", "employee_id") * F.col("n_title")))
                  .join(titles, ["department", "t_idx"]))
    leave = F.when(F.col("status") == "leaver", F.date_add(
        "hire_date", uniform_int(seed, "leave", *LEAVE_AFTER_HIRE_DAYS, "employee_id")))
    return with_title.select(
        F.col("employee_id").cast("bigint"), F.concat_ws(" ", "first", "last").alias("name"),
        "department", "job_title", "status", "hire_date", leave.cast("date").alias("leave_date"))


def synth_applications(applications: DataFrame, employees: DataFrame, seed: int = SEED) -> DataFrame:
    """The 25-application catalog: names sampled from ``applications``, shared tools
    owned by IT Ops, the last three retired."""
    names = (applications.where(F.col("app_name").isNotNull()).select("app_name").distinct()
             .withColumn("_r", uniform(seed, "app_name", "app_name"))
             .orderBy("_r", "app_name").limit(SYNTH_APPLICATIONS))
    picked = dense_index(names, "_r", "_i", partition_by=(F.lit(0),))
    owners = departments(employees).where(F.col("department") != F.lit(SHARED_OWNER))
    owners = dense_index(owners.select("department"), "department", "o_idx")
    n_owner = owners.count()
    if n_owner == 0:
        raise ValueError("no department other than the shared owner to own applications")
    apps = picked.select((F.col("_i") + 1).cast("bigint").alias("app_id"), "app_name")
    shared = F.col("app_id").isin(*SHARED_APP_IDS)
    drawn = apps.withColumn("o_idx", F.when(~shared, F.floor(uniform(seed, "owner", "app_id") * F.lit(n_owner))))
    return (drawn.join(F.broadcast(owners), "o_idx", "left")
            .select("app_id", "app_name",
                    F.when(shared, F.lit(SHARED_OWNER)).otherwise(F.col("department")).alias("owner_department"),
                    _date_between(seed, "onboarded", ONBOARD_RANGE, "app_id").alias("onboarded_date"),
                    F.when(F.col("app_id").isin(*RETIRED_APP_IDS), F.lit("retired"))
                    .otherwise(F.lit("active")).alias("status")))


def synth_entitlements(applications: DataFrame, seed: int = SEED) -> DataFrame:
    """The first k (2 to 4, uniform) access levels of each synthetic application."""
    levels = F.array(*[F.lit(x) for x in ACCESS_LEVELS])
    k = uniform_int(seed, "levels", 2, 4, "app_id")
    return (applications.select("app_id", "app_name", F.posexplode(F.slice(levels, 1, k)).alias("level_idx", "level"))
            .select((F.col("app_id") * F.lit(100) + F.col("level_idx") + F.lit(1)).cast("bigint").alias("entitlement_id"),
                    F.col("app_id").cast("bigint"),
                    F.concat(F.col("app_name"), F.lit(" - "), F.col("level")).alias("entitlement_name")))


def synth_assignments(employees: DataFrame, applications: DataFrame, entitlements: DataFrame,
                      seed: int = SEED, as_of: DateLike = AS_OF) -> DataFrame:
    """Grants for synthetic employees.

    Candidate owning departments per employee are the shared owner, their own
    department and, for movers, one other department; they are exploded and
    equi-joined to the (small, fixed-size) active catalog, so no pairing is ever a
    cross product.
    """
    day = as_date(as_of)
    depts = dense_index(employees.select("department").distinct(), "department", "d_idx")
    n_dept = depts.count()
    own = employees.select("employee_id", "department", "status", "hire_date").join(
        F.broadcast(depts), "department")
    # A mover's former department: uniform over the departments other than their own.
    if n_dept > 1:
        other = F.pmod(F.col("d_idx") + F.lit(1) + F.floor(uniform(seed, "former", "employee_id")
                                                              * F.lit(n_dept - 1)), F.lit(n_dept))
    else:
        other = F.lit(None)
    with_former = own.withColumn("former_idx", F.when(F.col("status") == "mover", other))
    former = depts.select(F.col("d_idx").alias("former_idx"), F.col("department").alias("former_department"))
    cand = (with_former.join(F.broadcast(former), "former_idx", "left")
            .select("employee_id", "status", "hire_date",
                    F.explode(F.array_distinct(F.array_compact(F.array(
                        F.lit(SHARED_OWNER), F.col("department"), F.col("former_department"))))).alias("owner")))
    live = applications.where(F.col("status") != F.lit("retired")).select(
        "app_id", F.col("owner_department").alias("owner"))
    levels = entitlements.groupBy("app_id").agg(F.count(F.lit(1)).alias("k"))
    ents = dense_index(entitlements.select("app_id", "entitlement_id"), "entitlement_id", "e_idx",
                       partition_by=("app_id",))
    granted = (cand.join(F.broadcast(live), "owner").join(F.broadcast(levels), "app_id")
               .where(uniform(seed, "grant", "employee_id", "app_id") < F.lit(GRANT_PROBABILITY))
               .where((F.col("status") != F.lit("leaver"))
                      | (uniform(seed, "keep", "employee_id", "app_id") < F.lit(LEAVER_KEEP_PROBABILITY)))
               .withColumn("e_idx", F.floor(uniform(seed, "level", "employee_id", "app_id") * F.col("k")))
               .join(F.broadcast(ents), ["app_id", "e_idx"]))
    stale = uniform(seed, "stale", "employee_id", "app_id") < F.lit(STALE_PROBABILITY)
    back = F.when(stale, uniform_int(seed, "stale_days", *STALE_USE_DAYS, "employee_id", "app_id")) \
        .otherwise(uniform_int(seed, "recent_days", *RECENT_USE_DAYS, "employee_id", "app_id"))
    return granted.select(F.col("employee_id").cast("bigint"), F.col("entitlement_id").cast("bigint"),
                          F.col("hire_date").alias("granted_date"),
                          F.date_sub(F.lit(day), back).alias("last_used_date"))


def synthesize(employees: DataFrame, applications: DataFrame, n: int, seed: int = SEED,
               as_of: DateLike = AS_OF) -> dict:
    """The four synthetic tables, keyed by table name."""
    emp = synth_employees(employees, n, seed)
    apps = synth_applications(applications, employees, seed)
    ents = synth_entitlements(apps, seed)
    return {"employees": emp, "applications": apps, "entitlements": ents,
            "access_assignments": synth_assignments(emp, apps, ents, seed, as_of)}
