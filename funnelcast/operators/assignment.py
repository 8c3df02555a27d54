"""Experiment cleaning: valid assignments, contamination, first exposure, countries.

A valid exposure has a non-NULL user id and an arm that matches the page shown
(control with the old page, treatment with the new page), compared exactly. A user
with valid rows in more than one arm is contaminated and removed entirely; mismatched
rows never contaminate. Each remaining user keeps one exposure: the earliest valid
row, NULL timestamps last, ties broken by the smaller ``converted``. A later
conversion is ignored, never combined.

Plan shape: everything per user comes from one ``groupBy(user_id)`` whose aggregates
(valid-row count, lowest and highest arm index, the minimum of an ordering struct,
timestamp bounds) are all combinable, so each map task pre-aggregates before the
shuffle. A user holding a large share of the log (a crawler, say) reaches the
shuffle as one partial row per task instead of all its rows landing in one task, as
a window over users would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arms and the page each arm is meant to see.
ARM_PAGES = (("control", "old_page"), ("treatment", "new_page"))
UNKNOWN_COUNTRY = "Unknown"
EXPOSURE_COLUMNS = ("user_id", "event_timestamp", "experiment_group", "landing_page", "converted")


def is_valid(pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> Column:
    """True for a row with a user id whose arm matches its page; NULL labels never match."""
    match = None
    for arm, page in pairs:
        term = (F.col("experiment_group") == F.lit(arm)) & (F.col("landing_page") == F.lit(page))
        match = term if match is None else (match | term)
    return F.col("user_id").isNotNull() & F.coalesce(match, F.lit(False))


def arm_index(pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> Column:
    """0-based position of the row's arm in ``pairs``; NULL for other labels."""
    out = None
    for i, (arm, _) in enumerate(pairs):
        out = (F.when(F.col("experiment_group") == F.lit(arm), F.lit(i)) if out is None
               else out.when(F.col("experiment_group") == F.lit(arm), F.lit(i)))
    return out


def valid_assignments(exposures: DataFrame, pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> DataFrame:
    """Staged exposure rows whose arm matches the page shown; repeats kept."""
    return exposures.where(is_valid(pairs)).select(*EXPOSURE_COLUMNS)


def exposure_summary(exposures: DataFrame, pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> DataFrame:
    """One row per ``user_id`` of the staged log (NULL ids form one row of their own).

    Columns: ``rows`` (all rows), ``valid_rows``, ``arm_lo``/``arm_hi`` (lowest and
    highest arm index among valid rows), ``first`` (the first valid exposure as a struct
    of ``ts_missing, event_timestamp, converted``), and ``first_ts``/``last_ts`` (the
    timestamp bounds over all of the user's rows, valid or not).
    """
    valid = is_valid(pairs)
    ts = F.col("event_timestamp")
    order_key = F.struct(ts.isNull().alias("ts_missing"), ts.alias("event_timestamp"),
                         F.col("converted").alias("converted"))
    idx = F.when(valid, arm_index(pairs))
    return exposures.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.min(idx).alias("arm_lo"),
        F.max(idx).alias("arm_hi"),
        F.min(F.when(valid, order_key)).alias("first"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


def is_clean() -> Column:
    """Summary rows of users with valid rows in exactly one arm."""
    return (F.col("user_id").isNotNull() & (F.col("valid_rows") > 0)
            & (F.col("arm_lo") == F.col("arm_hi")))


def is_contaminated() -> Column:
    return F.col("user_id").isNotNull() & (F.col("arm_lo") != F.col("arm_hi"))


def arm_label(pairs: Sequence[tuple[str, str]] = ARM_PAGES, index: str = "arm_lo") -> Column:
    return F.element_at(F.array(*[F.lit(a) for a, _ in pairs]), F.col(index) + 1)


def page_label(pairs: Sequence[tuple[str, str]] = ARM_PAGES, index: str = "arm_lo") -> Column:
    return F.element_at(F.array(*[F.lit(p) for _, p in pairs]), F.col(index) + 1)


def contaminated_users(summary: DataFrame) -> DataFrame:
    """Users with valid rows in more than one arm, with their number of valid rows."""
    return summary.where(is_contaminated()).select("user_id", F.col("valid_rows").cast("bigint"))


# Parts into which the rows of each user are dealt when contaminated users are removed.
USER_PARTS = 32


def exclude_contaminated(valid: DataFrame, summary: DataFrame, parts: int = USER_PARTS) -> DataFrame:
    """Valid rows of users seen in one arm only, repeats kept.

    An anti-join on the user and a part number taken from the row: a user who holds a large
    share of the log (a crawler, say) is spread over ``parts`` tasks. Only the ids of
    contaminated users are repeated, once per part.
    """
    part = F.pmod(F.xxhash64("event_timestamp", "converted"), F.lit(parts)).cast("int")
    removed = summary.where(is_contaminated()).select(
        "user_id", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return valid.withColumn("part", part).join(removed, ["user_id", "part"], "left_anti").select(*EXPOSURE_COLUMNS)


def first_exposure(summary: DataFrame, pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> DataFrame:
    """Each clean user's first valid exposure, whole, one row per user."""
    return summary.where(is_clean()).select(
        "user_id",
        F.col("first.event_timestamp").alias("event_timestamp"),
        arm_label(pairs).alias("experiment_group"),
        page_label(pairs).alias("landing_page"),
        F.col("first.converted").alias("converted"),
    )


def country_per_user(countries: DataFrame) -> DataFrame:
    """The user's country when their rows hold exactly one distinct non-NULL value, else NULL."""
    return (countries.where(F.col("country").isNotNull())
            .groupBy("user_id").agg(F.min("country").alias("lo"), F.max("country").alias("hi"))
            .select("user_id", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("country")))


def attach_country(first: DataFrame, lookup: DataFrame) -> DataFrame:
    """First exposures joined with a one-row-per-user ``(user_id, country)`` lookup."""
    return (first.join(lookup, "user_id", "left")
            .select("user_id", "experiment_group", "landing_page", "converted", "country"))


def country_enrichment(first: DataFrame, countries: DataFrame) -> DataFrame:
    """First exposures with the user's country attached and the timestamp dropped.

    Both sides are grouped by ``user_id`` already, so the left join needs no further
    shuffle; no user gains or loses a row.
    """
    return attach_country(first, country_per_user(countries))


def experiment_results(enriched: DataFrame, unknown: str = UNKNOWN_COUNTRY) -> DataFrame:
    """The final one-row-per-user table: a missing country becomes ``Unknown``."""
    return enriched.select("user_id", "experiment_group", "landing_page", "converted",
                           F.coalesce(F.col("country"), F.lit(unknown)).alias("country"))


def cohort_filter(results: DataFrame, arm: str = "treatment", country: str | None = "US") -> DataFrame:
    """Clean users of one arm, optionally within one country (exact match)."""
    cond = F.col("experiment_group") == F.lit(arm)
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    return results.where(cond)


def cleaning_attrition(summary: DataFrame) -> DataFrame:
    """Rows and users lost at each cleaning stage, from a summary over the whole log.

    ``raw_rows = null_id_rows + invalid_rows + contaminated_rows + later_rows + clean_users``.
    """
    has_id = F.col("user_id").isNotNull()

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return summary.agg(
        total(F.col("rows")).alias("raw_rows"),
        total(F.when(~has_id, F.col("rows"))).alias("null_id_rows"),
        total(F.when(has_id, F.col("rows") - F.col("valid_rows"))).alias("invalid_rows"),
        F.count_if(is_contaminated()).cast("bigint").alias("contaminated_users"),
        total(F.when(is_contaminated(), F.col("valid_rows"))).alias("contaminated_rows"),
        total(F.when(is_clean(), F.col("valid_rows") - 1)).alias("later_rows"),
        F.count_if(is_clean()).cast("bigint").alias("clean_users"),
    )


# Ways to treat users with several exposures: as the readout does, by the first arm seen, or
# with conversions of later exposures counted.
POLICIES = ("excluded", "first_touch", "ever_converted")


def policy_totals(valid: DataFrame, pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> DataFrame:
    """``policy, nc, nt, xc, xt``: users and conversions per arm under each of ``POLICIES``.

    * ``excluded``: contaminated users are removed and first exposures decide.
    * ``first_touch``: contaminated users stay, in the arm and with the outcome of their earliest
      valid row (no time last; ties go to the smaller ``converted``, then to control).
    * ``ever_converted``: the users of ``excluded``, converted if any of their valid rows is.

    All three come from one row per user, so the log is read and shuffled once.
    """
    ts = F.col("event_timestamp")
    users = valid.withColumn("arm", arm_index(pairs)).groupBy("user_id").agg(
        F.min("arm").alias("arm_lo"), F.max("arm").alias("arm_hi"), F.max("converted").alias("ever"),
        F.min(F.struct(ts.isNull().alias("ts_missing"), ts.alias("ts"), "converted", "arm")).alias("first"))
    clean = F.col("arm_lo") == F.col("arm_hi")
    counted = dict(zip(POLICIES, ((clean, F.col("first.converted")), (F.lit(True), F.col("first.converted")),
                                  (clean, F.col("ever"))), strict=True))
    totals = []
    for policy, (included, converted) in counted.items():
        for i, arm in enumerate("ct"):
            chosen = included & (F.col("first.arm") == i)
            totals += [F.count_if(chosen).alias(f"{policy}_n{arm}"),
                       F.coalesce(F.sum(F.when(chosen, converted)), F.lit(0)).cast("bigint").alias(f"{policy}_x{arm}")]
    rows = [F.struct(F.lit(policy).alias("policy"), *[F.col(f"{policy}_{n}").alias(n) for n in ("nc", "nt", "xc", "xt")])
            for policy in POLICIES]
    return users.agg(*totals).select(F.inline(F.array(*rows)))
