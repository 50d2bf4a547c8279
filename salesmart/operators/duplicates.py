"""Customer records that probably belong to one person despite misspellings."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import tidy_email, tidy_name
from salesmart.operators.cleaning import latest_version

MAX_EDITS = 2
WINDOW = 12


def _without(text: Column, places: Column, edits: int) -> Column:
    """``text`` without the characters at ``places``, an ascending array of ``edits`` positions from 1."""
    starts = [F.lit(1)] + [F.get(places, F.lit(i)) + 1 for i in range(edits)]
    ends = [F.get(places, F.lit(i)) for i in range(edits)]
    pieces = [F.substr(text, start, end - start) for start, end in zip(starts, ends)]
    return F.concat(*pieces, F.substr(text, starts[-1]))


def similar_emails(emails: DataFrame, max_edits: int = MAX_EDITS, window: int = WINDOW) -> DataFrame:
    """Pairs (email, other_email, email_distance) of the distinct ``emails`` at most ``max_edits`` characters apart.

    Each address is its own partner, at distance 0; of two different ones the lesser comes first.  Addresses meet
    where the last ``window`` characters before the @ agree once ``max_edits`` of them are left out.  Edits that
    close always leave such a common rest, so only pairs whose @ itself differs can be missed.
    """
    cuts = F.array(*[F.array(*map(F.lit, places)) for places in combinations(range(1, window + 1), max_edits)])
    name = F.right(F.concat(F.lit(" " * window), F.substring_index("email", "@", 1)), F.lit(window))
    variants = emails.select("email", name.alias("name"), F.explode(cuts).alias("places"))
    # Runs of one letter leave the same rest several times.
    # An address has dozens of rests, which size estimates miss: they are joined where they are, never sent whole to every task.
    met = variants.select(F.xxhash64(_without(F.col("name"), F.col("places"), max_edits)).alias("rest"), "email").hint("merge")
    others = met.withColumnRenamed("email", "other_email")
    distance = F.levenshtein("email", "other_email", max_edits).alias("email_distance")  # -1 beyond the limit
    different = met.join(others, "rest").where("email < other_email").select("email", "other_email", distance).where("email_distance >= 0").distinct()
    return different.union(emails.select("email", F.col("email").alias("other_email"), F.lit(0)))


def duplicate_customers(feed: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of customers whose names and supplied addresses are each at most ``max_edits`` characters apart.

    Compares current versions, tidied, with names in lower case.  Customers without a name or a supplied address
    are left out: an address derived from the name would say nothing new.
    """
    current = latest_version(feed, "customer_id", "updated_at", ["customer_name", "email"])
    people = current.select("customer_id", F.lower(tidy_name(F.col("customer_name"))).alias("name"), tidy_email(F.col("email")).alias("email"))
    people = people.where("name != '' and email is not null")
    others = people.select(F.col("customer_id").alias("other_id"), F.col("name").alias("other_name"), F.col("email").alias("other_email"))
    pairs = similar_emails(people.select("email").distinct(), max_edits).join(people, "email").join(others, "other_email")
    # Holders of one address meet in both orders, holders of two addresses in one.
    once = (F.col("email") != F.col("other_email")) | (F.col("customer_id") < F.col("other_id"))
    distance = F.levenshtein("name", "other_name", max_edits)
    return pairs.where(once).select(
        F.least("customer_id", "other_id").alias("customer_id"), F.greatest("customer_id", "other_id").alias("other_customer_id"),
        distance.alias("name_distance"), "email_distance",
    ).where("name_distance >= 0")
