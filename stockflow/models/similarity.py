"""Proposed similarity groups for materials that have none.

A material's profile is its whole master description, as the set of its words
and numbers in lower case and without accents, with its type and unit. Materials
that share a profile are proposed as one group. Where materials that already
belong to a group share the profile, the most common existing group is proposed,
so new materials join established groups; otherwise a new group is named after
the profile's lowest material ID. A material without a description is a new
group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.views import tables_of

# Accented letters of the description language and their plain forms.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def description_words(description: F.Column) -> F.Column:
    """The distinct words and numbers of the whole description, sorted."""
    text = F.translate(F.lower(description), ACCENTED, PLAIN)
    words = F.split(F.regexp_replace(text, "[^a-z0-9]+", " "), " ")
    return F.array_sort(F.array_distinct(F.array_remove(words, "")))


def profiles(zmm001: DataFrame) -> DataFrame:
    words = description_words(F.col("material_description"))
    described = F.concat_ws("|", F.array_join(words, " "), "material_type", "unit")
    return zmm001.select(
        "material_id", F.when(F.size(words) > 0, described).otherwise(F.col("material_id")).alias("profile")
    )


def material_similarity_groups(spark: SparkSession, base) -> DataFrame:
    """For each master material without a similarity group, a proposed group,
    the profile it rests on, and how many materials share the profile."""
    t = tables_of(spark, base)
    prof = profiles(t.zmm001.distinct())
    grouped = t.picps.select("material_id", "pic_number").distinct()
    members = prof.join(grouped, "material_id", "left")
    existing = (
        members.where(F.col("pic_number").isNotNull())
        .groupBy("profile", "pic_number")
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("profile")
        .agg(F.max_by("pic_number", F.struct(F.col("__n"), F.col("pic_number"))).alias("__existing"))
    )
    sizes = members.groupBy("profile").agg(
        F.count(F.lit(1)).alias("profile_members"),
        F.min(F.when(F.col("pic_number").isNull(), F.col("material_id"))).alias("__first_new"),
    )
    ungrouped = members.where(F.col("pic_number").isNull()).select("material_id", "profile")
    return (
        ungrouped.join(sizes, "profile")
        .join(existing, "profile", "left")
        .select(
            "material_id",
            F.coalesce("__existing", F.concat(F.lit("NEW-"), F.col("__first_new"))).alias("proposed_group"),
            F.col("__existing").isNotNull().alias("joins_existing_group"),
            "profile",
            "profile_members",
        )
    )
