"""Tenants over time: who already has a later lease, and whose name must go.

Tenants are compared by name key, so case, spacing and accent encoding do not
matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bailwatch.functions.dates import parse_day_first
from bailwatch.functions.leases import AS_WRITTEN, on_watchlist
from bailwatch.functions.text import with_name_key
from bailwatch.plans.leases import register_rows, with_lease_type

ERASED_NAME = "Locataire effacé"


def followed_leases(leases: DataFrame, joined: DataFrame, as_of: Column) -> DataFrame:
    """Watchlist leases whose mandate has a lease with a later end date.

    Per mandate only its different end dates and tenants are compared with the
    lease, so a mandate with many leases forms no pairs.
    """
    mandate = ["portfolio_id", "mandate_id"]
    later = F.lead("end_date").over(Window.partitionBy(*mandate).orderBy("end_date"))
    dates = leases.select(*mandate, "end_date").distinct().select("*", later.alias("next_end_date"))
    last_of_tenant = with_name_key(leases, "tenant", "_key").groupBy(*mandate, "_key").agg(F.max("end_date").alias("_last"))
    watched = with_lease_type(joined.where(on_watchlist("type_code", "end_date", as_of)), AS_WRITTEN)
    followed = watched.join(dates.where("next_end_date is not null"), [*mandate, "end_date"])
    return with_name_key(followed, "tenant", "_key").join(last_of_tenant, [*mandate, "_key"], "left").select(
        "portfolio_id", "row_no", "mandate_id", "lease_type", "tenant", "end_date", "next_end_date",
        F.coalesce(F.col("_last") > F.col("end_date"), F.lit(False)).alias("same_tenant"))


def erase_expired_tenants(register_sheet: DataFrame, keep_from: Column) -> DataFrame:
    """The register with the names of tenants replaced whose leases all ended
    before ``keep_from``, in every portfolio; ``erased`` marks these rows. A
    lease without a readable end date keeps its tenant's name."""
    keyed = with_name_key(register_rows(register_sheet).where("c0 is not null"), "tenant", "_key")
    ended = F.coalesce(parse_day_first("c19") < keep_from, F.lit(False))
    expired = keyed.where("_key is not null").groupBy(F.col("_key").alias("_expired")).agg(
        F.bool_and(ended).alias("_ended")).where("_ended").select("_expired")
    sheet = with_name_key(register_sheet.dropDuplicates(["portfolio_id", "row_no"]), "c3", "_key")
    erased = F.col("_expired").isNotNull()
    # lines without a name match nothing; a null key would bring them all to one task
    at = F.when(F.col("_key").isNull(), F.xxhash64("portfolio_id", "row_no")).otherwise(F.xxhash64("_key"))
    same_name = (F.col("_at") == F.col("_expired_at")) & (F.col("_key") == F.col("_expired"))
    return sheet.withColumn("_at", at).join(expired.withColumn("_expired_at", F.xxhash64("_expired")), same_name, "left").select(
        "portfolio_id", "row_no", "c0", F.when(erased, ERASED_NAME).otherwise(F.col("c3")).alias("c3"), "c17", "c19",
        erased.alias("erased"))
