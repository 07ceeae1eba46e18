"""Portfolio and tenant analytics over the rebuilt leases of every portfolio."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.functions.dates import as_date
from bailwatch.jobs import DEFAULT_AS_OF
from bailwatch.jobs.leases import model
from bailwatch.operators.components import connected_components
from bailwatch.operators.joins import spread_join
from bailwatch.plans import analytics as plan
from bailwatch.session import store

DEFAULT_TOP_K = 20
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SAMPLE_SEED = 42


def lease_type_mix(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Leases per portfolio and decoded type, and how many run on ``as_of``."""
    return plan.lease_type_mix(model(spark, tables_dir).leases(), as_date(as_of))


def top_portfolios_by_watchlist(spark: SparkSession, tables_dir: str,
                                as_of: dt.date = DEFAULT_AS_OF, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` portfolios with the most watchlist rows on ``as_of``."""
    return plan.top_portfolios_by_watchlist(model(spark, tables_dir).watchlist(as_date(as_of)), k)


def tenant_exposure(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant across portfolios: leases, portfolios and watchlist rows."""
    m = model(spark, tables_dir)
    return plan.tenant_exposure(m.leases(), m.address_book(), as_date(as_of))


def tenant_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenants written in several spellings of one name."""
    return plan.tenant_name_variants(model(spark, tables_dir).leases())


def approx_distinct_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tenants per portfolio."""
    return plan.approx_distinct_tenants(model(spark, tables_dir).leases())


def approx_days_to_end_quantiles(spark: SparkSession, tables_dir: str,
                                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of days to lease end."""
    return plan.approx_days_to_end_quantiles(model(spark, tables_dir).leases(), as_date(as_of))


def sampled_watchlist_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                            fraction: float = DEFAULT_SAMPLE_FRACTION,
                            seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the watchlist rows."""
    return plan.sampled_watchlist(model(spark, tables_dir).joined(), as_date(as_of), fraction, seed)


def tenant_link_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leases grouped by chains of shared mandates and shared tenants."""
    return lease_link_groups(model(spark, tables_dir).leases())


def lease_link_groups(leases: DataFrame) -> DataFrame:
    """``(portfolio_id, row_no, group_portfolio_id, group_row_no,
    group_size)``: a lease is linked to the leases of its mandate and to
    those of its tenant key in any portfolio; groups are the connected
    components, named by their smallest ``(portfolio_id, row_no)``.

    The leases of one mandate always share a group, so the components are
    found over mandates, linked through the tenant keys of their leases;
    that graph is smaller than the lease table. A lease without a mandate
    stands for itself.
    """
    lease = F.struct("portfolio_id", "row_no")
    own = F.when(F.col("mandate_id").isNull(), lease)
    unit = F.struct(F.col("portfolio_id").alias("p"), F.col("mandate_id").alias("m"),
                    own.alias("lease"))
    units = leases.select("portfolio_id", "row_no", "tenant", unit.alias("unit"))
    tenants = plan.with_tenant_key(units).select("unit", F.col("tenant_key").alias("key"))
    labels = connected_components(units.select(F.col("unit").alias("node")),
                                  tenants.select(F.col("unit").alias("node"), "key"))
    labelled = store(units.join(labels, units["unit"] == labels["node"]).select(
        "portfolio_id", "row_no", "label"), "lease_labels")
    groups = labelled.groupBy("label").agg(F.min(lease).alias("_first"),
                                           F.count(F.lit(1)).alias("group_size"))
    # common names can link most leases into one group
    return spread_join(labelled, groups, "label", ["portfolio_id", "row_no"]).select(
        "portfolio_id", "row_no", F.col("_first.portfolio_id").alias("group_portfolio_id"),
        F.col("_first.row_no").alias("group_row_no"), "group_size")


def lease_type_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested codes for leases whose type code is missing or unknown."""
    return plan.impute_lease_types(model(spark, tables_dir).leases())


def near_duplicate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-book entries that spell one place in several ways."""
    return plan.near_duplicate_addresses(model(spark, tables_dir).address_book())
