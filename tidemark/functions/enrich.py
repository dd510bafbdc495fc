"""Derived business columns of the enriched customer table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue tiers: lower bound of annual revenue and tier name, highest first.
REVENUE_TIERS = ((10_000_000, "ENTERPRISE"), (5_000_000, "MID_MARKET"), (2_000_000, "COMMERCIAL"))
REVENUE_TIER_FLOOR = "STARTUP"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_name(col="company_name") -> Column:
    """The name in upper case; NULL when it is NULL or empty."""
    return F.upper(F.nullif(_c(col), F.lit("")))


def region_code(col="region") -> Column:
    """First character of the region, upper-cased; NULL when it is NULL or empty."""
    return F.upper(F.substring(F.nullif(_c(col), F.lit("")), 1, 1))


def revenue_tier(col="annual_revenue", tiers=REVENUE_TIERS, floor=REVENUE_TIER_FLOOR) -> Column:
    """Tier of the revenue (NULL counts as 0) by the first lower bound it reaches."""
    rev = F.coalesce(_c(col), F.lit(0))
    out = None
    for bound, name in tiers:
        out = (F.when(rev >= F.lit(bound), F.lit(name)) if out is None
               else out.when(rev >= F.lit(bound), F.lit(name)))
    return out.otherwise(F.lit(floor))


def revenue_per_employee(revenue="annual_revenue", employees="employee_count") -> Column:
    """Revenue over headcount; 0 when headcount is NULL or not positive or revenue is NULL."""
    rev, emp = _c(revenue), _c(employees)
    return (F.when((emp > 0) & rev.isNotNull(), rev.cast("double") / emp.cast("double"))
            .otherwise(F.lit(0.0)))


ENRICHMENT_RULES = {
    "company_name_upper": upper_name,
    "region_code": region_code,
    "revenue_tier": revenue_tier,
    "revenue_per_employee": revenue_per_employee,
}
