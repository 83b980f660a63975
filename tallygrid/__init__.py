"""Dense product-by-day revenue reporting on sales with duplicate ingestions, built on Apache Spark."""

from tallygrid.period import Period
from tallygrid.plans.report import revenue_report
from tallygrid.session import create_session
from tallygrid.sinks.published import PublishedTable
from tallygrid.sources.shop import Shop

__all__ = ["Period", "PublishedTable", "Shop", "create_session", "revenue_report"]
