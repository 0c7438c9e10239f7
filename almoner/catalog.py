"""Registry of named queries that run against a folder of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from almoner.jobs.appeals import queries as appeals
from almoner.jobs.branches import queries as branches
from almoner.jobs.cleanup import queries as cleanup
from almoner.jobs.incremental import queries as incremental
from almoner.jobs.ingest import queries as ingest
from almoner.jobs.privacy import queries as privacy
from almoner.plans.campaigns import queries as campaigns
from almoner.plans.churches import queries as churches
from almoner.plans.contacts import queries as contacts
from almoner.plans.donors import queries as donors
from almoner.plans.forecasts import queries as forecasts
from almoner.plans.gifts import queries as gifts
from almoner.plans.quality import queries as quality

_ANALYSES = (gifts, donors, campaigns, churches, contacts, quality, forecasts)
_JOBS = (ingest, incremental, branches, appeals, cleanup, privacy)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_ANALYSES, *_JOBS)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
