"""An air-quality measurement warehouse on Spark.

Landed JSON is staged in tracked loads, normalized and deduplicated, loaded into a star schema
partitioned by month, and served to BI tools, analyses and models.
"""

from airshed.plans.cycle import run_cycle
from airshed.plans.ingest import ingest
from airshed.plans.ledger import DataError
from airshed.plans.per_load import run_each_load
from airshed.plans.serving import publish_views, refresh_daily_rollup
from airshed.runtime.session import build_session
from airshed.sources.landing import from_bodies, from_folder
from airshed.sources.warehouse import Warehouse

__all__ = [
    "DataError",
    "Warehouse",
    "build_session",
    "from_bodies",
    "from_folder",
    "ingest",
    "publish_views",
    "refresh_daily_rollup",
    "run_cycle",
    "run_each_load",
]
