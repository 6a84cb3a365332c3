"""Registry of queries by name, with their DuckDB reference SQL where available."""

from availcast.cli import discover_commands
from availcast.jobs import results_sql as jobs_sql
from availcast.plans import (
    audiences_sql,
    deals_sql,
    forecasts_sql,
    performance_sql,
    planning_sql,
    pricing_sql,
    traffic_sql,
)
from availcast.streaming import results_sql as streams_sql

QUERIES = discover_commands()
SQL_MODULES = (
    traffic_sql,
    performance_sql,
    audiences_sql,
    pricing_sql,
    planning_sql,
    forecasts_sql,
    deals_sql,
    jobs_sql,
    streams_sql,
)
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}
