"""Fresh schemas for the tables a job writes.

Every job run gets schemas with a unique name, stored under the shared state
folder, so runs never collide with each other or with folders left by an
earlier session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerflow.plans.layers import STAGES
from ledgerflow.session import run_token, state_root
from ledgerflow.sources.catalog import ensure_schema


def _location(spark: SparkSession, schema: str) -> str:
    return f"{state_root(spark)}/ledgerflow-tables/{schema}.db"


def fresh_schema(spark: SparkSession, label: str) -> str:
    """Create and return a new, empty schema named after ``label``."""
    name = f"lf_{label}_{run_token()}"
    ensure_schema(spark, name, _location(spark, name))
    return name


def fresh_prefix(spark: SparkSession, label: str) -> str:
    """A new layer prefix whose bronze, silver and gold schemas exist."""
    prefix = f"lf_{label}_{run_token()}"
    for stage in STAGES:
        schema = f"{prefix}_{stage}"
        ensure_schema(spark, schema, _location(spark, schema))
    return prefix
