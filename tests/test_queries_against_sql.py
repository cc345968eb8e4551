"""Built-in queries with equivalent SQL must match DuckDB's results for that SQL."""

from pathlib import Path

import pytest

from marginwise.jobs.publish import publish_summary
from marginwise.plans import sql
from marginwise.plans.catalog import get_builtin_queries
from marginwise.session import run_concurrently
from marginwise.sources.database import Database
from tests import tables
from tests.physical_plans import every_plan_checked

QUERIES = get_builtin_queries()
SQL_STATEMENTS = sql.load_statements()


@pytest.fixture(autouse=True)
def scalable_plans():
    with every_plan_checked():
        yield


@pytest.fixture(scope="module")
def data_dirs(spark, data_root, tmp_path_factory):
    """Return dataset paths. The summary is published except in "generated", where queries build it."""
    paths = {"generated": str(data_root / "sf0.001")}
    for label, table_data in {
        "messy": tables.generate_messy_tables(),
        "empty": tables.EMPTY_TABLES,
    }.items():
        paths[label] = tables.write_raw_tables(
            tmp_path_factory.mktemp(label), table_data
        )
        tables.write_raw_tables(Path(paths[label]), {"price_list_changes": []})
        tables.write_delivery(
            paths[label], tables.MESSY_DELIVERY if label == "messy" else {}
        )
        publish_summary(Database(spark, paths[label]))
    return paths


@pytest.fixture(scope="module")
def sessions(spark, data_dirs):
    """Create one session per dataset to isolate temporary views."""
    return {label: spark.newSession() for label in data_dirs}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_sql_preserves_schema_on_empty_tables(spark, data_dirs, name):
    messy_df, empty_df = (
        QUERIES[name](spark, data_dirs[label]) for label in ("messy", "empty")
    )
    assert messy_df.dtypes == empty_df.dtypes
    assert len(messy_df.collect()) >= max(1, len(empty_df.collect()))
