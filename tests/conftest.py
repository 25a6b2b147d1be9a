"""Fixtures shared by the tests."""

from functools import partial

import pytest

from tests.awkward import write_edge_case_feeds
from tests.support import get_data_folder
from txnsieve.model.scoring import SCORING_INPUTS
from txnsieve.queries.feeds import score_cards
from txnsieve.session import build_session
from txnsieve.sources.literals import small_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone; results must not depend on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory):
    """Return a folder containing copies of the feeds with injected edge cases."""
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_feeds(get_data_folder("sf0.001"), folder)
    return folder


@pytest.fixture(scope="session", params=["plain", "awkward"])
def feeds(request):
    """Parametrize tests over the standard and edge-case feed folders."""
    return (
        get_data_folder("sf0.01")
        if request.param == "plain"
        else request.getfixturevalue("awkward_feeds")
    )


@pytest.fixture(scope="session")
def card_scoring(spark):
    """Score the small card feed once per test session, retaining the label column."""
    return score_cards(spark, get_data_folder("sf0.001"), *SCORING_INPUTS, "isfraud")


@pytest.fixture(scope="session")
def card_scores(card_scoring):
    """Return the scored card rows as a pandas DataFrame sorted by transaction id."""
    return (
        card_scoring.rows.toArrow()
        .to_pandas()
        .sort_values("transaction_id", ignore_index=True)
    )
