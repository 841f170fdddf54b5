"""Tests for JDBC sources, using an embedded in-memory Derby database (bundled with Spark)."""

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from marketlake import schemas
from marketlake.expected import load_expected_sql
from marketlake.jobs import JOBS
from marketlake.operators.frames import literal_rows
from marketlake.plans.gold.replenishment import source_sales_per_product
from marketlake.plans.ingest.copies import domain_onboarding, source_columns
from marketlake.plans.silver.domains import publish_source_view
from marketlake.plans.silver.publish import silver_customers
from marketlake.sources import FileSource, JdbcSource, MixedSource
from marketlake.sources.jdbc import Dialect
from tests.support import assert_matches_sql, assert_rows, final_plan

EXPECTED = load_expected_sql()


def _create_table(df, url: str, table: str) -> None:
    """Create and load a table. Nulls use a sentinel: Spark binds them as CLOBs, which Derby rejects."""
    columns_ddl = ", ".join(f'"{name}" VARCHAR(30000)' for name in df.columns)
    statement = _connect(df.sparkSession, url).createStatement()
    statement.execute(f'CREATE TABLE "{table}" ({columns_ddl})')
    df.fillna("<null>").write.jdbc(url, f'"{table}"', "append")
    for name in df.columns:
        statement.execute(
            f"""UPDATE "{table}" SET "{name}" = NULL WHERE "{name}" = '<null>'"""
        )


def _connect(spark, url: str):
    return spark._jvm.java.sql.DriverManager.getConnection(url)


@pytest.fixture(scope="module")
def files(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def new_url(spark, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    return lambda: f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="module")
def url(spark, files, new_url) -> str:
    url = new_url()
    for table in schemas.RAW_TABLES:
        _create_table(FileSource(spark, files).table(table), url, table)
    return url


@pytest.fixture
def database(spark, url) -> JdbcSource:
    return JdbcSource(spark, url, schema="APP", slices=4)


@pytest.mark.parametrize(
    "name",
    [
        "source_columns",
        "raw_layer_copy",
        "transactions_federated_views",
        "logistics_federated_views",
        "silver_order_items",
        "typed_reviews",
        "typed_geolocation",
        "validated_sales",
        "source_sales_per_product",
        "replenishment_gold",
    ],
)
def test_jdbc_source_results_match_file_source(spark, database, files, name):
    assert_matches_sql(JOBS[name](spark, database), files, EXPECTED[name])


def test_integrity_check_supports_mixed_jdbc_and_file_sources(spark, database, files):
    mixed_source = MixedSource(
        spark, {"raw_reviews": database}, others=FileSource(spark, files)
    )
    name = "review_order_integrity_check"
    assert_matches_sql(JOBS[name](spark, mixed_source), files, EXPECTED[name])


@pytest.mark.parametrize("compares_exactly", [True, False])
def test_views_use_partitioned_reads_and_predicate_pushdown(
    spark, url, compares_exactly
):
    dialect = Dialect(tell_apart=None) if compares_exactly else Dialect()
    database = JdbcSource(spark, url, schema="APP", slices=4, dialect=dialect)
    plan = final_plan(silver_customers(spark, database).select("customer_state"))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert len(scans) == 4
    assert all(
        "customer_id IS NOT NULL" in scan and "customer_city" not in scan
        for scan in scans
    )
    assert ("Filter " not in plan) == compares_exactly


def test_view_includes_rows_inserted_after_publishing(spark, new_url):
    url = new_url()
    account = ("c1", "u1", "01234", "Vale", "XA")
    account_df = literal_rows(spark, [account], schemas.TABLES["raw_customers"])
    _create_table(account_df, url, "accounts")
    database = JdbcSource(
        spark, url, schema="APP", table_names={"raw_customers": "accounts"}
    )
    silver_customers(spark, database)
    statement = _connect(spark, url).createStatement()
    statement.execute('INSERT INTO "accounts" SELECT * FROM "accounts"')
    assert spark.table("silver.silver_customers").count() == 2


def test_aggregation_is_pushed_down_when_dialect_supports_regex(spark, url, files):
    _connect(spark, url).createStatement().execute(
        "CREATE FUNCTION REWRITE(t VARCHAR(30000), p VARCHAR(200), r VARCHAR(9)) "
        "RETURNS VARCHAR(30000) PARAMETER STYLE JAVA NO SQL LANGUAGE JAVA "
        "EXTERNAL NAME 'org.apache.commons.lang3.RegExUtils.replaceFirst'"
    )
    dialect = Dialect(regex_test="REWRITE({text}, '{pattern}', 'MATCH') = 'MATCH'")
    totals_df = source_sales_per_product(
        spark, JdbcSource(spark, url, dialect=dialect, slices=3)
    )
    assert_matches_sql(totals_df, files, EXPECTED["source_sales_per_product"])
    plan = final_plan(totals_df)
    assert "numPartitions=3" in plan
    assert "HashAggregate" not in plan and "Filter " not in plan


def _make_jdbc_source(spark, url: str, *statements: str) -> JdbcSource:
    for statement in statements:
        _connect(spark, url).createStatement().execute(statement)
    return JdbcSource(spark, url, schema="APP", slices=4)


def test_database_view_is_published_without_spark_join(spark, new_url):
    url = new_url()
    database = _make_jdbc_source(
        spark,
        url,
        "CREATE TABLE O (ID VARCHAR(9))",
        "CREATE TABLE P (ID VARCHAR(9), PAID DOUBLE)",
        "INSERT INTO O VALUES 'a', 'b', 'c'",
        "INSERT INTO P VALUES ('a', 1), ('a', NULL), ('b', 2)",
        "CREATE VIEW SALES AS SELECT O.ID, PAID FROM O JOIN P ON O.ID = P.ID",
    )
    profile_df = publish_source_view(spark, database, "SALES")
    assert "Join" not in final_plan(profile_df)
    assert_rows(profile_df, [("ID", 1, "string", 3, 0), ("PAID", 2, "double", 3, 1)])
    _make_jdbc_source(spark, url, "INSERT INTO P VALUES ('c', 3)")
    assert spark.table("silver.sales").count() == 4


def test_undeclared_table_can_be_listed_and_onboarded(spark, new_url):
    database = _make_jdbc_source(
        spark,
        new_url(),
        "CREATE TABLE NOTES (BODY CLOB, ID BIGINT, TITLE VARCHAR(9))",
        "INSERT INTO NOTES VALUES ('x', 1, 'a'), (NULL, 2, ''), ('z', NULL, NULL)",
    )
    columns = [("BODY", 1, "string"), ("ID", 2, "bigint"), ("TITLE", 3, "string")]
    assert_rows(
        source_columns(spark, database, ["NOTES"]), [("NOTES", *c) for c in columns]
    )
    report_df = domain_onboarding(spark, database, domain="legal", names=["NOTES"])
    assert_rows(
        report_df, [("NOTES", *column, 3, 1, "legal", "raw") for column in columns]
    )


@pytest.mark.parametrize("shape", ["{:05d}", "order's\\{:04d}"])
def test_partitions_are_balanced_for_any_key_format(spark, new_url, shape):
    url = new_url()
    keys = [None, *map(shape.format, range(400))]
    rows = [(key, None, None) for key in keys]
    _create_table(
        literal_rows(spark, rows, schemas.TABLES["raw_payments"]), url, "raw_payments"
    )
    database = JdbcSource(spark, url, schema="APP", slices=4)
    query_df = database.query('SELECT * FROM "raw_payments"', slice_by="order_id")
    for df in (database.table("raw_payments"), query_df):
        partition_sizes_df = (
            df.withColumn("slice", spark_partition_id()).groupBy("slice").count()
        )
        assert_rows(partition_sizes_df.select("count"), zip([101, 100, 100, 100]))
