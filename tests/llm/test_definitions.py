import duckdb
import pytest

from funnelhouse.definitions import build_definition_sql
from funnelhouse.llm import queries
from tests.compare import assert_same_table


@pytest.mark.parametrize(
    "query", [queries.repeated_substrings, queries.near_duplicates]
)
def test_query_matches_sql_definition(spark, sample_folder, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(build_definition_sql(query.__name__)).to_arrow_table()
    assert_same_table(query(spark, sample_folder).toArrow(), expected)
