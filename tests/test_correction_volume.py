"""Tests that geocoding and correction joins shuffle only the necessary rows."""

import pytest
from lotline.operators.lookup import BROADCAST_LIMIT_CONF, Lookup
from lotline.plans.inputs import InputTables


@pytest.fixture
def rows_passed_to(monkeypatch):
    """Provide a function that spies on a method and returns a list recording each call's input row count."""

    def spy_on(cls: type, method_name: str) -> list[int]:
        row_counts = []
        original_method = getattr(cls, method_name)

        def record_row_count(self, df, *args):
            row_counts.append(df.count())
            return original_method(self, df, *args)

        monkeypatch.setattr(cls, method_name, record_row_count)
        return row_counts

    return spy_on


def test_each_fallback_lookup_shuffles_fewer_rows(
    spark, town_dir, configure, rows_passed_to
):
    inputs = InputTables(spark, town_dir)
    permits_df = inputs.city_permits()
    gazetteer = inputs.gazetteer()
    expected = sorted(gazetteer.locate(permits_df).collect(), key=str)
    configure(BROADCAST_LIMIT_CONF, 100)
    shuffled_row_counts = rows_passed_to(Lookup, "_salted_join")
    assert sorted(gazetteer.locate(permits_df).collect(), key=str) == expected
    parcel_id_count, address_count, street_count = shuffled_row_counts
    assert len(expected) == parcel_id_count > address_count > street_count


def test_sparse_join_matches_left_join_and_shuffles_few_rows(
    spark, configure, rows_passed_to
):
    configure(BROADCAST_LIMIT_CONF, 1000)
    lookup_df = spark.range(100).selectExpr("id * 100 AS key", "id AS value")
    input_df = spark.range(10_000).selectExpr("id", "nullif(int(id), 1) AS key")
    shuffled_row_counts = rows_passed_to(Lookup, "_salted_join")
    joined_df = Lookup.build(lookup_df, "key").join_sparse(input_df)
    assert sorted(joined_df.collect(), key=str) == sorted(
        input_df.join(lookup_df, "key", "left").collect(), key=str
    )
    assert 100 <= sum(shuffled_row_counts) < 1000
