"""Test the jobs that parse JSON against synthetic malformed and pathological documents."""

from datetime import datetime
from decimal import Decimal

from tests.compare import collect_sorted_tuples
from tests.datasets import write_dataset
from tiffinhouse.plans.builds import dm_users, fct_delivery
from tiffinhouse.staging.records import delivery_typed_fields

STAGED = datetime(2024, 1, 1)
LATER = datetime(2024, 2, 1)


def user(extra="null", key='"a"'):
    return f'{{"_id": {key}, "extra": {extra}, "login": "l", "name": "n"}}'


TRAILING_GARBAGE_JSON = user() + ",null]} junk"
DEEPLY_NESTED_JSON = user("[" * 1100 + "0.12345678901234567891" + "]" * 1100)
EXCESSIVELY_NESTED_JSON = user("[" * 100_000 + "]" * 100_000)
LONG_NUMBER_JSON = user("7" * 5000)


def make_staging_rows(texts):
    return [
        {"id": n, "object_id": str(n), "object_value": text, "update_ts": STAGED}
        for n, text in enumerate(texts)
    ]


def feed(texts):
    return [
        {
            "collection_name": "users",
            "object_id": str(n),
            "document": text,
            "update_ts": LATER,
        }
        for n, text in enumerate(texts)
    ]


def test_validates_entire_user_document_and_preserves_numeric_ids(spark, tmp_path):
    keys = ["12345678901234567890.25", "10000000.5"]
    texts = [
        TRAILING_GARBAGE_JSON,
        DEEPLY_NESTED_JSON,
        EXCESSIVELY_NESTED_JSON,
        LONG_NUMBER_JSON,
        *(user(key=key) for key in keys),
    ]
    users_df = dm_users(
        spark, write_dataset(tmp_path, user_docs=make_staging_rows(texts)).folder
    )
    assert collect_sorted_tuples(users_df.select("id", "user_id")) == list(
        enumerate(["a", "a", "a", *keys], 1)
    )


def test_parses_and_preserves_very_long_json_keys(spark, tmp_path):
    long_key = '"' + 'k\\":7é' * 20_000 + '"'
    long_key_json = f'{{{long_key}:1.50,"b":[{long_key},{{{long_key}:null}}]}}'
    valid_docs = [
        user(long_key_json),
        f"{{{long_key} : 1, {user()[1:]}",
        user(key=long_key_json),
    ]
    invalid_docs = [
        user(f"[{long_key}: 1]"),
        user(f"{long_key}: 1"),
        user(f"{{{long_key}}}"),
        user(long_key_json)[:70_000],
    ]
    users_df = dm_users(
        spark,
        write_dataset(
            tmp_path, user_docs=make_staging_rows(valid_docs + invalid_docs)
        ).folder,
    )
    assert collect_sorted_tuples(users_df.select("id", "user_id")) == [
        (0, "a"),
        (1, "a"),
        (2, long_key_json),
    ]


def test_rating_just_below_midpoint_rounds_down(spark, tmp_path):
    delivery_json = '{"delivery_id": "d", "sum": 2.6749999999999999999e0, "rate": 4.4999999999999999999e0, "tip_sum": 0}'
    folder = write_dataset(
        tmp_path, delivery_docs=[{"id": 1, "data": delivery_json, "update_ts": STAGED}]
    ).folder
    assert collect_sorted_tuples(
        delivery_typed_fields(spark, folder).select("sum", "rate")
    ) == [(Decimal("2.67"), Decimal("4.5"))]
    assert collect_sorted_tuples(fct_delivery(spark, folder).select("sum", "rate")) == [
        (3, 4)
    ]
