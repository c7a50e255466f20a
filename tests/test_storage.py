"""Test storage commits, merges, constraints and state."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from tiffinhouse.catalog import Table
from tiffinhouse.catalog.table import non_negative_checks, zero_defaults
from tiffinhouse.storage.scratch import new_scratch_path

DISHES = Table(
    "test",
    "dishes",
    {"id": "bigint", "name": "string", "price": "int", "stock": "int"},
    key=("name",),
    generated_id=True,
    nullable=("name",),
    checks=non_negative_checks("price"),
    defaults=zero_defaults("stock"),
)


def test_table_definition_rejects_unknown_columns():
    with pytest.raises(ValueError, match="colour"):
        replace(DISHES, key=("colour",))


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "trial")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "trial")
