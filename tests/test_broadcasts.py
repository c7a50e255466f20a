"""Test that the data a load broadcasts through the driver stays bounded as its tables grow."""

from tiffinhouse.operators import joins


def get_broadcast_row_counts(df):
    """Execute the DataFrame and return the row count of each broadcast exchange in its physical plan."""

    def iter_broadcast_row_counts(node):
        name, children = node.nodeName(), node.children()
        if name == "BroadcastExchange":
            yield node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan":
            yield from iter_broadcast_row_counts(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_broadcast_row_counts(node.plan())
        for index in range(children.size()):
            yield from iter_broadcast_row_counts(children.apply(index))

    df.collect()
    return list(iter_broadcast_row_counts(df._jdf.queryExecution().executedPlan()))


def test_split_by_keys_broadcasts_bounded_filter_for_large_key_set(spark):
    candidates_df, unmatched_df = joins.split_by_keys(
        spark.range(900_000), spark.range(0, 900_000, 3), ["id"]
    )
    count_exprs = ("count_if(id % 3 = 0)", "count_if(id % 3 != 0)")
    assert (
        max(get_broadcast_row_counts(candidates_df.selectExpr(*count_exprs))) <= 2**17
    )
    true_positives, false_positives = candidates_df.selectExpr(*count_exprs).first()
    assert true_positives == 300_000 and false_positives < 6_000
    assert unmatched_df.selectExpr(*count_exprs).first() == (
        0,
        600_000 - false_positives,
    )
