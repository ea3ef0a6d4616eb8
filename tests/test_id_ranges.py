"""A batch's ID range filter selects exactly the stored IDs in range, using few comparisons."""

from __future__ import annotations

import re
from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwatch.feeds import TRANSACTIONS
from tillwatch.streaming.silver import SilverTable


def _make_transaction_ids(prefixes: range, serials: range) -> list[tuple[str]]:
    return [
        (f"TXN-{prefix:08d}-{serial:05d}",) for prefix in prefixes for serial in serials
    ]


def test_range_filter_matches_ids_with_few_comparisons(spark, lake):
    prefixes = range(2, 202, 2)
    stored_ids = _make_transaction_ids(range(204), range(5))
    batch_df = spark.createDataFrame(
        _make_transaction_ids(prefixes, range(1, 4, 2)), "transaction_id string"
    )
    with patch.object(F, "expr", side_effect=expr) as expr_spy:
        range_filter = SilverTable(lake, TRANSACTIONS)._near(batch_df)
    matched_df = spark.createDataFrame(stored_ids, batch_df.schema).filter(range_filter)
    assert sorted(matched_df.collect()) == _make_transaction_ids(prefixes, range(1, 4))

    python_expr = re.sub(
        "AND|OR", lambda match: match[0].lower(), expr_spy.call_args.args[0]
    )
    condition = compile(
        python_expr.replace("transaction_id", "next(reads)"), "condition", "eval"
    )
    for (stored_id,) in stored_ids:
        reads = iter([stored_id] * 200)
        eval(condition, {"reads": reads, "true": True})
        assert 200 - len(list(reads)) <= 16
