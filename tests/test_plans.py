"""Physical plans keep the intended shape: one shuffle on the key, nothing single-partition."""

import contextlib
import io
import re

from tidemark.operators.scd2 import scd2_history
from tidemark.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_history_shuffles_the_log_once_on_the_key(spark, tables):
    plan = plan_text(scd2_history(read_table(spark, tables, "landing_customers"), ["customer_id"]))
    exchanges = re.findall(r"Arguments: (\w+)\(([^)]*)\)", plan)
    shuffles = [(kind, args) for kind, args in exchanges if kind in ("hashpartitioning", "rangepartitioning",
                                                                      "SinglePartition")]
    assert len(shuffles) == 1 and shuffles[0][0] == "hashpartitioning"
    assert shuffles[0][1].startswith("customer_id")
    assert "SinglePartition" not in plan


def test_history_with_a_hot_key_has_no_single_partition_exchange(spark, tables):
    plan = plan_text(scd2_history(read_table(spark, tables, "landing_customers"), ["customer_id"],
                                  hot_rows=50))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(customer_id" in plan and "_tm_sub" in plan
