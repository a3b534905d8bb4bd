"""The sales report: stored streaming versus batch top-ten SKU revenue, with
average run time per mode, the best category and the top categories and
states. Each part is a lazy DataFrame; nothing is collected to build it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salescope.operators.columns import canonical_sales
from salescope.operators.reconcile import side_by_side
from salescope.operators.runlog import avg_runtime_by_mode, runtime_labels
from salescope.operators.totals import best_category, top_categories, top_states
from salescope.sinks.store import ResultStore


def build_report(
    streaming_revenue: DataFrame,
    batch_revenue: DataFrame,
    runs: DataFrame,
    sales: DataFrame,
    k: int = 10,
) -> dict[str, DataFrame]:
    """All parts of the report, by name; ``comparison`` is the main one.

    ``comparison`` matches each stored table's ``k`` highest-revenue SKUs on
    exact SKU text and shows 0 where a side lacks the SKU or holds NULL, so
    a 0 can also mean "outside that side's top k".
    """
    canonical = canonical_sales(sales)
    return {
        "comparison": side_by_side(streaming_revenue, batch_revenue, k, zero_fill=True),
        "avg_runtime": avg_runtime_by_mode(runs),
        "runtime_labels": runtime_labels(runs),
        "best_category": best_category(canonical),
        "top_categories": top_categories(canonical, k),
        "top_states": top_states(canonical, k),
    }


def store_report(store: ResultStore, report: dict[str, DataFrame]) -> DataFrame:
    """Write every part of the report as table ``report_<part>``; returns the comparison."""
    for part, frame in report.items():
        store.replace(f"report_{part}", frame)
    return store.read("report_comparison")
