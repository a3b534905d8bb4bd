"""The command line, run in-process on the test session."""

from __future__ import annotations

from salescope.cli import main
from salescope.sinks.store import ResultStore

# Made-up export rows.
EXPORT = """SKU,Category,Qty,Amount,ship-state
A-1,Tops,2,10.50,North
B-2,Shoes,1,5.00,South
A-1,Tops,1,4.50,North
"""


def test_publish_stream_batch_report(spark, tmp_path, capsys):
    export = tmp_path / "export.csv"
    export.write_text(EXPORT)
    store, topic, checkpoint = str(tmp_path / "store"), str(tmp_path / "topic"), str(tmp_path / "ck")
    assert main(["publish", "--input", str(export), "--topic-folder", topic], spark) == 0
    assert main(["stream", "--topic-folder", topic, "--store", store, "--checkpoint", checkpoint, "--timing"], spark) == 0
    assert main(["batch", "--input", str(export), "--single-line", "--store", store, "--timing"], spark) == 0
    assert main(["report", "--store", store, "--input", str(export)], spark) == 0
    out = capsys.readouterr().out
    assert "published 3 messages" in out
    assert "streaming run: 3 messages" in out
    assert "batch run: 3 rows" in out
    assert "== comparison" in out and "== runtime_labels" in out
    results = ResultStore(spark, store)
    assert {r["sku"]: r["total_revenue"] for r in results.read("batch_top_revenue").collect()} == {"A-1": 15.0, "B-2": 5.0}
    assert {r["sku"]: r["total_revenue"] for r in results.read("streaming_top_revenue").collect()} == {"A-1": 15.0, "B-2": 5.0}
    assert sorted(r["processing_type"] for r in results.read("performance_metrics").collect()) == ["batch", "streaming"]
