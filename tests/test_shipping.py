"""The Python parts of the jobs run on workers that do not have the package on their path.

The texts and pages in the script are made up for the test.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_python_operators_run_without_the_package_on_workers(tmp_path):
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "2").getOrCreate())
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir({str(tmp_path / "shared")!r})
        from martloom.functions.text import any_contains_folded, contains_folded
        from martloom.operators import pages as pg
        df = spark.createDataFrame([("GRUPO  Boticário",), ("x",)], "t string")
        assert df.filter(contains_folded("t", "grupo boticario")).count() == 1
        assert df.filter(any_contains_folded(["t", "t"], "Grupo Boticario")).count() == 1
        pages = spark.createDataFrame(
            [("s", 0, "u0", None, '{{"items": [{{"id": "a"}}], "next": null}}')],
            "show_id string, page_no int, page_url string, fetched_at timestamp, body string")
        report, path, nodes = pg.walk_chains(pages)
        assert [r.status for r in report.collect()] == ["ok"]
        print("shipped")
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "shipped" in out.stdout, out.stderr[-3000:]
