"""The command line runs a job and writes its result."""

import tempfile

from sessionflow.__main__ import main


def test_run_writes_the_job_result(spark, small):
    out = tempfile.mkdtemp(prefix="cli-") + "/counts"
    assert main(["run", "reject_counts", "--tables", small, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sum(r["records"] for r in rows) > 0


def test_list_names_the_jobs(capsys):
    assert main(["list"]) == 0
    assert "enriched_page_views" in capsys.readouterr().out.split()
