"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from clickwise.__main__ import jobs, main


def test_jobs_take_spark_and_a_data_folder():
    registry = jobs()
    assert "hot_categories_top10" in registry
    assert "page_conversion_paths" in registry
    assert "with_area" not in registry


def test_list_and_run(spark, sf0001, scratch, capsys):
    main(["--list"])
    assert "session_summary" in capsys.readouterr().out.split()
    out = f"{scratch}/result"
    main(["category_counts", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
