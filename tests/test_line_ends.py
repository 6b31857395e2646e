"""Line-end characters in lists and numbers: only the very end of a text is its end."""

from __future__ import annotations

from clickwise.functions.text import canonical_id, is_canonical_id, split_ids, strict_bigint


def test_line_ends_are_no_end_of_text(spark):
    texts = ["1,2,\r", "1,2,\n", "12\r", "12\n", "12\u0085", "12\u2028", "12", "1,,"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", split_ids("t"), strict_bigint("t"), is_canonical_id("t"), canonical_id("t")).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert found["1,2,\r"][0] == ["1", "2", "\r"]
    assert found["1,2,\n"][0] == ["1", "2", "\n"]
    assert found["1,,"][0] == ["1"]
    for text in ("12\r", "12\n", "12\u0085", "12\u2028"):
        assert found[text][1:] == (12, False, 12)
    assert found["12"][1:] == (12, True, 12)


def test_work_folder_without_the_setting(tmp_path):
    """A local session without ``spark.checkpoint.dir`` gets a folder of its own."""
    import os
    import subprocess
    import sys
    from pathlib import Path

    code = (
        "from clickwise.session import local_session, run_dir\n"
        "spark = local_session(2)\n"
        "path = run_dir(spark, 'job')\n"
        "spark.range(3).write.parquet(path)\n"
        "assert spark.range(3).checkpoint().count() == spark.read.parquet(path).count() == 3\n"
        "assert run_dir(spark, 'job') != path\n"
    )
    root = str(Path(__file__).resolve().parent.parent)
    env = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    env["PYTHONPATH"] = root
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=120)
