"""The command-line runner finds the jobs and runs one."""

from tickstate.__main__ import jobs, main


def test_runs_a_job_and_writes_it(spark, small, tmp_path, capsys):
    out = str(tmp_path / "top")
    assert main(["top_symbols_per_day", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "wrote top_symbols_per_day" in capsys.readouterr().out
