"""Where jobs write: stable per job and input, separate across inputs."""

from __future__ import annotations

from cohortkit import config


def test_output_folders(spark):
    base = config.shared_dir(spark)
    a = config.output_dir(spark, "report_dated", "/data/a")
    assert a.startswith(base) and a == config.output_dir(spark, "report_dated", "/data/a")
    assert a != config.output_dir(spark, "report_dated", "/data/b")
    assert config.run_dir(spark, "x") != config.run_dir(spark, "x")
