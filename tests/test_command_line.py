from vecspark.__main__ import main
from vecspark.jobs.catalog import JOBS


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and all(descriptions.values())


def test_run_applies_options_and_writes_output(spark, data_dir, tmp_path):
    main(
        [
            "run",
            "train_cells",
            data_dir,
            "--options",
            '{"cells": 3}',
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
