from lakeworks.cli import main
from lakeworks.plans.bronze import loaded_days
from lakeworks.plans.lake import Lake

from conftest import data_dir


def test_daily_then_failing_day(spark, tmp_path, capsys):
    lake = str(tmp_path / "lake")
    assert main(["daily", "--tables", data_dir("sf0.001"), "--lake", lake, "--day", "2025-08-01"], spark) == 0
    assert main(["daily", "--tables", data_dir("sf0.001"), "--lake", lake, "--day", "2025-07-14"], spark) == 1
    assert "FAIL: no rows for 2025-07-14" in capsys.readouterr().err
    assert len(loaded_days(Lake(lake))) == 2


def test_explore_and_ingest(spark, tmp_path):
    folder = data_dir("sf0.001")
    assert main(["explore", "--table", f"{folder}/store_daily.parquet", "--export", str(tmp_path / "top")], spark) == 0
    status = main(["ingest", "--tables", folder, "--root", str(tmp_path / "lake"), "--manifest",
                   str(tmp_path / "manifest"), "--responses", f"{folder}/url_responses.parquet", "--run-ts", "2025-09-01 06:10:00"], spark)
    assert status in (0, 1)
    assert spark.read.parquet(str(tmp_path / "manifest")).count() == spark.read.parquet(f"{folder}/ingest_requests.parquet").count()
