"""Results that outlive a stopped run."""

from aerolytics.session import resumable


def test_stopped_attempts_are_left_alone(spark, tmp_path):
    folder = str(tmp_path / "job")
    assert resumable(spark, folder) == (f"{folder}/0", False)
    (tmp_path / "job" / "0").mkdir(parents=True)
    assert resumable(spark, folder) == (f"{folder}/1", False)
    spark.range(3).write.parquet(f"{folder}/1")
    assert resumable(spark, folder) == (f"{folder}/1", True)
    assert (tmp_path / "job" / "0").exists()
