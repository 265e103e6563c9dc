"""Shared-folder helpers read the session's checkpoint setting."""


from paylens.session import new_run_dir, shared_dir


def test_runs_live_under_the_checkpoint_dir(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(base + "/paylens-runs/job-")
