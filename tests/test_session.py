from types import SimpleNamespace

import pytest

from shoptally.session import (
    CHECKPOINT_SETTING,
    checkpoint_iteration,
    configure,
    scratch_folder,
)


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    assert scratch_folder(
        make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(make_fake_cluster_session({}), "x")


def test_configure_preserves_user_settings_but_forces_ansi_mode(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    session.conf.set("spark.sql.ansi.enabled", "false")
    configure(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
    assert session.conf.get("spark.sql.ansi.enabled") == "true"


def test_size_estimates_stay_bounded_across_iterative_self_joins(spark):
    df = spark.range(10)
    for iteration in range(7):
        df = checkpoint_iteration(df.join(df, "id").join(df, "id"), iteration)
    assert df.count() == 10
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 10**100
    )
