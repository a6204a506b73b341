from unittest.mock import Mock

import pytest

from closecall import session


def make_session_without_checkpoint_dir(master):
    spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = master
    return spark


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_root(make_session_without_checkpoint_dir(master))


def test_local_session_sets_default_checkpoint_dir():
    spark = make_session_without_checkpoint_dir("local[8]")
    session.get_checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_materialize_writes_under_checkpoint_root(spark):
    df = session.materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        session.get_checkpoint_root(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_setting_is_restored_and_never_overrides_user_config(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    user_set_key = "spark.sql.shuffle.partitions"
    with session.setting(spark, unset_key, 7), session.setting(spark, user_set_key, 7):
        assert spark.conf.get(unset_key) == "7" != spark.conf.get(user_set_key)
    assert spark.conf.get(unset_key, None) is None


def test_concurrent_actions_preserve_result_order_and_propagate_exceptions(spark):
    assert session.run_concurrently(
        spark, spark.range(2).count, spark.range(5).count
    ) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_unawaited_background_action_failure_raises_on_context_exit(spark):
    with pytest.raises(ZeroDivisionError), session.alongside(spark, 1) as submit:
        submit(divmod, 1, 0)
