"""Tests for Spark session configuration and the shared directory."""

from types import SimpleNamespace

import pytest

from gridloom.plans import cells
from gridloom.session import QUERY_SETTINGS
from gridloom.workspace import SHARED_DIR_CONF_KEY, get_shared_dir


def test_job_does_not_modify_session_config(spark, odd):
    session = spark.newSession()
    for key in QUERY_SETTINGS:
        session.conf.unset(key)
    original_conf = session.conf.getAll
    cells.cells_dequantise(session, odd.folder)
    assert session.conf.getAll == original_conf


def test_cluster_requires_configured_shared_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={SHARED_DIR_CONF_KEY: "hdfs:///shared"}
    )
    assert [get_shared_dir(configured_session)] == checkpoint_dirs == ["hdfs:///shared"]
