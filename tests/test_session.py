"""Where jobs store their tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from fleetscope.session import job_folder


def session(master, **conf):
    """A stand-in with the settings that decide about the folder."""
    names = {"checkpoint": "spark.checkpoint.dir", "warehouse": "spark.sql.warehouse.dir"}
    settings = {names[k]: v for k, v in conf.items()}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda k, *d: settings.get(k, *d)),
                           sparkContext=context)


def test_tables_lie_in_the_checkpoint_folder_else_in_the_warehouse():
    on_cluster = session("yarn", checkpoint="s3a://b/steps/", warehouse="file:/w")
    assert job_folder(on_cluster, "job", "in").startswith("s3a://b/steps/fleetscope/job/")
    for master, warehouse in (("local[8]", "file:/w"), ("yarn", "hdfs://n/w")):
        found = job_folder(session(master, warehouse=warehouse), "job", "in")
        assert found.startswith(f"{warehouse}/fleetscope/job/")


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        job_folder(session("yarn", warehouse="file:/w"), "job", "in")
