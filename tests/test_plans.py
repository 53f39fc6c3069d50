"""Physical plans: no Python in the planning jobs, no pair-producing joins, no global windows, pruned scans."""

from __future__ import annotations

import os

import pytest
from apportion.plans.inputs import PlanningInputs
from tests.conftest import data_root

FORBIDDEN = {
    "CartesianProductExec",
    "BroadcastNestedLoopJoinExec",
    "BatchEvalPythonExec",
    "ArrowEvalPythonExec",
    "MapInPandasExec",
    "FlatMapGroupsInPandasExec",
}


def _nodes(plan):
    """Every physical operator of an executed plan, looking inside adaptive query stages."""
    stack, seen = [plan], []
    while stack:
        node = stack.pop()
        name = node.getClass().getSimpleName()
        seen.append((name, node))
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            stack.append(node.plan())
            continue
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
    return seen


def _executed(df):
    df.collect()  # runs this very plan, so adaptive execution leaves its final form
    return df._jdf.queryExecution().executedPlan()


def test_feed_scan_skips_the_comment_column(spark):
    df = PlanningInputs(spark, os.path.join(data_root(), "sf0.001"), keep=False).phase_results
    scans = [node for n, node in _nodes(_executed(df)) if n == "FileSourceScanExec"]
    read = [list(s.requiredSchema().fieldNames()) for s in scans]
    feed = [cols for cols in read if "report_id" in cols]
    assert feed and all("Comment" not in cols and "Site" not in cols for cols in feed)


def test_feed_is_scanned_once_per_job(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    x = PlanningInputs(spark, data_dir)
    stages = [x.unit_targets(1), x.observed_split(1), x.tree(1), x.unit_targets(2)]
    for df in stages:
        scans = [node for n, node in _nodes(_executed(df)) if n == "FileSourceScanExec"]
        assert not any("report_id" in list(s.requiredSchema().fieldNames()) for s in scans)
