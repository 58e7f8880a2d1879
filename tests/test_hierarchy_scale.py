"""Tests that reconciliation shuffles hourly series rows only to join them to operator-level rows."""

import re

from plugcast import schemas
from plugcast.cluster import materialize
from plugcast.model.hierarchy import reconcile
from tests.support import table


def test_hourly_series_rows_are_not_broadcast_or_grouped_by_series(spark):
    nodes = [
        *(("B1", f"S{n}", 1.0) for n in range(70)),
        ("B1", None, 70.0),
        (None, None, 70.0),
    ]
    rows = [(*ids, "S", hour, base, 1.0) for *ids, base in nodes for hour in range(3)]
    base_df = table(
        spark, rows, f"{schemas.SERIES_FIELDS}, ds int, base double, variance double"
    )
    result_df = reconcile(materialize(base_df, "base-forecasts"))
    assert (
        sorted((row.n_series, row.yhat) for row in result_df.collect())
        == [(1, 1)] * 210 + [(70, 70)] * 6
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    stages = re.findall(r"(\w+)QueryStage.*rowCount=([\d.E+]+)", plan)
    assert {
        (stage_type, n_rows) for stage_type, n_rows in stages if float(n_rows) >= 210
    } == {("Shuffle", "210")}
