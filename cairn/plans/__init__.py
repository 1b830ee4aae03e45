"""Jobs: the warehouse reports, the road network build, routing and data checks."""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """SQL that states the result of a job independently of its Spark plan.

    Each file in ``cairn/plans/sql`` is plain SQL over tables named as in the lake
    folder (``wh_lineitem``, ``segments``, ...) and is used to check the job.
    """
    return resources.files("cairn.plans").joinpath("sql", f"{name}.sql").read_text()
