"""Inspect physical plans for properties that affect scalability."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@dataclass(frozen=True)
class PlanReport:
    """A DataFrame's formatted physical plan. After an action, this is the final executed plan."""

    text: str

    @classmethod
    def of(cls, df: DataFrame) -> PlanReport:
        # Get the DataFrame.explain output directly, since capturing stdout is not thread-safe.
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        return cls(explain(df._jdf.queryExecution(), "formatted"))

    @property
    def tree(self) -> str:
        """The operator tree, excluding node details and the initial adaptive plan."""
        return self.text.split("\n\n")[0].split("== Initial Plan ==")[0]

    @property
    def shuffles(self) -> int:
        return len(re.findall(r"\bExchange\b", self.tree))

    @property
    def splits_skew(self) -> bool:
        """Whether adaptive query execution (AQE) split a skewed join partition."""
        return "skew=true" in self.tree

    @property
    def runs_python(self) -> bool:
        return bool(re.search("Python|InPandas|InArrow", self.tree))

    @property
    def pairs_all_rows(self) -> bool:
        return bool(re.search("CartesianProduct|BroadcastNestedLoopJoin", self.tree))

    @property
    def pushed_filters(self) -> list[str]:
        """The filters pushed down to each file scan."""
        return re.findall(r"^PushedFilters: \[(.*)\]$", self.text, re.MULTILINE)

    @property
    def read_schemas(self) -> list[str]:
        """The schema read by each file scan, after column pruning."""
        return re.findall(r"^ReadSchema: struct<(.*)>$", self.text, re.MULTILINE)

    def summary(self) -> str:
        """Return a one-line summary of operator counts and risks to check before a large run."""
        metrics = {
            "file scans": len(self.read_schemas),
            "with pushed filters": sum(map(bool, self.pushed_filters)),
            "shuffles": self.shuffles,
            "runs Python": self.runs_python,
            "pairs all rows": self.pairs_all_rows,
        }
        return ", ".join(f"{name}: {value}" for name, value in metrics.items())
