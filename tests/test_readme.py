import re
from pathlib import Path

import gatehouse as gh
from gatehouse.registry import get_jobs

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_all_jobs_and_public_api_are_documented():
    assert [
        name
        for name in [*get_jobs(), *gh.__all__]
        if not re.search(rf"\b{name}\b", README)
    ] == []


def test_toolbox_example_runs(spark, data_dir, tmp_path):
    example = re.search(r"## The toolbox.*?```python\n(.*?)```", README, re.DOTALL)[1]
    exec(example, {"data": data_dir, "out": tmp_path})
    saved_df = gh.read_csv(spark, tmp_path / "teams")
    assert saved_df.columns == ["team", "worth", "refunds"] and not saved_df.isEmpty()
