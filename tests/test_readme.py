import re
from pathlib import Path

from tests.samples import column


def test_readme_example_runs(spark):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    namespace = {}
    exec(example, namespace)
    assert [
        column(namespace[name], "record_id", "rank")
        for name in ("best", "hits", "approximate")
    ] == [[2], [1], [3, 2]]
