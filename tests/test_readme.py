"""Check that the README examples run as written."""

import re
from pathlib import Path

import pytest

README_PATH = Path(__file__).resolve().parents[1] / "README.md"


@pytest.mark.usefixtures("spark")
def test_readme_examples_build_and_assign_profiles(awkward_dir, capsys):
    examples = "".join(
        re.findall(r"```python\n(.*?)```", README_PATH.read_text(), re.DOTALL)
    )
    exec(examples.replace('"data/', f'"{awkward_dir}/'), {})
    _, counts_per_type = capsys.readouterr().out.split("|count|")
    assert all(name in counts_per_type for name in ("chance", "risk", "inbetween"))
