"""Independent SQL statements of what some jobs return, used to test them.

Each ``<name>.sql`` file beside the code of a job states that job's result in
plain, portable SQL (it is written for DuckDB over the landed tables registered
as views under their own names).  A statement may include another by writing
``{{other_name}}``, which is replaced by that statement in parentheses; files whose
name starts with ``_`` are shared parts used only through such includes.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("roadmart.plans", "roadmart.streaming")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str | None:
    for pkg in _PACKAGES:
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def names() -> list[str]:
    """Names of all jobs that have a reference statement."""
    out = []
    for pkg in _PACKAGES:
        out += [p.name[:-4] for p in resources.files(pkg).iterdir()
                if p.name.endswith(".sql") and not p.name.startswith("_")]
    return sorted(out)


def reference_sql(name: str) -> str:
    """The reference statement for ``name`` with its includes expanded."""
    text = _raw(name)
    if text is None:
        raise KeyError(name)
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)).strip().rstrip(";") + ")", text).strip().rstrip(";")
