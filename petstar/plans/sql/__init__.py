"""Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

Each ``NAME.sql`` file holds one SELECT over the landing tables
(``pet_sale_rows``, ``extract_files``, ``file_manifest``). A first line
``-- uses: a, b`` names other files whose results it reads by name; they are
prepended as common table expressions.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:") :].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The full statement for ``name``, with the files it uses as CTEs."""
    deps: list[str] = []
    _order(name, deps)
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d.lstrip('_')} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the jobs with reference SQL (files starting with '_' are shared building blocks)."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )
