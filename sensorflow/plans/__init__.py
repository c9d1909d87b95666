"""Named jobs of the sensor pipeline, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables (``sensor_readings``, ``input_messages``,
``room_info``, ``sensor_kinds``).  Jobs that write tables write them under the
session's shared checkpoint folder (see :mod:`sensorflow.session`) and return the
written table read back, so their result no longer depends on the input's lineage.

Where a job's result can be stated in SQL, the SQL sits beside it in ``plans/sql`` and
:func:`reference_sql` assembles it for DuckDB over the same tables; the tests compare
the two.
"""

from __future__ import annotations

from importlib import resources

# Shared subqueries, each defined after the ones it uses.
_FRAGMENTS = ("long", "aligned", "labelled", "keyed", "parsed", "scorable")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """DuckDB SQL computing job ``name`` over views named after the tables."""
    return compose_sql(_read(name))


def compose_sql(body: str) -> str:
    """Complete a query that names shared subqueries as ``{long}``, ``{parsed}``, ...
    by putting their definitions in front of it."""
    ctes = [f"{frag} AS (\n{_fill(_read('_' + frag))}\n)" for frag in _needs(body)]
    text = _fill(body).strip()
    if not ctes:
        return text
    if text[:5].upper() == "WITH ":
        # The query has its own WITH list: the shared subqueries go in front of it.
        return "WITH " + ",\n".join(ctes) + ",\n" + text[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + text


def _fill(text: str) -> str:
    for frag in _FRAGMENTS:
        text = text.replace(f"{{{frag}}}", frag)
    return text


def _needs(body: str) -> list[str]:
    """Fragments a query uses, with the fragments they in turn use."""
    need: set[str] = set()
    stack = [f for f in _FRAGMENTS if f"{{{f}}}" in body]
    while stack:
        frag = stack.pop()
        if frag in need:
            continue
        need.add(frag)
        inner = _read("_" + frag)
        stack += [f for f in _FRAGMENTS if f"{{{f}}}" in inner]
    return [f for f in _FRAGMENTS if f in need]


def sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
