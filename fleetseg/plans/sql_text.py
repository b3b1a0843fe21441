"""DuckDB SQL that states what the jobs return, used by the tests as an
independent second engine.  Tables are views named as in the job's folder:
``vehicle_lines``, ``vehicle_records``, ``vehicle_schema``, ``cluster_models``.

The fragments below are assembled into complete queries by the job modules.
"""

from __future__ import annotations

from fleetseg import layout as L

# DuckDB's own patterns: its regex engine has no possessive quantifiers.
FIELD_TOKEN = ',("(?:[^"]|"")*"?[^,]*|[^,]*)'
QUOTED_BODY = '^"((?:[^"]|"")*)'
INTEGER_TEXT = "^[ ]*[-+]?[0-9]+[ ]*$"
NUMBER_TEXT = "^[ ]*[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?[ ]*$"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def number(expr: str) -> str:
    """DuckDB expression: the DOUBLE value of text ``expr`` by the strict number rules."""
    low = f"lower(trim({expr}))"
    return (f"(CASE WHEN regexp_matches({expr}, {_q(NUMBER_TEXT)}) THEN TRY_CAST(trim({expr}) AS DOUBLE) "
            f"WHEN regexp_matches({low}, '^[+-]?nan$') THEN CAST('nan' AS DOUBLE) "
            f"WHEN regexp_matches({low}, '^[+]?inf(inity)?$') THEN CAST('inf' AS DOUBLE) "
            f"WHEN regexp_matches({low}, '^-inf(inity)?$') THEN CAST('-inf' AS DOUBLE) END)")


def integer(expr: str) -> str:
    """DuckDB expression: the INT value of text ``expr`` by the strict integer rules."""
    return f"(CASE WHEN regexp_matches({expr}, {_q(INTEGER_TEXT)}) THEN TRY_CAST(trim({expr}) AS INTEGER) END)"


def field(i: int) -> str:
    return f"fields[{i + 1}]"


SPLIT_FIELDS = (
    f"list_transform(regexp_extract_all(',' || line, {_q(FIELD_TOKEN)}, 1), lambda t: nullif("
    f"CASE WHEN starts_with(t, '\"') THEN replace(regexp_extract(t, {_q(QUOTED_BODY)}, 1), '\"\"', '\"') "
    f"|| substr(t, length(regexp_extract(t, {_q(QUOTED_BODY)}, 1)) + 3) ELSE t END, ''))"
)

def assessed_lines_cte(source: str = "vehicle_lines") -> str:
    """Every raw line of ``source`` with fields, outcome, reason and point (CTE chain)."""
    return f"""
split AS (
  SELECT *, {SPLIT_FIELDS} AS fields FROM {source}
),
named AS (
  SELECT *, CAST(len(fields) AS INTEGER) AS n_fields,
    {field(L.position('fuel_type'))} AS fuel_text,
    {field(L.position(L.COST_6000))} AS c6_text,
    {field(L.position(L.COST_12000))} AS c12_text,
    {field(L.position('euro_standard'))} AS std_text,
    {number(field(L.position('engine_capacity')))} AS cap,
    {', '.join(f"{number(field(L.position(f)))} AS f_{f}" for f in L.SCORE_FACTORS)}
  FROM split
),
costed AS (
  SELECT *,
    n_fields = {L.WIDTH} AS width_ok,
    (fuel_text IS NOT DISTINCT FROM 'Electricity' OR (c6_text IS NULL AND c12_text IS NULL)) AS dropped,
    COALESCE({integer('std_text')} IS NOT NULL, false) AS std_ok,
    COALESCE(cap <> 0, false) AS cap_ok,
    ((c6_text IS NULL OR {number('c6_text')} IS NOT NULL)
      AND (c12_text IS NULL OR {number('c12_text')} IS NOT NULL)) AS cost_ok,
    CASE WHEN c12_text IS NOT NULL THEN {number('c12_text')} ELSE {number('c6_text')} * 2.0 END AS fuel_cost,
    ({' OR '.join(f'f_{f} IS NULL' for f in L.SCORE_FACTORS)}) AS fallback
  FROM named
),
pointed AS (
  SELECT *,
    CASE WHEN fallback THEN 0.0 WHEN cap IS NULL OR cap = 0 THEN NULL
         ELSE {' * '.join(f'f_{f}' for f in L.SCORE_FACTORS)} * fuel_cost / cap END AS point_score,
    CASE WHEN fallback THEN 0.0 ELSE CAST({integer('std_text')} AS DOUBLE) END AS point_standard
  FROM costed
),
assessed AS (
  SELECT *,
    CASE WHEN NOT width_ok THEN 'width' WHEN dropped THEN NULL WHEN NOT std_ok THEN 'standard'
         WHEN NOT cap_ok THEN 'capacity' WHEN NOT cost_ok THEN 'cost'
         WHEN NOT COALESCE(isfinite(fuel_cost) AND isfinite(point_score), false) THEN 'not_finite' END AS reason,
    width_ok AND NOT dropped AS kept
  FROM pointed
),
valid_lines AS (
  SELECT line_id, source_file, {field(L.position('manufacturer'))} AS manufacturer, fuel_cost,
         point_standard AS standard, point_score AS score, fallback AS is_fallback
  FROM assessed WHERE kept AND reason IS NULL
)"""


ASSESSED_LINES_CTE = assessed_lines_cte()

# The 28-field lines of ``vehicle_lines`` with their sixth field removed (CTE ``repaired_lines``).
REPAIRED_LINES_CTE = f"""
raw_tokens AS (
  SELECT *, regexp_extract_all(',' || line, {_q(FIELD_TOKEN)}, 0) AS tokens FROM vehicle_lines
),
repaired_lines AS (
  SELECT * EXCLUDE (tokens, line),
    CASE WHEN len(tokens) = {L.WIDTH + 1}
         THEN substr(array_to_string(list_concat(tokens[1:{L.position('euro_standard')}],
                                                 tokens[{L.position('euro_standard') + 2}:]), ''), 2)
         ELSE line END AS line,
    COALESCE(len(tokens) = {L.WIDTH + 1}, false) AS repaired
  FROM raw_tokens
)"""


def year(expr: str) -> str:
    """DuckDB expression: the INT year of text ``expr`` written as four digits."""
    return f"(CASE WHEN regexp_matches({expr}, '^ *[0-9]{{4}} *$') THEN TRY_CAST(trim({expr}) AS INTEGER) END)"

# Valid typed records with their point (CTE chain ending in ``scored``); ``rid`` numbers input rows.
def scored_records_cte(factors=L.SCORE_FACTORS) -> str:
    return f"""
kept_records AS (
  SELECT *, row_number() OVER () AS rid,
    CASE WHEN fuel_cost_12000_miles IS NOT NULL THEN fuel_cost_12000_miles
         ELSE fuel_cost_6000_miles * 2.0 END AS fuel_cost
  FROM vehicle_records
  WHERE fuel_type IS DISTINCT FROM 'Electricity'
    AND (fuel_cost_6000_miles IS NOT NULL OR fuel_cost_12000_miles IS NOT NULL)
),
judged_records AS (
  SELECT *,
    ({' OR '.join(f'{f} IS NULL' for f in factors)}) AS is_fallback,
    COALESCE({integer('euro_standard')} IS NOT NULL, false) AS std_ok
  FROM kept_records
),
pointed_records AS (
  SELECT *,
    CASE WHEN is_fallback THEN 0.0 WHEN engine_capacity IS NULL OR engine_capacity = 0 THEN NULL
         ELSE {' * '.join(factors)} * fuel_cost / engine_capacity END AS score,
    CASE WHEN is_fallback THEN 0.0 ELSE CAST({integer('euro_standard')} AS DOUBLE) END AS standard
  FROM judged_records
),
assessed_records AS (
  SELECT *,
    CASE WHEN NOT std_ok THEN 'standard'
         WHEN engine_capacity IS NULL OR engine_capacity = 0 THEN 'capacity'
         WHEN NOT COALESCE(isfinite(fuel_cost) AND isfinite(score), false) THEN 'not_finite' END AS reason
  FROM pointed_records
),
scored AS (SELECT * FROM assessed_records WHERE reason IS NULL)"""


SCORED_RECORDS_CTE = scored_records_cte()


def model_cte(model_id: str = "(SELECT model_id FROM latest_model)", name: str = "centres") -> str:
    """CTE ``name`` holding one row ``cl``: the centres of a model as a sorted list."""
    return f"""
{name} AS (
  SELECT list({{'cluster': cluster, 'cx': center[1], 'cy': center[2]}} ORDER BY cluster) AS cl
  FROM (SELECT DISTINCT cluster, center FROM cluster_models WHERE model_id = {model_id})
)"""


LATEST_MODEL_CTE = """
latest_model AS (
  SELECT model_id FROM cluster_models ORDER BY trained_at DESC, model_id DESC LIMIT 1
),""" + model_cte()


def assign_cte(source: str, name: str, centres: str = "centres") -> str:
    """CTE ``name``: rows of ``source`` with ``cluster`` and ``sq_distance`` of the nearest centre."""
    return f"""
{name}_with AS (SELECT s.*, (SELECT cl FROM {centres}) AS _cl FROM {source} s),
{name}_near AS (
  SELECT *, list_min(list_transform(_cl, lambda c: {{'d': (standard - c.cx) * (standard - c.cx)
      + (score - c.cy) * (score - c.cy), 'cluster': c.cluster}})) AS _near
  FROM {name}_with
),
{name} AS (SELECT * EXCLUDE (_cl, _near), _near.cluster AS cluster, _near.d AS sq_distance FROM {name}_near)"""


def _assign_all(points: str, models: str) -> str:
    """Rows of ``points`` once per start model with ``model_id``, ``d`` and ``cluster`` of the nearest centre."""
    near = ("list_min(list_transform(mm.cl, lambda z: {'d': (standard - z.cx) * (standard - z.cx) "
            "+ (score - z.cy) * (score - z.cy), 'cluster': z.cluster}))")
    return (f"SELECT standard, score, unnest(list_transform((SELECT models FROM {models}), "
            f"lambda mm: {{'model_id': mm.model_id, 'near': {near}}}), recursive := true) FROM {points}")


def lloyd_cte(points: str, start_models: str, iterations: int = 10) -> str:
    """CTE chain ending in ``fitted``: exact Lloyd updates from every start model.

    ``points`` names a relation with ``standard, score``; ``start_models`` is
    a predicate on ``cluster_models``.  ``fitted`` has one row per start model
    and cluster: ``model_id, cluster, center_standard, center_score, size,
    cost``.  A centre without points keeps its place.  Every point meets each
    start model through a list of the models' centre lists.
    """
    parts = [f"""
c0 AS (
  SELECT model_id, list({{'cluster': cluster, 'cx': center[1], 'cy': center[2]}} ORDER BY cluster) AS cl
  FROM (SELECT DISTINCT model_id, cluster, center FROM cluster_models WHERE {start_models}) GROUP BY model_id
)"""]
    for i in range(iterations + 1):
        parts.append(f"""
s{i} AS (SELECT list({{'model_id': model_id, 'cl': cl}} ORDER BY model_id) AS models FROM c{i}),
a{i} AS ({_assign_all(points, f's{i}')})""")
        if i == iterations:
            break
        parts.append(f"""
m{i} AS (SELECT model_id, cluster, sum(standard) / count(*) AS cx, sum(score) / count(*) AS cy
        FROM a{i} GROUP BY model_id, cluster),
c{i + 1} AS (
  SELECT o.model_id, list({{'cluster': o.cluster, 'cx': COALESCE(m.cx, o.cx), 'cy': COALESCE(m.cy, o.cy)}}
                          ORDER BY o.cluster) AS cl
  FROM (SELECT model_id, unnest(cl, recursive := true) FROM c{i}) o
  LEFT JOIN m{i} m ON m.model_id = o.model_id AND m.cluster = o.cluster
  GROUP BY o.model_id
)""")
    n = iterations
    parts.append(f"""
fitted AS (
  SELECT o.model_id, o.cluster, o.cx AS center_standard, o.cy AS center_score, COALESCE(s.size, 0) AS size, t.cost
  FROM (SELECT model_id, unnest(cl, recursive := true) FROM c{n}) o
  LEFT JOIN (SELECT model_id, cluster, count(*) AS size FROM a{n} GROUP BY model_id, cluster) s
    ON s.model_id = o.model_id AND s.cluster = o.cluster
  JOIN (SELECT model_id, sum(d) AS cost FROM a{n} GROUP BY model_id) t ON t.model_id = o.model_id
)""")
    return ",".join(parts)


LATEST_START = "model_id = (SELECT model_id FROM cluster_models ORDER BY trained_at DESC, model_id DESC LIMIT 1)"
FIVE_CENTRE_STARTS = "k = 5"

# The winner of several fits: lowest cost, equal costs to the lowest model id.
BEST_FIT_SELECT = """SELECT model_id AS start_model_id, cluster, center_standard, center_score, size, cost
FROM fitted WHERE model_id = (SELECT model_id FROM fitted ORDER BY cost, model_id LIMIT 1)"""
