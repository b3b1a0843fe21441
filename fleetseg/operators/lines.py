"""Raw CSV lines: split, repair, type, validate and turn into feature points.

Each line travels alone through narrow, codegen-friendly projections, so the
whole preparation is one stage with no shuffle; invalid lines are never an
error at run time but rows with a reason, which a quarantine keeps.

Outcome of a line (column ``outcome``):

* ``rejected`` with ``reject_reason`` ``width`` when it has other than 27 fields;
* ``dropped`` when its fuel type is exactly ``Electricity`` or both cost fields
  are empty (no reason; the job ignores such cars);
* ``rejected`` with reason ``standard`` (euro standard not an integer),
  ``capacity`` (engine capacity empty, not a number, or zero), ``cost`` (a
  non-empty cost field that is not a number, even the unused one) or
  ``not_finite`` (fuel cost or score NaN or infinite), the first that applies;
* ``valid`` otherwise.  A factor that is empty or not a number gives the
  fallback point (0, 0); a factor written ``nan`` makes the score NaN and the
  line invalid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetseg import layout as L
from fleetseg.functions.csv_text import csv_fields, field, raw_fields
from fleetseg.functions.fence import fence
from fleetseg.functions.numbers import is_finite, parse_integer, parse_number
from fleetseg.operators.scoring import point_columns, unified_cost
from fleetseg.sources.descriptor import FieldSpec, typed_columns

DROPPED, REJECTED, VALID = "dropped", "rejected", "valid"


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields ARRAY<STRING>`` (empty fields as ``''``; read them with
    :func:`~fleetseg.functions.csv_text.field`) and ``n_fields INT``."""
    return (lines.withColumn("fields", raw_fields(F.col(line_col)))
            .withColumn("n_fields", F.size("fields").cast("int")))


def parsed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields ARRAY<STRING>`` with empty fields as NULL, and ``n_fields INT``."""
    return (lines.withColumn("fields", csv_fields(F.col(line_col)))
            .withColumn("n_fields", F.size("fields").cast("int")))


def _f(name: str) -> Column:
    return field(F.col("fields"), L.position(name))


def _text(name: str) -> Column:
    """The field as written; an empty one is no number, so parsing needs no NULL for it."""
    return F.get(F.col("fields"), L.position(name))


ASSESSED_COLUMNS = ("n_fields", "outcome", "reject_reason", "manufacturer", "parsed_standard",
                    "capacity", "fuel_cost", "standard", "score", "is_fallback")


def assess_lines(lines: DataFrame, line_col: str = "line",
                 factors: Sequence[str] = L.SCORE_FACTORS,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Every input row with its outcome, reason and (for valid lines) point.

    Adds ``n_fields, outcome, reject_reason, manufacturer, parsed_standard INT,
    capacity DOUBLE, fuel_cost, standard, score, is_fallback`` (and ``fields``
    when asked for).  ``columns`` names the input and added columns to return;
    by default all input columns and the added ones.  Naming only what the
    caller needs lets the scan read just those input columns.

    The work is staged so that every field is split once and parsed once:
    each heavy expression becomes a column that later steps refer to by name
    (Catalyst does not merge projections when that would repeat them).
    """
    keep = list(lines.columns)
    factor_cols = [f"_f{i}" for i in range(len(factors))]
    split = split_lines(lines, line_col)
    parsed = split.withColumns({
        "_c6": parse_number(_text(L.COST_6000)),
        "_c12": parse_number(_text(L.COST_12000)),
        "_cap": parse_number(_text("engine_capacity")),
        "_std": parse_integer(_text("euro_standard")),
        **{c: parse_number(_text(name)) for c, name in zip(factor_cols, factors)},
    })
    width_ok = F.col("n_fields") == L.WIDTH
    c6_text, c12_text = _f(L.COST_6000), _f(L.COST_12000)
    staged = parsed.withColumns({
        "_width_ok": width_ok,
        "_dropped": _f("fuel_type").eqNullSafe(L.ELECTRIC_FUEL) | (c6_text.isNull() & c12_text.isNull()),
        "_cost_ok": (c6_text.isNull() | F.col("_c6").isNotNull()) & (c12_text.isNull() | F.col("_c12").isNotNull()),
        "fuel_cost": unified_cost(F.col("_c6"), F.col("_c12")),
    })
    point = point_columns([F.col(c) for c in factor_cols], F.col("fuel_cost"), F.col("_cap"), F.col("_std"))
    pointed = staged.withColumns({"is_fallback": point["is_fallback"], "standard": point["standard"],
                                  "score": point["score"]})
    finite = F.coalesce(is_finite(F.col("fuel_cost")) & is_finite(F.col("score")), F.lit(False))
    reason = (
        F.when(~F.col("_width_ok"), F.lit("width"))
        .when(F.col("_dropped"), F.lit(None).cast("string"))
        .when(F.col("_std").isNull(), F.lit("standard"))
        .when(~F.coalesce(F.col("_cap") != F.lit(0.0), F.lit(False)), F.lit("capacity"))
        .when(~F.col("_cost_ok"), F.lit("cost"))
        .when(~finite, F.lit("not_finite"))
    )
    judged = pointed.withColumn("reject_reason", reason)
    outcome = (F.when(~F.col("_width_ok"), F.lit(REJECTED)).when(F.col("_dropped"), F.lit(DROPPED))
               .when(F.col("reject_reason").isNotNull(), F.lit(REJECTED)).otherwise(F.lit(VALID)))

    def in_layout(c: Column) -> Column:
        return F.when(F.col("_width_ok"), c)

    outputs = {
        "fields": F.transform(F.col("fields"), lambda value: F.nullif(value, F.lit(""))),
        "n_fields": F.col("n_fields"),
        "outcome": outcome,
        "reject_reason": F.col("reject_reason"),
        "manufacturer": in_layout(_f("manufacturer")),
        "parsed_standard": in_layout(F.col("_std")),
        "capacity": in_layout(F.col("_cap")),
        "fuel_cost": in_layout(F.col("fuel_cost")),
        "standard": in_layout(F.col("standard")),
        "score": in_layout(F.col("score")),
        "is_fallback": in_layout(F.col("is_fallback")),
    }
    wanted = list(columns) if columns is not None else [*keep, *ASSESSED_COLUMNS]
    return fence(judged.select(*[outputs[c].alias(c) if c in outputs else F.col(c) for c in wanted]))


def valid_points(assessed: DataFrame) -> DataFrame:
    """Valid lines of :func:`assess_lines` only."""
    return assessed.where(F.col("outcome") == VALID)


def rejected_lines(assessed: DataFrame) -> DataFrame:
    """Lines with a reject reason (wrong width or an undefined point)."""
    return assessed.where(F.col("reject_reason").isNotNull())


def typed_lines(lines: DataFrame, specs: list[FieldSpec], line_col: str = "line") -> DataFrame:
    """Lines with exactly ``len(specs)`` fields, typed by the descriptor.

    Adds the descriptor's columns and ``bad_fields``; other input columns stay.
    """
    # Without the fence, the filter would split each line once more.
    split = fence(split_lines(lines, line_col)).where(F.col("n_fields") == len(specs))
    columns, bad = typed_columns(specs, F.col("fields"))
    keep = [c for c in lines.columns if c not in {s.name for s in specs}]
    return split.select(*keep, *columns, bad)


def repair_ragged(lines: DataFrame, line_col: str = "line", width: int = L.WIDTH,
                  drop_position: int = L.position("euro_standard")) -> DataFrame:
    """Remove one field from lines that have exactly one field too many.

    An unquoted comma in free text splits one field in two; for the vehicle
    layout the field at ``drop_position`` (the one after the split
    description) is removed together with the comma before it.  All other
    characters stay as written.  Adds ``repaired BOOLEAN``; other lines are
    returned unchanged.
    """
    from fleetseg.functions.csv_text import FIELD_TOKEN

    raw_tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col(line_col)), F.lit(FIELD_TOKEN), 0)
    fix = F.size(raw_tokens) == width + 1
    kept_tokens = F.concat(F.slice(raw_tokens, 1, drop_position),
                           F.slice(raw_tokens, drop_position + 2, width + 1))
    # Tokens keep their leading comma; drop the one added before the first field.
    rebuilt = F.substr(F.array_join(kept_tokens, ""), F.lit(2))
    return (lines
            .withColumn("repaired", F.coalesce(fix, F.lit(False)))
            .withColumn(line_col, F.when(F.col("repaired"), rebuilt).otherwise(F.col(line_col))))
