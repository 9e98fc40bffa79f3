"""Cleaning of an entity-by-period panel: repeated keys, blank labels and blank values.

The functions work on any table with an entity, a period, a row id, a label and a numeric value
held as text; the defaults name the life-expectancy panel (``country``, ``year``, ``row_id``,
``status``, ``life_expectancy``).  Blanks are empty strings: only the exact ``''`` counts, and
NULLs are left alone.  Every step returns a new DataFrame (the input is never changed), and the
steps compose into one lazy plan:

1. keep the lowest row id per (entity, period);
2. fill a blank label from the other rows of the same entity, by a label priority;
3. fill a blank value from the values of the previous and next period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.numbers import round_half_even, text_to_double, text_to_number
from tally.operators.ordered import row_numbers
from tally.operators.relational import delete_by_key, join_group_values, keep_lowest_per_key, update_from_join

ENTITY, PERIOD, ROW_ID, LABEL, VALUE = "country", "year", "row_id", "status", "life_expectancy"
# Status labels in fill priority: an entity with any 'Developing' row fills blanks with it first.
STATUS_PRIORITY = ["Developing", "Developed"]


def joined_key(entity: str = ENTITY, period: str = PERIOD):
    """Entity followed directly by the period's digits, e.g. ``Ab2001`` (no separator)."""
    return F.concat(F.col(entity), F.col(period).cast("string"))


def country_year_duplicates(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """Keys carried by more than one row, with their number of rows."""
    return (
        panel.groupBy(entity, period)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(entity, period, joined_key(entity, period).alias("joined_key"), "occurrences")
    )


def country_year_surplus_rows(
    panel: DataFrame, entity: str = ENTITY, period: str = PERIOD, row_id: str = ROW_ID
) -> DataFrame:
    """Rows numbered 2 or more within their key in row-id order: what de-duplication deletes.

    Only keys with copies are numbered, and the numbering never gathers a key into one task.
    """
    keys = [entity, period]
    repeated = panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    candidates = panel.select(row_id, *keys).join(repeated, keys, "left_semi")
    numbered = row_numbers(candidates, keys, [row_id])
    return numbered.where(F.col("row_num") > 1).select(
        row_id, joined_key(entity, period).alias("joined_key"), "row_num"
    )


def deduplicate_country_years(
    panel: DataFrame, entity: str = ENTITY, period: str = PERIOD, row_id: str = ROW_ID
) -> DataFrame:
    """One row per (entity, period): the lowest row id; other values are not compared.

    The lowest row id per key is a partial aggregate (reduced map-side, so a key with a very large
    number of copies never reaches one task whole); rows are then kept by a semi join on the
    unique row id, which spreads evenly whatever the key distribution.
    """
    return keep_lowest_per_key(panel, [entity, period], row_id)


def blank_rows(panel: DataFrame, column: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``column`` is exactly ``''`` (NULL and spaces are not blank)."""
    out = panel.where(F.col(column) == "")
    return out.select(*columns) if columns else out


def blank_status_rows(panel: DataFrame) -> DataFrame:
    """Panel rows whose status is exactly blank."""
    return blank_rows(panel, LABEL, [ROW_ID, ENTITY, PERIOD, LABEL, VALUE])


def blank_value_rows(panel: DataFrame) -> DataFrame:
    """Panel rows whose life-expectancy value is exactly blank."""
    return blank_rows(panel, VALUE, [ROW_ID, ENTITY, PERIOD, LABEL, VALUE])


def status_values(panel: DataFrame, label: str = LABEL) -> DataFrame:
    """Distinct labels in use, blanks and NULLs excluded."""
    return panel.where(F.col(label) != "").select(label).distinct()


def countries_with_status(
    panel: DataFrame, value: str = "Developing", entity: str = ENTITY, label: str = LABEL
) -> DataFrame:
    """Distinct entities carrying the label ``value`` on at least one row."""
    return panel.where(F.col(label) == value).select(entity).distinct()


def fill_blank_status(
    panel: DataFrame,
    priority: Sequence[str] = tuple(STATUS_PRIORITY),
    entity: str = ENTITY,
    label: str = LABEL,
) -> DataFrame:
    """A blank label takes the first label in ``priority`` that any row of its entity carries.

    The labels each entity carries are reduced to one row per entity by a partial aggregate
    (its best priority position) and joined back, so the self-join never pairs rows.  Applying
    it twice changes nothing.
    """
    best = panel.groupBy(entity).agg(F.min(_priority_position(label, priority)).alias("_best"))
    label_at = F.element_at(F.array(*[F.lit(x) for x in priority]), F.col("_best") + 1)
    filled = F.when((F.col(label) == "") & F.col("_best").isNotNull(), label_at).otherwise(F.col(label))
    known = best.where(F.col(entity).isNotNull())
    return join_group_values(panel, known, [entity], "left").withColumn(label, filled).select(*panel.columns)


def interpolated_value(
    entity: str = ENTITY,
    period: str = PERIOD,
    value: str = VALUE,
    formula: str = "sum_then_halve",
    blank_neighbour: str = "missing",
):
    """The filled value of a row, as a window expression over its entity ordered by period.

    ``formula``: ``"sum_then_halve"`` stores ``round_half_even(prev + next) / 2`` (the stored
    cleaning rule: 70.1 and 70.5 give 70.5); ``"mean_one_decimal"`` stores the previewed mean
    ``round_half_even((prev + next) / 2, 1)`` (70.3).  ``blank_neighbour``: ``"missing"`` leaves a
    value NULL when an adjacent period is blank; ``"zero"`` reads a blank neighbour as 0, as a
    permissive SQL engine converts ``''`` in arithmetic.  A period without a row always leaves NULL.
    The frames ``RANGE 1 PRECEDING .. 1 PRECEDING`` and ``1 FOLLOWING .. 1 FOLLOWING`` pick exactly
    the adjacent period's row, never one across a gap.
    """
    if formula not in ("sum_then_halve", "mean_one_decimal"):
        raise ValueError(f"unknown formula {formula!r}")
    if blank_neighbour not in ("missing", "zero"):
        raise ValueError(f"unknown blank_neighbour {blank_neighbour!r}")
    by_period = Window.partitionBy(entity).orderBy(F.col(period))
    text = F.col(value)
    known = F.when(text != "", text_to_number(text))
    if blank_neighbour == "zero":
        known = F.when(text == "", F.lit(0).cast("decimal(30,15)")).otherwise(known)
    prev = F.max(known).over(by_period.rangeBetween(-1, -1))
    nxt = F.max(known).over(by_period.rangeBetween(1, 1))
    estimate = round_half_even(prev + nxt) / 2 if formula == "sum_then_halve" else round_half_even((prev + nxt) / 2, 1)
    return F.when(text == "", estimate.cast("double")).otherwise(text_to_double(text))


def interpolate_life_expectancy(
    panel: DataFrame,
    entity: str = ENTITY,
    period: str = PERIOD,
    value: str = VALUE,
    formula: str = "sum_then_halve",
    blank_neighbour: str = "missing",
) -> DataFrame:
    """Fill blank values from the previous and next period (see ``interpolated_value``).

    By default a blank gets ``round_half_even(prev + next) / 2``: the sum is rounded to a whole
    number before halving (70.1 and 70.5 give 70.5).  Expects one row per (entity, period) and uses
    one window pass by entity (at most one row per period).  Returns every row with the value as a
    double; a blank without two known neighbours stays NULL.
    """
    filled = interpolated_value(entity, period, value, formula, blank_neighbour)
    return panel.select(*[filled.alias(c) if c == value else F.col(c) for c in panel.columns])


def interpolation_preview(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD, value: str = VALUE) -> DataFrame:
    """Each blank value with its next- and previous-period rows and their mean to one decimal.

    Over the panel as given, so repeated neighbour rows multiply; rows lacking either neighbour
    give nothing.  The mean is rounded half to even on the exact decimal values, and is NULL when
    a neighbour is blank.
    """
    keys = [entity, period]
    r = panel.where(F.col(value) == "").select(entity, period, value)
    n = panel.select(
        entity,
        (F.col(period) - 1).alias(period),
        F.col(period).alias(f"next_{period}"),
        F.col(value).alias(f"next_{value}"),
    )
    p = panel.select(
        entity,
        (F.col(period) + 1).alias(period),
        F.col(period).alias(f"prev_{period}"),
        F.col(value).alias(f"prev_{value}"),
    )
    mean = (text_to_number(F.col(f"next_{value}")) + text_to_number(F.col(f"prev_{value}"))) / 2
    return r.join(n, keys).join(p, keys).select(
        entity,
        period,
        value,
        f"next_{period}",
        f"next_{value}",
        f"prev_{period}",
        f"prev_{value}",
        round_half_even(mean, 1).cast("double").alias(f"avg_{value}"),
    )


def _priority_position(label: str, priority: Sequence[str]):
    position = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(priority))):
        position = F.when(F.col(label) == name, F.lit(i)).otherwise(position)
    return position


def fill_and_interpolate(
    kept: DataFrame,
    priority: Sequence[str] = tuple(STATUS_PRIORITY),
    entity: str = ENTITY,
    period: str = PERIOD,
    label: str = LABEL,
    value: str = VALUE,
) -> DataFrame:
    """Label fill and value interpolation of a de-duplicated panel in one window pass by entity.

    After de-duplication an entity has at most one row per period, so a window over the entity
    holds at most as many rows as there are periods, whatever the size of the table; both steps
    share one shuffle and one sort.  The frames ``RANGE 1 PRECEDING .. 1 PRECEDING`` (and the
    following one) pick exactly the row of the adjacent period, never one across a gap.
    """
    by_entity = Window.partitionBy(entity)
    best = F.min(_priority_position(label, priority)).over(by_entity)
    label_at = F.element_at(F.array(*[F.lit(x) for x in priority]), best + 1)
    filled_label = F.when((F.col(label) == "") & best.isNotNull(), label_at).otherwise(F.col(label))
    filled_value = interpolated_value(entity, period, value)
    return kept.select(
        *[
            filled_label.alias(c) if c == label else filled_value.alias(c) if c == value else F.col(c)
            for c in kept.columns
        ]
    )


def clean_panel(panel: DataFrame) -> DataFrame:
    """The whole cleaning as one lazy plan: de-duplicate, fill labels, interpolate values.

    Two shuffles: the de-duplicating aggregate by (entity, period), then one window pass by entity.
    """
    return fill_and_interpolate(deduplicate_country_years(panel))


def cleaning_report(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """Counts taken before any change: rows, repeated keys, surplus rows, blank labels and values."""
    per_key = (
        panel.groupBy(entity, period)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_keys"),
            F.sum(F.col("_n") - 1).cast("bigint").alias("surplus_rows"),
        )
        .select(F.struct("repeated_keys", "surplus_rows"))
        .scalar()
    )
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(LABEL) == "", 1)).alias("blank_statuses"),
        F.count(F.when(F.col(VALUE) == "", 1)).alias("blank_values"),
    ).select("rows", per_key["repeated_keys"].alias("repeated_keys"), per_key["surplus_rows"].alias("surplus_rows"),
             "blank_statuses", "blank_values")


def lowest_row_per_key(
    rows: DataFrame, keys: Sequence[str] = (ENTITY, PERIOD), row_id: str = ROW_ID
) -> DataFrame:
    """One row per key, the one with the lowest row id, from rows that several deliveries may repeat.

    Neither the order of the deliveries nor a repeated one changes the result.  As the same row may
    come twice, it is picked by an aggregate (exactly one per key, reduced before the shuffle) rather
    than by a semi join on the row id.
    """
    best = rows.groupBy(*keys).agg(F.min_by(F.struct(*rows.columns), F.col(row_id)).alias("_row"))
    return best.select("_row.*")


def countries_with_conflicting_status(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD, label: str = LABEL) -> DataFrame:
    """Entities carrying both 'Developing' and 'Developed' rows, where the fill priority decides.

    Per entity: rows of each label, blank rows, and the first period labelled 'Developed'.
    """
    lab = F.col(label)
    return (
        panel.groupBy(entity)
        .agg(
            F.count(F.when(lab == "Developing", 1)).alias("developing_rows"),
            F.count(F.when(lab == "Developed", 1)).alias("developed_rows"),
            F.count(F.when(lab == "", 1)).alias("blank_rows"),
            F.min(F.when(lab == "Developed", F.col(period))).alias("first_developed_year"),
        )
        .where((F.col("developing_rows") > 0) & (F.col("developed_rows") > 0))
    )


def unfilled_life_expectancy(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD, value: str = VALUE) -> DataFrame:
    """Blank values that interpolation leaves NULL (after de-duplication), with the reason.

    ``reason`` is 'no previous year' or 'no next year' when that period has no row (first or last
    period, or a gap), else 'blank neighbour', else 'neighbour is not a number'.  One window pass by entity over the kept rows.
    """
    kept = deduplicate_country_years(panel, entity, period)
    by_period = Window.partitionBy(entity).orderBy(F.col(period))
    has_prev = F.count(F.lit(1)).over(by_period.rangeBetween(-1, -1)) > 0
    has_next = F.count(F.lit(1)).over(by_period.rangeBetween(1, 1)) > 0
    reason = (
        F.when(~has_prev, "no previous year")
        .when(~has_next, "no next year")
        .when(
            (F.max((F.col(value) == "").cast("int")).over(by_period.rangeBetween(-1, -1)) == 1)
            | (F.max((F.col(value) == "").cast("int")).over(by_period.rangeBetween(1, 1)) == 1),
            "blank neighbour",
        )
        .when(
            F.max(text_to_number(F.col(value))).over(by_period.rangeBetween(-1, -1)).isNull()
            | F.max(text_to_number(F.col(value))).over(by_period.rangeBetween(1, 1)).isNull(),
            "neighbour is not a number",
        )
    )
    return (
        kept.select(ROW_ID, entity, period, value, reason.alias("reason"))
        .where((F.col(value) == "") & F.col("reason").isNotNull())
        .select(ROW_ID, entity, period, "reason")
    )


def delete_surplus_rows(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD, row_id: str = ROW_ID) -> DataFrame:
    """The panel after ``DELETE ... WHERE row_id IN (surplus rows)``: number the copies of each key,
    then delete the rows numbered 2 or more by an anti join on the row id."""
    surplus = country_year_surplus_rows(panel, entity, period, row_id).select(row_id)
    return delete_by_key(panel, row_id, surplus)


def fill_blank_status_by_update(
    panel: DataFrame, priority: Sequence[str] = tuple(STATUS_PRIORITY), entity: str = ENTITY, label: str = LABEL
) -> DataFrame:
    """The label fill written as ``UPDATE panel JOIN donors SET label = donor WHERE label = ''``.

    The donor side is first reduced to one row per entity (its best label by ``priority``), so each
    row is updated at most once and the self-join never pairs rows of an entity.
    """
    best = panel.groupBy(entity).agg(F.min(_priority_position(label, priority)).alias("_best"))
    donors = best.where(F.col("_best").isNotNull()).select(
        entity, F.element_at(F.array(*[F.lit(x) for x in priority]), F.col("_best") + 1).alias("_donor")
    )
    return update_from_join(panel, donors, [entity], {label: F.col("_donor")}, F.col(label) == "")


def interpolation_accuracy(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD, value: str = VALUE) -> DataFrame:
    """How far three ways of filling a blank value miss known values, one row per way.

    Every known value between two known neighbours is estimated as if it were blank: by the rule that
    cleaning stores, by the previewed mean, and by the mean of the entity's other values.
    """
    kept = deduplicate_country_years(panel, entity, period)
    by_entity = Window.partitionBy(entity)
    by_period = by_entity.orderBy(F.col(period))
    v = text_to_number(F.col(value))
    cases = kept.select(
        v.alias("v"),
        (F.max(v).over(by_period.rangeBetween(-1, -1)) + F.max(v).over(by_period.rangeBetween(1, 1))).alias("both"),
        F.sum(v).over(by_entity).alias("total"),
        F.count(v).over(by_entity).alias("n"),
    ).where(F.col("v").isNotNull() & F.col("both").isNotNull())
    v, both = F.col("v").cast("double"), F.col("both")
    estimates = {
        "stored": round_half_even(both).cast("double") / 2,
        "preview": round_half_even(both / 2, 1).cast("double"),
        "country_mean": (F.col("total") - F.col("v")).cast("double") / (F.col("n") - 1),
    }
    errors = cases.select(*[F.abs(estimate - v).alias(rule) for rule, estimate in estimates.items()])
    stats = errors.agg(*[
        F.struct(
            F.lit(rule).alias("rule"), F.count(rule).alias("cases"),
            F.avg(rule).alias("mean_abs_error"), F.max(rule).alias("max_abs_error"),
        ).alias(rule)
        for rule in estimates
    ])
    return stats.select(F.inline(F.array(*estimates)))
